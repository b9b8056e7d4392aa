"""Operators that judge one text at a time, against plain Python and on odd rows.

All texts, credentials included, are made up for the tests.
"""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import language_id as L
from tessera.llm import quality_model as M
from tessera.llm import quality_rules as Q
from tessera.llm import secret_scan as S
from tessera.llm.text import shingle_set, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and with thing other house that", "de": "der und mit schön nicht straße für", "fr": "les été avec où garçon être une"}


def _prose(lang: str, n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, _prose(lang, 80, k), lang) for k, lang in enumerate(["en", "de", "fr"] * 20)]
    rows += [(100, None, "en"), (101, "", None), (102, "123 ...", "de"), (None, _prose("fr", 60, 7), None), (5, _prose("de", 9, 5), "de")]
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA)


def test_words_are_told_apart_by_ascii_space_only():
    assert len(word_hashes("a b\t\v c\n".encode())) == 2
    long = b"x" * 5_000_000
    assert len(set(word_hashes(long + b" " + long + b"y " + long).tolist())) == 2
    assert len(shingle_set("A b c d e É".encode(), 4)) == 3
    assert (shingle_set(b"A B", 4) == shingle_set(b"a b", 4)).all() and len(shingle_set(b" \n", 4)) == 0


def test_languages_of_unseen_texts(docs):
    model = L.fit_languages(docs)
    for lang in WORDS:
        assert model.predict(_prose(lang, 12, 99))[0] == lang
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    clash = L.add_language(docs.withColumnRenamed("source", "score"), model)
    assert clash.count() == docs.count() and dict(clash.dtypes)["score"] == "double"


def test_language_stage_drops_what_has_no_language(docs):
    kept = L.keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert L.keep_known_languages(docs.limit(0)).count() == 0


def test_quality_figures_match_plain_counts():
    pick = random.Random(3)
    for _ in range(300):
        text = "".join(pick.choice(["a", "b", "é", "#", " ", " ", "\n", "\t", "a b a", "　"]) for _ in range(pick.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        m = Q.Measures(text.encode())
        got = (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words)
        assert got == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(inside))


def test_cascade_gives_the_verdict_of_all_rules(spark, docs):
    rules = {"long": lambda m: m.n_words > 70, "dull": lambda m: b"the" not in m.text}
    judged = Q.add_verdict(docs, rules).collect()
    for r in judged:
        m = Q.Measures((r.text or "").encode())
        assert (r.rejected_by is None) == (not any(rule(m) for rule in rules.values()))
    assert Q.keep_good_texts(docs.limit(0)).count() == 0


def test_secrets_match_a_search_of_every_text(spark):
    texts = ['x Password: "abc123+/" y', "TOKEN=abc", "é api_key = 'zz.zz-zz' tokentoken:=1234567", "AKIA" + "Q7" * 8, "f" * 24 + "g" + "0" * 23, None, "", "ſecret=abcdefg", "secret: secret=abcdefgh"]
    rows = S.add_secrets(spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, secrets string")).collect()
    for r in rows:
        want = sorted((m.start(), k, m.end()) for k, rule in enumerate(S.RULES) for m in re.finditer(rule.pattern, r.text or "") if len(m[rule.group]) >= rule.least)
        assert [(s.start, s.end, s.kind) for s in r.secrets] == [(a, b, S.RULES[k].kind) for a, k, b in want]
    # "tokentoken:=1234567" is one: after the colon, "=1234567" is the value
    assert [len(r.secrets) for r in sorted(rows, key=lambda r: r.doc_id)] == [1, 0, 2, 1, 1, 0, 0, 0, 1]


def test_trigrams_follow_from_expressions():
    assert S.trigram_query("[a-z]+") == S.trigram_query("(abc)?") == S.trigram_query("abc|[0-9]+") == []
    assert S.trigram_query("abcd|xyz") == [frozenset({frozenset({b"abc", b"bcd"}), frozenset({b"xyz"})})]


def test_redaction_keeps_the_rest_of_the_text(spark):
    docs = spark.createDataFrame([(1, "é token=abcdef12 z", "en", "s", 18), (2, None, "en", "s", None)], SCHEMA)
    assert [(r.text, r.n_chars) for r in S.redact_secrets(docs).orderBy("doc_id").collect()] == [("é [assign] z", 12), (None, None)]


def test_nothing_of_a_private_key_survives_redaction(spark):
    # Made-up keys for the test: random bytes between the usual lines.
    body = base64.b64encode(random.Random(3).randbytes(200)).decode()
    lines = [body[k : k + 64] for k in range(0, len(body), 64)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D4E5F60718293A4B5C6D7E8F9", ""]
    pgp = ["-----BEGIN PGP PRIVATE KEY BLOCK-----", "Version: 1", "", *lines, "=aB3d"]
    keys = [[begin, *lines, end], [begin, *sealed, *lines, end], [begin, *lines], [begin, *sealed, *lines], [*pgp, "-----END PGP PRIVATE KEY BLOCK-----"], pgp]
    texts = [f"see {glue.join(key)}{after}" for key in keys for glue in ("\n", "\r\n", "\\n", " ") for after in ("\n\nthe rest - of it", "")]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate(texts)], SCHEMA)
    for r in S.redact_secrets(docs).collect():
        assert r.text == "see [private_key]" + "\n\nthe rest - of it" * (r.doc_id % 2 == 0), texts[r.doc_id]


def test_text_between_two_keys_stays(spark):
    # Made-up lines for the test: the first key has no end.
    text = "-----BEGIN PRIVATE KEY-----\nQUJD\n\nwords between\n-----BEGIN EC PRIVATE KEY-----\nREVG\n-----END EC PRIVATE KEY-----\nwords after"
    docs = spark.createDataFrame([(1, text, "en", "s", len(text))], SCHEMA)
    assert S.redact_secrets(docs).first().text == "[private_key]\n\nwords between\n[private_key]\nwords after"


def test_quality_model_tells_unseen_junk(spark, docs):
    junk = lambda k: " ".join(f"{w}%%" for w in _prose("en", 60, k).split())
    rows = [(k, _prose("en", 60, k) if k % 2 else junk(k), bool(k % 2)) for k in range(200)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    vectors = M.word_vectors(labelled)
    net = M.fit_quality(labelled.where("doc_id < 150"), vectors)
    scores = M.add_quality(labelled.where("doc_id >= 150"), vectors, net).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scores)
    odd = M.add_quality(docs, vectors, net).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert np.isfinite(M.word_vectors(labelled.limit(0))).all()
