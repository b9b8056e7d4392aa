"""Phrases against a direct count of all word sequences."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from tessera.llm import phrases as P


def direct(rows: list[tuple], least: int = 30, most: int = 2000) -> list[tuple]:
    """The same rules over (text, lang), with every sequence spelled out."""
    f: dict = {}
    for text, lang in rows:
        own = f.setdefault(lang or "und", Counter()) if text else f.get(lang or "und")
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 5):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else None
    out = []
    for lang, own in f.items():
        n = sum(c for w, c in own.items() if len(w) == 1)
        long = {w: a for w, a in own.items() if len(w) > 1 and a >= least}
        held: Counter = Counter()
        for w, a in long.items():
            for size in range(2, len(w)):
                for i in range(len(w) - size + 1):
                    held[w[i : i + size]] = max(held[w[i : i + size]], a)
        found = []
        for w, a in long.items():
            if 100 * held[w] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (own[w[:k]] + own[w[k:]]), k, own[w[:k]], own[w[k:]]) for k in range(1, len(w)))
                found.append((-score, -a, " ".join(w).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def _rows(n: int) -> list[tuple]:
    draw = random.Random(5)
    # made up for the test
    words = ["New", "york", "city", "hall", "é", "a\x0bb", "of", "the", "A", "　", "x\x00"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", ".", "  "]) for _ in range(draw.randrange(60)))
    return [(text(), draw.choice(["en", "de", None])) for _ in range(n)] + [(None, "fr"), ("", "en"), ("one. two", "xx"), ("New York City hall " * 50, "en")]


def test_phrases_equal_a_direct_count(spark):
    rows = _rows(1500)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n int, phrase string")
    want = direct(rows)
    assert len(want) > 50
    assert sorted(map(tuple, P.phrases(docs).collect())) == want
    assert sorted(map(tuple, P.phrases(docs, most=3).collect())) == direct(rows, most=3)
    assert P.phrases(docs.limit(0)).collect() == []


def test_long_texts_are_cut_where_no_phrase_goes_on():
    text = b"one two. " * 5 + b"x" * 50 + b" y, z"
    size = P.PART_BYTES
    P.PART_BYTES = 20
    try:
        parts = list(P._parts([text, b""]))
    finally:
        P.PART_BYTES = size
    assert b"".join(t for r, _, t in parts if r == 0) == text and len(parts) > 4
    assert all(text[at : at + len(t)] == t and (at == 0 or text[at - 1 : at] in b".,") for r, at, t in parts if r == 0)


def test_query_equals_a_direct_count(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("text", "lang").collect()
    assert sorted(map(tuple, P.document_phrases(spark, odd_dir).collect())) == direct([tuple(r) for r in rows])
