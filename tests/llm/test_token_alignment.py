"""Token alignment against a direct comparison of byte ranges with the libraries themselves."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.tables import tokenizer_file
from tessera.llm.token_alignment import ALIGNED_BYTES, alignment_totals, document_alignment, token_overlaps

# made up for the test: words that the two vocabularies cut differently, and odd characters
TEXTS = [
    "The unbelievable tokenizers disagree, don't they?",
    "  two  leading spaces\n\nand\ttabs  ",
    "Übergrößenträger 日本語 🙂 é \x00 \xa0x　y",
    "<|endoftext|> and </s> are plain text <0x41>",
    "a lower▁bar can't be told from a space",
    "",
    None,
    " ",
    "the the the the " * 700,
]


def _byte_decoder() -> dict[str, int]:
    keep = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in keep]
    return {chr(b): b for b in keep} | {chr(256 + k): b for k, b in enumerate(rest)}


def direct(rows: list[tuple], pairs: bool = True) -> tuple[list[tuple], dict]:
    """Totals per row and all overlaps, by comparing every token with every other."""
    a_side = Tokenizer.from_file(tokenizer_file())
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    decode, counts, parts, overlaps = _byte_decoder(), Counter(), [], {}
    for doc_id, text in rows:
        a, b = [], []
        if text:
            for i in a_side.encode(" " + text, add_special_tokens=False).ids:
                a.append((i, bytes(decode[x] for x in a_side.id_to_token(i))))
            for i in b_side.encode(text):
                piece = b_side.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
            if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
                a, b = [], []
        ranges = []
        for side in (a, b):
            at, own = 0, []
            for i, x in side:
                own.append((i, at, at + len(x)))
                at += len(x)
            ranges.append(own)
        if pairs and len(a) < 1000:
            overlaps[doc_id, text] = {(m, n) for m, x in enumerate(ranges[0]) for n, y in enumerate(ranges[1]) if x[1] < y[2] and y[1] < x[2]}
        ends = {y[2]: y[0] for y in ranges[1]}
        links = [(x[0], ends[x[2]]) for x in ranges[0] if x[2] in ends]
        shared = {x[2] for x in ranges[0] if x[2] in ends}
        cut = [" ".join(f"{x[0]}{';' if x[2] in shared else ','}" for x in own).replace(" ", "").rstrip(";").split(";") for own in ranges]
        groups = ";".join("|".join(both) for both in zip(*cut, strict=True))
        counts.update(links)
        parts.append((doc_id, len(a), len(b), links, hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    top: Counter = Counter()
    for (_, b_id), n in counts.items():
        top[b_id] = max(top[b_id], n)
    return [
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), sha)
        for doc_id, n_a, n_b, links, sha in parts
    ], overlaps


def test_totals_and_overlaps_equal_a_direct_comparison(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[0]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n_a int, block string")
    want, overlaps = direct(rows)
    files = tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    assert sorted(map(tuple, alignment_totals(docs, *files).collect()), key=str) == sorted(want, key=str)
    got: dict = {i: set() for i in range(len(TEXTS) - 1)}
    for r in token_overlaps(spark.createDataFrame(list(enumerate(TEXTS[:-1])), "doc_id long, text string"), *files).collect():
        got[r.doc_id].add((r.a_place, r.b_place))
    assert got == {i: overlaps[i, TEXTS[i]] for i in got}
    assert alignment_totals(docs.limit(0), *files).collect() == []


def test_query_equals_a_direct_comparison(spark, odd_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()]
    got = document_alignment(spark, odd_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted(direct(rows, False)[0], key=str)


def test_texts_aligned_in_several_parts_are_counted_together(spark):
    text = "the same words in every text " * 200
    docs = spark.createDataFrame([(k, text) for k in range(3 * ALIGNED_BYTES // len(text))], "doc_id long, text string").coalesce(1)
    rows = alignment_totals(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).drop("doc_id").distinct().collect()
    one = alignment_totals(docs.where("doc_id = 0"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).first()
    assert len(rows) == 1 and rows[0].n_links == one.n_links > 0 and rows[0].groups_sha256 == one.groups_sha256
    assert rows[0].count_sum == one.count_sum * (3 * ALIGNED_BYTES // len(text))
