"""Tokenizer edge cases for both word-count semantics."""

from __future__ import annotations

import pytest

from tessera.functions.tokens import space_tokens, whitespace_tokens
from tessera.operators import text as T

CASES = [
    ("a  b", ["a", "b"], ["a", "", "b"]),
    (" a", ["a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [], [""]),
    ("   ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\fb", ["a", "b"], ["a\fb"]),
    ("a\x0bb", ["a\x0bb"], ["a\x0bb"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"]),
    ("a　b", ["a　b"], ["a　b"]),
    ("A a, a", ["A", "a,", "a"], ["A", "a,", "a"]),
    ("x y\r", ["x", "y"], ["x", "y"]),
    ("a b\nc", ["a", "b", "c"], ["a", "b", "c"]),
    ("a\r\n\r\nb \n", ["a", "b"], ["a", "", "b"]),
    ("\n", [], [""]),
    ("é \U0001F600", ["é", "\U0001F600"], ["é", "\U0001F600"]),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, text) for i, (text, _, _) in enumerate(CASES)] + [(len(CASES), None)]
    return spark.createDataFrame(rows, "line_id long, line string")


def test_whitespace_tokens(lines):
    got = {r.line_id: r.t for r in lines.select("line_id", whitespace_tokens("line").alias("t")).collect()}
    for i, (_, ws, _) in enumerate(CASES):
        assert got[i] == ws, CASES[i]
    assert got[len(CASES)] is None


def test_space_tokens(lines):
    got = {r.line_id: r.t for r in lines.select("line_id", space_tokens("line").alias("t")).collect()}
    for i, (_, _, sp) in enumerate(CASES):
        assert got[i] == sp, CASES[i]
    assert got[len(CASES)] is None


@pytest.mark.parametrize("mode", ["whitespace", "space"])
def test_counts_sum_to_token_totals(lines, mode):
    counts = T.word_count(lines, "line", mode).collect()
    expected = sum(len(c[1] if mode == "whitespace" else c[2]) for c in CASES)
    assert sum(r.n for r in counts) == expected


def test_positions_follow_token_order(lines):
    rows = T.tokenize(lines, "line", "space", keep=["line_id"]).collect()
    by_line: dict = {}
    for r in rows:
        by_line.setdefault(r.line_id, []).append((r.pos, r.word))
    for i, (_, _, sp) in enumerate(CASES):
        assert [w for _, w in sorted(by_line.get(i, []))] == sp


def test_two_line_sample(spark):
    df = spark.createDataFrame([("aaa bbb ccc",), ("ccc ddd aaa",)], "line string")
    for mode in ("whitespace", "space"):
        assert {(r.word, r.n) for r in T.word_count(df, "line", mode).collect()} == {
            ("aaa", 2), ("bbb", 1), ("ccc", 2), ("ddd", 1)
        }


def test_top_words_break_ties_by_bytes(spark):
    df = spark.createDataFrame([("b a é Z A a b",)], "line string")
    top = [(r.position, r.word, r.n) for r in T.top_words(T.word_count(df), 10).collect()]
    assert top == [(1, "a", 2), (2, "b", 2), (3, "A", 1), (4, "Z", 1), (5, "é", 1)]
