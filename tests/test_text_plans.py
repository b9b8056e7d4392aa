"""Word-frequency jobs agree with their DuckDB statements on the stored tables."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_rows
from tessera.operators import text as T
from tessera.plans import text as P

CASES = [
    ("text_scan", P.text_scan, P.TEXT_SCAN_SQL),
    ("tokenize_whitespace", P.tokenize_whitespace, P.TOKENIZE_WHITESPACE_SQL),
    ("tokenize_space", P.tokenize_space, P.TOKENIZE_SPACE_SQL),
    ("wordcount_whitespace_job", P.wordcount_whitespace_job, P.WORDCOUNT_WHITESPACE_JOB_SQL),
    ("wordcount_space_job", P.wordcount_space_job, P.WORDCOUNT_SPACE_JOB_SQL),
    ("counts_sink", P.counts_sink, P.COUNTS_SINK_SQL),
    ("word_count_by_file", P.word_count_by_file, P.WORD_COUNT_BY_FILE_SQL),
    ("file_keywords_job", P.file_keywords_job, P.FILE_KEYWORDS_JOB_SQL),
    ("phrases_job", P.phrases_job, P.PHRASES_JOB_SQL),
    ("file_token_stats", P.file_token_stats, P.FILE_TOKEN_STATS_SQL),
    ("token_totals", P.token_totals, P.TOKEN_TOTALS_SQL),
    ("word_count_mode_diff", P.word_count_mode_diff, P.WORD_COUNT_MODE_DIFF_SQL),
    ("word_count_distinct_lines", P.word_count_distinct_lines, P.WORD_COUNT_DISTINCT_LINES_SQL),
    ("top_words", P.top_words, P.TOP_WORDS_SQL),
    ("documents_word_count", P.documents_word_count, P.DOCUMENTS_WORD_COUNT_SQL),
    ("documents_word_count_space", P.documents_word_count_space, P.DOCUMENTS_WORD_COUNT_SPACE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_text_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql))


@pytest.mark.parametrize("name,job,sql", CASES[3:6], ids=[c[0] for c in CASES[3:6]])
def test_text_job_matches_sql_at_small_scale(spark, small, name, job, sql):
    assert_same_rows(job(spark, small).collect(), duck_rows(small, sql))


def test_keywords_of_a_large_file_are_ranked_where_they_are(spark):
    """Each task ranks its own rows first, so a file of any size sends few of them on."""
    counts = spark.createDataFrame([(f, f"w{i}", i % 7 + 1) for f in ("a", "b") for i in range(30)], "file_path string, word string, n long")
    ranked = T.keywords(counts, "file_path", 3)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert [tuple(r)[1:4] for r in ranked.where("file_path = 'a'").orderBy("position").collect()] == [(1, "w0", 1), (2, "w1", 2), (3, "w10", 4)]


def test_pairs_follow_each_other_within_a_line(spark):
    lines = spark.createDataFrame([("a a a",), ("a b",), ("b",), ("",), (None,)], "line string")
    assert {tuple(r) for r in T.word_pairs(lines).collect()} == {("a", "a", 2), ("a", "b", 1)}
    assert T.associated_pairs(T.word_pairs(lines.limit(0)), 0.0).count() == 0
