"""Word-frequency jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that must
write files do so under the session's shared checkpoint folder.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the test suite runs
both and compares them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as T
from tessera.session import work_dir
from tessera.sources.tables import read_table
from tessera.sources.text import lines_from_table, read_counts, read_lines, write_counts

# Reusable DuckDB fragments: whitespace tokens and space tokens of a column named ``line``.
_WS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
_SP_LINE = r"""CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ' ') = '' THEN []::VARCHAR[]
          ELSE string_split(rtrim({x}, ' '), ' ') END"""
_SP = (
    r"""CASE WHEN regexp_matches(line, '[\r\n]') THEN flatten(list_transform(
      CASE WHEN regexp_matches(line, '[\r\n]$') THEN regexp_split_to_array(line, '\r\n|\r|\n')[1:-2]
           ELSE regexp_split_to_array(line, '\r\n|\r|\n') END,
      lambda x: """
    + _SP_LINE.format(x="x")
    + "))\n  ELSE "
    + _SP_LINE.format(x="line")
    + " END"
)


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


# --- scans and tokenizers -------------------------------------------------------------


def text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line with its file and line number, verbatim; null lines left out."""
    return lines_from_table(_corpus(spark, tables_dir))


TEXT_SCAN_SQL = "SELECT file_path, line_no, line FROM corpus_lines WHERE line IS NOT NULL"


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per whitespace token occurrence: ``(line_id, pos, word)``."""
    return T.tokenize(_corpus(spark, tables_dir), "line", "whitespace", keep=["line_id"])


TOKENIZE_WHITESPACE_SQL = f"""
WITH t AS (SELECT line_id, {_WS} AS toks FROM corpus_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""


def tokenize_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space token occurrence, empty tokens included: ``(line_id, pos, word)``."""
    return T.tokenize(_corpus(spark, tables_dir), "line", "space", keep=["line_id"])


TOKENIZE_SPACE_SQL = f"""
WITH t AS (SELECT line_id, {_SP} AS toks FROM corpus_lines WHERE line IS NOT NULL)
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM t
"""

# --- counts ---------------------------------------------------------------------------

_WS_COUNTS = f"""SELECT word, count(*) AS n FROM (SELECT unnest({_WS}) AS word FROM corpus_lines) GROUP BY word"""
_SP_COUNTS = f"""SELECT word, count(*) AS n FROM (SELECT unnest({_SP}) AS word FROM corpus_lines) GROUP BY word"""


def wordcount_whitespace_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Count whitespace words of every line and write ``word<TAB>n`` lines ordered by word.

    The folder ``output`` must not exist yet; the returned counts are read back from it.
    """
    return _counted(_corpus(spark, tables_dir), output or work_dir(spark, "wordcount-whitespace"))


def wordcount_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """The same job over text files: count the words in ``files`` and write them to ``output``."""
    return _counted(read_lines(spark, files), output)


def _counted(lines: DataFrame, output: str) -> DataFrame:
    write_counts(T.word_count(lines, "line", "whitespace"), output, sort=True)
    return read_counts(lines.sparkSession, output)


WORDCOUNT_WHITESPACE_JOB_SQL = _WS_COUNTS


def wordcount_space_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count single-space tokens of every line, the empty token included."""
    return T.word_count(_corpus(spark, tables_dir), "line", "space")


WORDCOUNT_SPACE_JOB_SQL = _SP_COUNTS


def counts_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write whitespace word counts as text ordered by word bytes; return the written lines."""
    counts = T.word_count(_corpus(spark, tables_dir), "line", "whitespace")
    out = work_dir(spark, "counts-sink")
    write_counts(counts, out, sort=True)
    return spark.read.text(out).select(F.col("value").alias("line"))


COUNTS_SINK_SQL = f"SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM ({_WS_COUNTS})"


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word occurrences per source file: ``(file_path, word, n)``."""
    return T.word_count_by(_corpus(spark, tables_dir), ["file_path"], "line", "whitespace")


WORD_COUNT_BY_FILE_SQL = f"""
SELECT file_path, word, count(*) AS n
FROM (SELECT file_path, unnest({_WS}) AS word FROM corpus_lines) GROUP BY file_path, word
"""


def file_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most characteristic words of every file, to see what it is about.

    A word scores its occurrences in the file times the logarithm of how rare it is among files.
    """
    path = work_dir(spark, "words-by-file")
    word_count_by_file(spark, tables_dir).write.parquet(path)
    return T.keywords(spark.read.parquet(path), "file_path", 10)


FILE_KEYWORDS_JOB_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}),
s AS (SELECT c.*, count(*) OVER (PARTITION BY word) AS files FROM c),
r AS (SELECT *, round(n * ln((SELECT count(DISTINCT file_path) FROM c) / files), 6) AS score FROM s)
SELECT file_path, CAST(row_number() OVER (PARTITION BY file_path ORDER BY score DESC, encode(word)) AS INTEGER) AS position,
       word, n, files, score
FROM r QUALIFY position <= 10
"""


def phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that stand side by side far more often than by chance, to spot names and set phrases.

    Re-delivered lines count once.  A score of 10.83 is one that chance reaches once in a thousand pairs.
    """
    path = work_dir(spark, "word-pairs")
    lines = T.distinct_lines(_corpus(spark, tables_dir).select("line_id", "line"), "line_id")
    T.word_pairs(lines).write.parquet(path)
    return T.associated_pairs(spark.read.parquet(path), 10.83)


PHRASES_JOB_SQL = f"""
WITH t AS (SELECT {_WS} AS w FROM (SELECT DISTINCT line_id, line FROM corpus_lines) WHERE line IS NOT NULL),
p AS (SELECT unnest(w[1:-2]) AS first, unnest(w[2:]) AS second FROM t WHERE len(w) > 1),
c AS (SELECT first, second, CAST(count(*) AS DOUBLE) AS n FROM p GROUP BY ALL),
m AS (SELECT *, sum(n) OVER (PARTITION BY first) AS r, sum(n) OVER (PARTITION BY second) AS s, sum(n) OVER () AS t FROM c),
o AS (SELECT first, second, n, r * s / t AS e, unnest([n, r - n, s - n, t - r - s + n]) AS o,
             unnest([r * s / t, r * (t - s) / t, (t - r) * s / t, (t - r) * (t - s) / t]) AS expected FROM m WHERE n >= 2)
SELECT first, second, CAST(n AS BIGINT) AS n, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / expected) ELSE 0 END) AS score
FROM o WHERE n > e GROUP BY first, second, n HAVING score >= 10.83
"""


def file_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, null lines, whitespace tokens and distinct words."""
    return T.file_token_stats(_corpus(spark, tables_dir), "file_path", "line")


FILE_TOKEN_STATS_SQL = f"""
WITH r AS (
  SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines,
         coalesce(sum(len({_WS})), 0) AS tokens
  FROM corpus_lines GROUP BY file_path),
d AS (
  SELECT file_path, count(DISTINCT word) AS distinct_words
  FROM (SELECT file_path, unnest({_WS}) AS word FROM corpus_lines) GROUP BY file_path)
SELECT r.file_path, r.lines, r.null_lines, CAST(r.tokens AS BIGINT) AS tokens,
       coalesce(d.distinct_words, 0) AS distinct_words
FROM r LEFT JOIN d USING (file_path)
"""


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table totals of rows, null lines, tokens and distinct words for both tokenizers."""
    return T.token_totals(_corpus(spark, tables_dir), "line")


TOKEN_TOTALS_SQL = f"""
WITH ws AS (SELECT unnest({_WS}) AS word FROM corpus_lines),
     sp AS (SELECT unnest({_SP}) AS word FROM corpus_lines)
SELECT (SELECT count(*) FROM corpus_lines) AS rows,
       (SELECT count(*) FROM corpus_lines WHERE line IS NULL) AS null_lines,
       (SELECT count(*) FROM ws) AS ws_tokens,
       (SELECT count(DISTINCT word) FROM ws) AS ws_distinct,
       (SELECT count(*) FROM sp) AS sp_tokens,
       (SELECT count(DISTINCT word) FROM sp) AS sp_distinct,
       (SELECT count(*) FROM sp WHERE word = '') AS sp_empty
"""


def word_count_mode_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose whitespace count differs from their single-space count."""
    return T.mode_difference(_corpus(spark, tables_dir), "line")


WORD_COUNT_MODE_DIFF_SQL = f"""
WITH ws AS ({_WS_COUNTS}), sp AS ({_SP_COUNTS})
SELECT coalesce(ws.word, sp.word) AS word, coalesce(ws.n, 0) AS n_ws, coalesce(sp.n, 0) AS n_sp
FROM ws FULL OUTER JOIN sp ON ws.word = sp.word
WHERE coalesce(ws.n, 0) <> coalesce(sp.n, 0)
"""


def word_count_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts with each re-delivered line (same line_id) counted once."""
    lines = T.distinct_lines(_corpus(spark, tables_dir).select("line_id", "line"), "line_id")
    return T.word_count(lines, "line", "whitespace")


WORD_COUNT_DISTINCT_LINES_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({_WS}) AS word FROM (SELECT DISTINCT line_id, line FROM corpus_lines))
GROUP BY word
"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent whitespace words, ties by word bytes."""
    counts = T.word_count(_corpus(spark, tables_dir), "line", "whitespace")
    return T.top_words(counts, 100)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, encode(word)) AS INTEGER) AS position, word, n
FROM ({_WS_COUNTS}) ORDER BY n DESC, encode(word) LIMIT 100
"""


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace word counts over the text of the shared documents table."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("text").alias("line"))
    return T.word_count(docs, "line", "whitespace")


DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WS}) AS word FROM (SELECT text AS line FROM documents))
GROUP BY word
"""


def documents_word_count_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space token counts over the documents' text, cut into lines first."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("text").alias("line"))
    return T.word_count(docs, "line", "space")


DOCUMENTS_WORD_COUNT_SPACE_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_SP}) AS word FROM (SELECT text AS line FROM documents))
GROUP BY word
"""


# --- stored counts kept current -------------------------------------------------------

# Lines ingested before this UTC instant form the stored base; the rest are the delta.
MERGE_SPLIT = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


def incremental_word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store counts of lines ingested before the split time, then merge the later lines.

    The merge adds counts to existing words and inserts new ones, under a batch id; merging
    the same delta again is recognised and changes nothing.  The stored table then equals
    the counts over the whole table.
    """
    from tessera.sources.store import KeyedStore

    lines = _corpus(spark, tables_dir).select("line", "ingested_at")
    split = F.lit(MERGE_SPLIT)
    store = KeyedStore(spark, work_dir(spark, "word-count-store"), ["word"])
    store.merge(T.word_count(lines.where(F.col("ingested_at") < split)), "base-before-2026-06-15", "add")
    delta = T.word_count(lines.where(F.col("ingested_at") >= split))
    store.merge(delta, "delta-from-2026-06-15", "add")
    store.merge(delta, "delta-from-2026-06-15", "add")
    return store.current()


INCREMENTAL_WORD_COUNT_MERGE_SQL = _WS_COUNTS
