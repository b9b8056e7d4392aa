"""Text lines in, ``word<TAB>count`` lines out.

A line source is any DataFrame with a string ``line`` column; :func:`read_lines` builds one
from text files and :func:`lines_from_table` from a table that already stores lines with
their file and position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``: ``(file_path, line)``.

    Line terminators are removed by the reader; empty lines are kept.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )


def lines_from_table(df: DataFrame) -> DataFrame:
    """Lines of a stored line table as a line reader delivers them: ``(file_path, line_no, line)``.

    Rows with a null line are not lines; everything else is kept verbatim, including
    re-delivered copies, empty and all-space lines.
    """
    return df.where(F.col("line").isNotNull()).select("file_path", "line_no", "line")


def count_lines(counts: DataFrame, word_col: str = "word", n_col: str = "n") -> DataFrame:
    """``word<TAB>n`` text lines, one per counted word, in a ``line`` column."""
    return counts.select(F.concat_ws("\t", F.col(word_col), F.col(n_col).cast("string")).alias("line"))


def write_counts(counts: DataFrame, path: str, sort: bool = True) -> None:
    """Write word counts as ``word<TAB>count`` lines; fail if ``path`` already exists.

    With ``sort`` the output is ordered by the word's UTF-8 bytes (Spark's binary string
    order): a range-partitioned sort, so part files read in name order give the full order.
    The CSV writer is not used because it would quote words holding quotes.
    """
    ordered = counts.orderBy(F.col("word").asc()) if sort else counts
    count_lines(ordered).write.mode("errorifexists").text(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``word<TAB>count`` lines written by :func:`write_counts` back to ``(word, n)``.

    Whitespace tokens never hold a TAB, so the first TAB ends the word.
    """
    raw = spark.read.text(path)
    return raw.select(
        F.substring_index(F.col("value"), "\t", 1).alias("word"),
        F.substring_index(F.col("value"), "\t", -1).cast("bigint").alias("n"),
    )
