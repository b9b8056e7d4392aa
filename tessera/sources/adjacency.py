"""Link-list text: parse into a graph with a quarantine of bad lines, and write it back.

A graph is a DataFrame ``(page, rank double, links array)``, one row per declared page.
A line is rejected as ``blank``, ``bad_rank`` (missing, non-numeric or non-finite rank) or
``duplicate_page`` (its page is named on two or more otherwise good lines; all of those
lines are rejected, since there is no way to tell which one is right).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.adjacency import format_link_line, parse_link_line


class ParsedGraph(NamedTuple):
    graph: DataFrame  # page, rank, links
    rejected: DataFrame  # line_id, file_path, line, reason


def parse_adjacency(lines: DataFrame, sep: str = "tab", unique: bool = False) -> ParsedGraph:
    """Parse a table of link-list lines ``(line_id, file_path, line)``.

    Duplicate pages are found with a grouped count (partial aggregation, so a page named on
    very many lines costs one row per task) and applied with semi/anti joins on the pages
    that repeat, which adaptive execution broadcasts when that set is small.  With ``unique``
    every page is known to have one line, as in text written from a graph, and the search is left out.
    """
    parsed = lines.select("line_id", "file_path", "line", parse_link_line(F.col("line"), sep).alias("p")).select(
        "line_id", "file_path", "line", "p.page", "p.rank", "p.links", "p.reason"
    )
    good = parsed.where(F.col("reason").isNull())
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", "file_path", "line", "reason")
    if unique:
        return ParsedGraph(good.select("page", "rank", "links"), rejected)
    repeated = good.groupBy("page").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("page")
    graph = good.join(repeated, "page", "left_anti").select("page", "rank", "links")
    duplicates = good.join(repeated, "page", "left_semi").select(
        "line_id", "file_path", "line", F.lit("duplicate_page").alias("reason")
    )
    return ParsedGraph(graph, rejected.unionByName(duplicates))


def read_adjacency(spark: SparkSession, path: str, sep: str = "tab", unique: bool = False) -> ParsedGraph:
    """Parse link-list text files at ``path``; each line gets a generated ``line_id``."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )
    return parse_adjacency(raw.withColumn("line_id", F.monotonically_increasing_id()), sep, unique)


def adjacency_text(graph: DataFrame) -> DataFrame:
    """The ``line`` column of link-list text for a graph ``(page, rank, links)``."""
    return graph.select(format_link_line(F.col("page"), F.col("rank"), F.col("links")).alias("line"))


def write_adjacency(graph: DataFrame, path: str, sort: bool = True, mode: str = "errorifexists") -> None:
    """Write a graph as ``page<TAB>rank<TAB>links`` lines that :func:`read_adjacency` reads back.

    With ``sort`` the lines are ordered by page (range partitioned, so part files in name
    order hold the full order).
    """
    g = graph.orderBy("page") if sort else graph
    adjacency_text(g).write.mode(mode).text(path)
