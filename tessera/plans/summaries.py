"""Approximate summaries of word frequencies and link in-degrees.

Each result carries its own error bound: distinct counts within 2% (HyperLogLog++ at 0.5%
standard error), quantiles within 1% of rank (Greenwald-Khanna at accuracy 10 000), and
frequent words with exact counts for every word above 1% of all tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import sketches as S
from tessera.operators import text as T
from tessera.plans.graph import link_graph
from tessera.sources.tables import read_table


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines").select("line")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct whitespace words over all lines."""
    return S.approx_distinct(T.words(_corpus(spark, tables_dir), "line"), "word", "distinct_words")


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 1% of all whitespace tokens, with their counts."""
    return S.heavy_hitters(T.word_count(_corpus(spark, tables_dir), "line"), 0.01)


def approx_word_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the occurrence counts of distinct whitespace words."""
    return S.approx_quantiles(T.word_count(_corpus(spark, tables_dir), "line"), "n", "n")


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of in-degree over every vertex of the integer link graph."""
    return S.approx_quantiles(G.in_degree(link_graph(spark, tables_dir)), "in_degree", "in_degree")


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct link targets in the integer link graph."""
    targets = link_graph(spark, tables_dir).select(F.explode("links").alias("dst"))
    return S.approx_distinct(targets, "dst", "targets")
