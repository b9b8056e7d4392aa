"""Approximate summaries: distinct counts, quantiles and frequent items.

Distinct counts use Spark's HyperLogLog++ aggregate with a relative standard deviation of
0.5%, so a 2% error bound is four standard deviations.  Quantiles use Spark's
Greenwald-Khanna ``percentile_approx`` at accuracy 10 000 (rank error at most 0.01% of the
input).  Both are mergeable sketches: every task builds one and only the sketches shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.005
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: an estimate of the number of distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(alias))


def approx_quantiles(
    df: DataFrame, col: str, alias: str, probs: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per probability ``p``: ``(p, alias)`` with an approximate ``p``-quantile."""
    qs = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("q"))
    return qs.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("v"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.v").cast("bigint").alias(alias))


def heavy_hitters(counts: DataFrame, share: float = 0.01, word_col: str = "word", n_col: str = "n") -> DataFrame:
    """Items whose count is at least ``share`` of the total count.

    The total is a scalar subquery over the same counts, so no join, broadcast or driver
    round trip is needed.
    """
    total = counts.agg(F.sum(n_col)).scalar()
    return counts.where(F.col(n_col) >= F.lit(float(share)) * total).select(word_col, n_col)
