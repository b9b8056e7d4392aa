"""Per-round snapshots of an iterative job, one Parquet partition per round.

Writing a round again replaces only that round's partition (dynamic partition overwrite),
so a restarted job can rewrite the round it was in without touching finished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, iteration: int) -> None:
    """Store ``df`` as round ``iteration`` under ``path``, replacing only that round."""
    (
        df.withColumn("iteration", F.lit(int(iteration)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("iteration")
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Every stored round, with its ``iteration`` column."""
    return spark.read.parquet(path).withColumn("iteration", F.col("iteration").cast("int"))
