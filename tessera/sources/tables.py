"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCAN_PARTITIONS = "spark.tessera.scanPartitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load ``{tables_dir}/{name}.parquet``; column pruning and filters reach the scan.

    Tables are read as they are stored.  Where they are stored as very few files or row groups,
    and so scan as very few tasks, the session setting ``spark.tessera.scanPartitions`` deals the
    rows to that many partitions after the scan.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
