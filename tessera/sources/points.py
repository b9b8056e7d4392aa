"""Point sets and centroid sets: build from tables, store and reload.

A point set is ``(id bigint, features array<double>)``; repeated ids and repeated
coordinates stay separate points.  A centroid set is ``(cluster int, center array<double>)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import vector_problem


class PointSet(NamedTuple):
    points: DataFrame  # id, features, plus any kept columns
    rejected: DataFrame  # id, plus kept columns, reason


def to_points(
    df: DataFrame,
    id_col: str,
    features: str | Sequence[str],
    dim: int,
    keep: Sequence[str] = (),
) -> PointSet:
    """Checked points from an array column or from ``dim`` numeric columns.

    Rows whose vector is null, not ``dim`` long, holds a null or a non-finite value are set
    aside with the reason; the rest become ``(id, features array<double>)``.
    """
    if isinstance(features, str):
        vec = F.col(features).cast("array<double>")
    else:
        vec = F.array(*[F.col(c).cast("double") for c in features])
    checked = df.select(F.col(id_col).alias("id"), vec.alias("features"), *keep).withColumn(
        "reason", vector_problem(F.col("features"), dim)
    )
    good = checked.where(F.col("reason").isNull()).select("id", "features", *keep)
    bad = checked.where(F.col("reason").isNotNull()).select("id", *keep, "reason")
    return PointSet(good, bad)


def write_points(assigned: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store points with their cluster as Parquet (values are kept bit for bit)."""
    assigned.write.mode(mode).parquet(path)


def read_points(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_centroids(centroids: DataFrame, path: str) -> None:
    """Store a centroid set ``(cluster, center)``, replacing whatever set was there."""
    centroids.select(F.col("cluster").cast("int"), F.col("center").cast("array<double>")).write.mode(
        "overwrite"
    ).parquet(path)


def load_centroids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def collect_centers(centroids: DataFrame, key_cols: Sequence[str] = ()) -> dict:
    """Bring a bounded centroid table to the driver.

    Returns ``{cluster: center}``, or ``{key: {cluster: center}}`` when ``key_cols`` names
    the set column(s).  A centroid table holds as many rows as clusters were asked for,
    however many points there are.
    """
    out: dict = {}
    for row in centroids.select(*key_cols, "cluster", "center").collect():
        center = tuple(float(v) for v in row["center"])
        if key_cols:
            key = row[key_cols[0]] if len(key_cols) == 1 else tuple(row[c] for c in key_cols)
            out.setdefault(key, {})[int(row["cluster"])] = center
        else:
            out[int(row["cluster"])] = center
    return out


def centers_frame(spark: SparkSession, centers: dict[int, Sequence[float]]) -> DataFrame:
    """A small centroid table ``(cluster, center)`` from driver-side centres."""
    ids = sorted(centers)
    values = pa.array([[float(v) for v in centers[k]] for k in ids], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"cluster": pa.array(ids, pa.int32()), "center": values}))
