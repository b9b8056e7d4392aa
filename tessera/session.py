"""Session helpers: shared work folders and lineage cuts.

Jobs that write intermediate state (round snapshots, stored centroids, merged count tables)
put it under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.  The folder is
read from the session; callers who run without one (unit tests, a laptop) set it themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class MissingCheckpointDir(RuntimeError):
    """Raised when a job needs shared storage but the session names none."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state, as configured on the session."""
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise MissingCheckpointDir(
        "set spark.checkpoint.dir (a folder every executor can reach) before running this job"
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, on any storage that Spark reads, in name order."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(str(f.getPath().toString()) for f in found or [])


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def move_own(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder that the calling job wrote itself its final name, in one step."""
    path_, to_ = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, to))
    store = path_.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(to_.getParent())
    if not store.rename(path_, to_):
        raise OSError(f"{path} could not be moved to {to}")


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise if there is something at ``path``, which a job is about to write."""
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return the truncated plan.

    Used by iterative jobs after each round so that plans stay short and a lost executor
    recomputes at most one round.  Partitioning of ``df`` is preserved.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``df`` written as Parquet to the new folder ``path`` and read from there, and its number of rows.

    Cuts the lineage like :func:`cut_lineage`, for results that are read more than once: Spark then
    knows their size, so it can send small ones to all tasks, and reads only the columns it needs.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(seen.get["n"])
