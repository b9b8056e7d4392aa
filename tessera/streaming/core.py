"""Structured Streaming plumbing shared by the streaming jobs.

* :func:`stream_table` reads a stored Parquet table as a stream of its files.
* :func:`run_into_store` runs a streaming aggregation to the end of the available input
  and keeps a :class:`~tessera.sources.store.KeyedStore` current after every micro-batch.

Restart safety: the aggregation state and source offsets live in the query's checkpoint
folder, and each micro-batch is merged under its batch id, so a batch replayed after a
failure is recognised and skipped.  Nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import matching_paths, move_own, remove_own
from tessera.sources.store import KeyedStore


def _is_folder(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def drop_late(table: DataFrame, event_col: str, arrival_col: str, seconds: int) -> DataFrame:
    """``table`` without rows whose event lies more than ``seconds`` behind one that arrived before.

    Each row is judged by all rows with an earlier arrival, late ones included, to the microsecond.
    The latest event so far is found over days, then seconds of a day, then moments of a second, so
    no task sees more than one of these.  Rows without an event or arrival time stay.
    """
    at = F.unix_micros(F.col(arrival_col).cast("timestamp"))
    event = F.unix_micros(F.col(event_col).cast("timestamp"))

    def before(*within: Column) -> Column:
        return F.max("latest").over(Window.partitionBy(*within[:-1]).orderBy(within[-1]).rowsBetween(Window.unboundedPreceding, -1))

    moments = table.where(at.isNotNull()).groupBy(at.alias("_at")).agg(F.max(event).alias("latest"))
    moments = moments.withColumn("second", F.expr("floor(_at / 1000000)")).withColumn("day", F.expr("floor(second / 86400)"))
    seconds_ = moments.groupBy("day", "second").agg(F.max("latest").alias("latest"))
    days = seconds_.groupBy("day").agg(F.max("latest").alias("latest")).select("day", before(F.col("day")).alias("by_day"))
    seconds_ = seconds_.select("day", "second", before(F.col("day"), F.col("second")).alias("by_second")).join(days, "day")
    moments = moments.select("second", "_at", before(F.col("second"), F.col("_at")).alias("by_moment")).join(seconds_, "second")
    passed = moments.select("_at", F.greatest("by_day", "by_second", "by_moment").alias("_latest"))
    late = F.coalesce(event < F.col("_latest") - seconds * 1_000_000, F.lit(False))
    return table.withColumn("_at", at).join(passed, "_at", "left").where(~late).select(*table.columns)


WEEK = 7 * 86_400


def publish_by_arrival(table: DataFrame, time_col: str, folder: str, every: int = WEEK) -> Iterator[None]:
    """Publish ``table`` under ``folder``, one stretch of ``every`` seconds of ``time_col`` after the other.

    Yields whenever a stretch has become visible, all of it at once, so that a stream can take it in
    before the next.  The table is read and written once, in parallel.  Stretches are bound to the
    clock, so they don't depend on the table's size.  A later run, after an interruption or with new
    rows in ``table``, goes on behind the latest row published.  Rows without a time come first, and
    only in the first run.
    """
    spark, at = table.sparkSession, F.unix_micros(F.col(time_col).cast("timestamp"))
    done = [int(p.rsplit("/until-", 1)[1]) for p in matching_paths(spark, f"{folder}/until-*")]
    none = -(2**63)
    rows = table.withColumn("_at", F.coalesce(at, F.lit(none))).withColumn("_stretch", F.expr(f"_at div {every * 1_000_000}"))
    if done:
        rows = rows.where(F.col("_at") > max(done))
    staged = f"{folder}-{uuid.uuid4().hex[:12]}"
    rows.repartitionByRange("_stretch", "_at").write.partitionBy("_stretch").parquet(staged)
    times = spark.read.schema("_at long, _stretch long").parquet(staged)
    for stretch, end in sorted(tuple(r) for r in times.groupBy("_stretch").agg(F.max("_at")).collect()):  # a row per stretch
        move_own(spark, f"{staged}/_stretch={stretch}", f"{folder}/until-{end}")
        yield
    remove_own(spark, staged)


def run_in_order(table: DataFrame, time_col: str, root: str, run: Callable[[DataFrame], None], every: int = WEEK) -> None:
    """Stream a stored table in order of ``time_col``: ``run(stream)`` once for every stretch of time.

    ``run`` must take in all that is available and keep its progress under ``root``.
    """
    spark, folder = table.sparkSession, f"{root}/arrivals"

    def take_in() -> None:
        run(spark.readStream.schema(table.schema).parquet(f"{folder}/until-*"))

    if matching_paths(spark, f"{folder}/until-*"):
        take_in()  # what an interrupted run had published last
    for _ in publish_by_arrival(table, time_col, folder, every):
        take_in()


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet table at ``path`` (a folder of files, or one file).

    A single file is addressed through a one-file glob so the file source can use its
    parent folder as base path.  The schema is taken from the table itself.
    """
    schema = spark.read.parquet(path).schema
    src = path
    if path.endswith(".parquet") and not _is_folder(spark, path):
        src = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(src)


def run_to_end(
    df: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
) -> None:
    """Process everything available now through ``on_batch(batch_df, batch_id)``, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def run_into_store(
    aggregated: DataFrame,
    store_path: str,
    checkpoint: str,
    keys: Sequence[str],
    value: str = "n",
) -> KeyedStore:
    """Run a running aggregation (update mode) and upsert every batch's changed rows."""
    spark = aggregated.sparkSession
    store = KeyedStore(spark, store_path, keys, value)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the merge reads it twice
        try:
            store.merge(batch, f"batch-{batch_id}", mode="replace")
        finally:
            batch.unpersist()

    run_to_end(aggregated, checkpoint, upsert, "update")
    return store
