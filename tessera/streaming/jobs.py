"""Streaming jobs: the counting and labelling work on tables that arrive as streams.

Each function takes ``(spark, tables_dir)``, streams the named table from its stored
files, runs the stream to the end of the available input and returns the stored result.
All state (offsets, aggregation state, seen ids) and all outputs live under the folder
``state``, by default a fresh one in the shared checkpoint folder; running the same query
again with the same folder resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import vector_problem
from tessera.operators import kmeans as K
from tessera.operators import text as T
from tessera.session import path_exists, work_dir
from tessera.sources.points import collect_centers, to_points
from tessera.sources.store import KeyedStore
from tessera.streaming.core import drop_late, run_in_order, run_into_store, run_to_end, stream_table

DIM = 8


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _result(store: KeyedStore, schema: str) -> DataFrame:
    if store.version() is None:
        return store.spark.createDataFrame([], schema)
    return store.current()


# --- word counts ----------------------------------------------------------------------


def running_word_count(lines: DataFrame) -> DataFrame:
    """Streaming whitespace word counts (a running aggregation over ``line``)."""
    return T.word_count(lines.select("line"), "line", "whitespace")


def word_count_stream(spark: SparkSession, lines_path: str, root: str) -> KeyedStore:
    """Keep running word counts of a stream of lines in a stored table under ``root``."""
    counts = running_word_count(stream_table(spark, lines_path))
    return run_into_store(counts, f"{root}/counts", f"{root}/checkpoint", ["word"])


def streaming_word_count(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running whitespace word counts over the text lines read as a stream."""
    root = state or work_dir(spark, "stream-word-count")
    store = word_count_stream(spark, _table(tables_dir, "corpus_lines"), root)
    return _result(store, "word string, n bigint")


def dedup_word_count_stream(spark: SparkSession, lines_path: str, root: str) -> KeyedStore:
    """Running word counts where a re-delivered line id counts once, across restarts.

    ``dropDuplicates`` on ``line_id`` keeps every seen id in the checkpointed state, so a
    copy arriving in any later batch (or after a restart) is recognised.
    """
    lines = stream_table(spark, lines_path).select("line_id", "line").dropDuplicates(["line_id"])
    return run_into_store(running_word_count(lines), f"{root}/counts", f"{root}/checkpoint", ["word"])


def streaming_dedup_word_count(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running word counts with re-delivered lines (same line_id) counted once."""
    root = state or work_dir(spark, "stream-dedup-word-count")
    store = dedup_word_count_stream(spark, _table(tables_dir, "corpus_lines"), root)
    return _result(store, "word string, n bigint")


def _hourly(lines: DataFrame) -> DataFrame:
    words = T.words(lines.select("written_at", "line"), "line", "whitespace", keep=["written_at"])
    # grouped by the window itself: a watermark has no effect on groups by its start
    counts = words.groupBy(F.window("written_at", "1 hour").alias("window"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "n")


def streaming_windowed_word_count(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Hourly word counts by write time; late lines are still counted in their hour."""
    root = state or work_dir(spark, "stream-hourly-word-count")
    counts = _hourly(stream_table(spark, _table(tables_dir, "corpus_lines")))
    store = run_into_store(counts, f"{root}/counts", f"{root}/checkpoint", ["window_start", "word"])
    return _result(store, "window_start timestamp, word string, n bigint")


def _timely(lines: DataFrame) -> DataFrame:
    """Lines written at most an hour before the latest one that had arrived by then."""
    spark, arrived = lines.sparkSession, F.coalesce("ingested_at", "written_at").alias("arrived_at")
    folder = work_dir(spark, "timely-lines")
    drop_late(lines.select("line", "written_at", arrived), "written_at", "arrived_at", 3600).write.parquet(folder)
    return spark.read.parquet(folder)


def streaming_word_count_watermark(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Hourly word counts that ignore lines more than one hour behind the latest write time.

    Each line is judged by the lines that arrived before it, so the counts don't depend on where
    micro-batches end.  A line without an arrival time counts as arriving when it was written.
    The watermark then drops no further line; it lets Spark drop the state of hours that can no
    longer change, so the state stays bounded however long the stream runs.
    """
    root = state or work_dir(spark, "stream-hourly-watermark")
    keys = ["window_start", "word"]

    def count(lines: DataFrame) -> None:
        run_into_store(_hourly(lines.withWatermark("written_at", "1 hour")), f"{root}/counts", f"{root}/checkpoint", keys)

    run_in_order(_timely(spark.read.parquet(_table(tables_dir, "corpus_lines"))), "arrived_at", root, count)
    store = KeyedStore(spark, f"{root}/counts", keys)
    return _result(store, "window_start timestamp, word string, n bigint")


# --- graph ----------------------------------------------------------------------------


def streaming_in_degree(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running count of links pointing at each page while crawled pages arrive."""
    root = state or work_dir(spark, "stream-in-degree")
    pages = stream_table(spark, _table(tables_dir, "link_graph"))
    counts = pages.select(F.explode("links").alias("page_id")).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("in_degree")
    )
    store = run_into_store(counts, f"{root}/in_degree", f"{root}/checkpoint", ["page_id"], "in_degree")
    return _result(store, "page_id bigint, in_degree bigint")


# --- points ---------------------------------------------------------------------------


def _k10(spark: SparkSession, tables_dir: str) -> K.Centers:
    return collect_centers(spark.read.parquet(_table(tables_dir, "start_centroids")), ["centroid_set"])["k10"]


def point_assignment_stream(spark: SparkSession, points_path: str, centers: K.Centers, root: str) -> None:
    """Label arriving observations with their nearest centre; invalid rows to quarantine.

    Each micro-batch is written to its own ``batch=<id>`` partition with dynamic overwrite,
    so a batch replayed after a restart replaces its earlier output instead of adding to it.
    """
    raw = stream_table(spark, points_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            labelled = K.assign(batch.where(F.col("reason").isNull()).select("id", "features"), centers, "sqeuclidean")
            (
                labelled.select(F.col("id").alias("point_id"), "cluster", F.lit(batch_id).alias("batch"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch").parquet(f"{root}/assigned")
            )
            (
                batch.where(F.col("reason").isNotNull())
                .select(F.col("id").alias("point_id"), "source", "reason", F.lit(batch_id).alias("batch"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch").parquet(f"{root}/quarantine")
            )
        finally:
            batch.unpersist()

    tagged = raw.select(
        F.col("point_id").alias("id"), F.col("features").cast("array<double>").alias("features"), "source"
    ).withColumn("reason", vector_problem(F.col("features"), DIM))
    run_to_end(tagged, f"{root}/checkpoint", write, "append")


def streaming_point_assignment(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Nearest k10 seed (squared Euclidean) of every arriving valid observation."""
    root = state or work_dir(spark, "stream-point-assignment")
    point_assignment_stream(spark, _table(tables_dir, "points"), _k10(spark, tables_dir), root)
    if not path_exists(spark, f"{root}/assigned"):  # no valid observation so far
        return spark.createDataFrame([], "point_id bigint, cluster int")
    return spark.read.parquet(f"{root}/assigned").select("point_id", "cluster")


def streaming_cluster_counts(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Running number of arriving valid observations nearest to each k10 seed."""
    root = state or work_dir(spark, "stream-cluster-counts")
    centers = _k10(spark, tables_dir)
    pts = to_points(stream_table(spark, _table(tables_dir, "points")), "point_id", "features", DIM).points
    counts = K.assign(pts, centers, "sqeuclidean").groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    store = run_into_store(counts, f"{root}/counts", f"{root}/checkpoint", ["cluster"])
    return _result(store, "cluster int, n bigint")


def streaming_kmeans(spark: SparkSession, tables_dir: str, decay: float = 0.5, state: str | None = None) -> DataFrame:
    """Centres updated after every week of observations from k10, older weeks weighing less.

    For each week, one micro-batch, points are assigned to the current centres and every centre moves to
    ``(c * w * decay + batch_sum) / (w * decay + batch_count)`` with its weight becoming
    ``w * decay + batch_count``.  Only per-cluster sums (k rows) reach the driver.  The
    centres and weights are stored under the batch id after each batch, so a restart
    continues from the last committed batch and a replayed batch is skipped.
    """
    root = state or work_dir(spark, "stream-kmeans")
    seeds = _k10(spark, tables_dir)
    store = KeyedStore(spark, f"{root}/centres", ["cluster"], "state", buckets=1)
    state = {k: (tuple(c), 0.0) for k, c in seeds.items()}
    store.merge(_state_frame(spark, state), "seed", mode="replace")

    def update(batch: DataFrame, batch_id: int) -> None:
        if store.applied(f"batch-{batch_id}"):
            return
        current = {
            int(r["cluster"]): (tuple(r["state"]["center"]), float(r["state"]["weight"]))
            for r in store.current().collect()
        }
        centres = {k: c for k, (c, _) in current.items()}
        run = K.KMeansRun("stream", centres, "sqeuclidean")
        stats = K.assignment_pass(batch.select("features"), [(0, run, centres)], DIM, True).get(0, {})
        new = {}
        for k, (c, w) in current.items():
            if k in stats:
                n, _, mean = stats[k]
                old_w = w * decay
                new[k] = (tuple((ci * old_w + mi * n) / (old_w + n) for ci, mi in zip(c, mean)), old_w + n)
            else:
                new[k] = (c, w * decay)
        store.merge(_state_frame(spark, new), f"batch-{batch_id}", mode="replace")

    def learn(observed: DataFrame) -> None:
        run_to_end(to_points(observed, "point_id", "features", DIM).points, f"{root}/checkpoint", update, "append")

    run_in_order(spark.read.parquet(_table(tables_dir, "points")), "observed_at", root, learn)
    return store.current().select(
        "cluster", F.col("state.center").alias("center"), F.col("state.weight").alias("weight")
    )


def _state_frame(spark: SparkSession, state: dict) -> DataFrame:
    rows = [(int(k), ([float(v) for v in c], float(w))) for k, (c, w) in sorted(state.items())]
    return spark.createDataFrame(rows, "cluster int, state struct<center: array<double>, weight: double>")


# --- the same results as batch DuckDB statements --------------------------------------

_WS = r"regexp_extract_all(line, '[^ \t\n\r\f]+')"
STREAMING_WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM (SELECT unnest({_WS}) AS word FROM corpus_lines) GROUP BY word"
STREAMING_DEDUP_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({_WS}) AS word FROM (SELECT DISTINCT line_id, line FROM corpus_lines))
GROUP BY word
"""
STREAMING_WINDOWED_WORD_COUNT_SQL = f"""
SELECT CAST(date_trunc('hour', written_at) AS TIMESTAMP) AS window_start, word, count(*) AS n
FROM (SELECT written_at, unnest({_WS}) AS word FROM corpus_lines) GROUP BY 1, 2
"""
STREAMING_WORD_COUNT_WATERMARK_SQL = f"""
WITH arrived AS (SELECT line, written_at, coalesce(ingested_at, written_at) AS arrived_at FROM corpus_lines),
moments AS (SELECT arrived_at, max(written_at) AS latest FROM arrived GROUP BY 1),
passed AS (SELECT arrived_at, max(latest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM moments)
SELECT CAST(date_trunc('hour', written_at) AS TIMESTAMP) AS window_start, word, count(*) AS n
FROM (SELECT written_at, unnest({_WS}) AS word FROM arrived JOIN passed USING (arrived_at)
      WHERE passed.latest IS NULL OR written_at >= passed.latest - INTERVAL 1 HOUR) GROUP BY 1, 2
"""
STREAMING_IN_DEGREE_SQL = "SELECT unnest(links) AS page_id, count(*) AS in_degree FROM link_graph GROUP BY 1"
