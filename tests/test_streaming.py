"""Streaming jobs resume from saved progress without losing or double-counting rows."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from row_checks import assert_same_rows, duck_rows
from tessera.operators import text as T
from tessera.plans import cluster as C
from tessera.sources.store import KeyedStore
from tessera.streaming import jobs as ST
from tessera.streaming.core import run_in_order, run_to_end

# Made-up lines for the test: repeated ids, a null, empty and all-space lines.
BATCH_A = [(1, "a b  c"), (2, None), (3, ""), (4, "   "), (5, "b\tb")]
BATCH_B = [(6, "c a"), (1, "a b  c"), (7, "Ω é é")]
BATCH_C = [(8, "z"), (6, "c a")]


def _write(folder: str, name: str, rows) -> None:
    table = pa.table({"line_id": pa.array([r[0] for r in rows], pa.int64()), "line": pa.array([r[1] for r in rows], pa.string())})
    pq.write_table(table, os.path.join(folder, name))


def _counts(rows):
    return {r.word: r.n for r in rows}


def _batch_counts(spark, rows, distinct=False):
    df = spark.createDataFrame(rows, "line_id long, line string")
    if distinct:
        df = df.dropDuplicates(["line_id"])
    return _counts(T.word_count(df).collect())


def _folders():
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    src = os.path.join(base, "lines")
    os.makedirs(src)
    return src, os.path.join(base, "state")


def test_word_count_stream_resumes_after_stop(spark):
    src, root = _folders()
    _write(src, "part-a.parquet", BATCH_A)
    _write(src, "part-b.parquet", BATCH_B)
    first = ST.word_count_stream(spark, src, root)
    assert _counts(first.current().collect()) == _batch_counts(spark, BATCH_A + BATCH_B)
    # Restart with nothing new: nothing changes.
    again = ST.word_count_stream(spark, src, root)
    assert _counts(again.current().collect()) == _batch_counts(spark, BATCH_A + BATCH_B)
    # New file after the stop: only the new rows are added.
    _write(src, "part-c.parquet", BATCH_C)
    final = ST.word_count_stream(spark, src, root)
    assert _counts(final.current().collect()) == _batch_counts(spark, BATCH_A + BATCH_B + BATCH_C)


def test_dedup_stream_remembers_ids_across_restarts(spark):
    src, root = _folders()
    _write(src, "part-a.parquet", BATCH_A)
    ST.dedup_word_count_stream(spark, src, root)
    _write(src, "part-b.parquet", BATCH_B)
    _write(src, "part-c.parquet", BATCH_C)
    store = ST.dedup_word_count_stream(spark, src, root)
    assert _counts(store.current().collect()) == _batch_counts(spark, BATCH_A + BATCH_B + BATCH_C, distinct=True)


def test_keyed_store_merge_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tessera-store-"), uuid.uuid4().hex)
    store = KeyedStore(spark, path, ["word"])
    base = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n bigint")
    delta = spark.createDataFrame([("b", 3), ("c", 1)], "word string, n bigint")
    assert store.merge(base, "base")
    assert store.merge(delta, "d1")
    assert not store.merge(delta, "d1")
    assert _counts(store.current().collect()) == {"a": 2, "b": 4, "c": 1}
    assert store.merge(spark.createDataFrame([("a", 9)], "word string, n bigint"), "r1", mode="replace")
    assert _counts(store.current().collect()) == {"a": 9, "b": 4, "c": 1}


def test_point_assignment_stream_replays_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="tessera-points-")
    src = os.path.join(base, "points")
    os.makedirs(src)
    # Made-up observations: one valid, one too short, one with NaN, one repeated row.
    rows = [(1, [0.0] * 8, "u1"), (2, [1.0] * 7, "u1"), (3, [float("nan")] + [0.0] * 7, "u2"), (1, [0.0] * 8, "u1")]
    table = pa.table({
        "point_id": pa.array([r[0] for r in rows], pa.int64()),
        "features": pa.array([r[1] for r in rows], pa.list_(pa.float64())),
        "source": pa.array([r[2] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(src, "part-a.parquet"))
    centers = {0: tuple([0.0] * 8), 1: tuple([5.0] * 8)}
    root = os.path.join(base, "state")
    ST.point_assignment_stream(spark, src, centers, root)
    ST.point_assignment_stream(spark, src, centers, root)
    got = sorted((r.point_id, r.cluster) for r in spark.read.parquet(f"{root}/assigned").collect())
    assert got == [(1, 0), (1, 0)]
    reasons = sorted((r.point_id, r.reason) for r in spark.read.parquet(f"{root}/quarantine").collect())
    assert reasons == [(2, "wrong_length"), (3, "not_finite")]


STREAM_CASES = [
    ("streaming_word_count", ST.streaming_word_count, ST.STREAMING_WORD_COUNT_SQL),
    ("streaming_dedup_word_count", ST.streaming_dedup_word_count, ST.STREAMING_DEDUP_WORD_COUNT_SQL),
    ("streaming_windowed_word_count", ST.streaming_windowed_word_count, ST.STREAMING_WINDOWED_WORD_COUNT_SQL),
    ("streaming_word_count_watermark", ST.streaming_word_count_watermark, ST.STREAMING_WORD_COUNT_WATERMARK_SQL),
    ("streaming_in_degree", ST.streaming_in_degree, ST.STREAMING_IN_DEGREE_SQL),
    ("streaming_point_assignment", ST.streaming_point_assignment, C.STREAMING_POINT_ASSIGNMENT_SQL),
    ("streaming_cluster_counts", ST.streaming_cluster_counts, C.STREAMING_CLUSTER_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_ends_at_the_batch_answer(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql))


def test_merge_runs_again_after_a_kill(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tessera-store-"), "counts")
    store = KeyedStore(spark, path, ["word"])
    store.merge(spark.createDataFrame([("a", 2)], "word string, n bigint"), "b0")
    # What a killed merge leaves: a copy without its ledger row, and an unfinished ledger write.
    os.makedirs(os.path.join(path, "v000001-dead", "_temporary", "0"))
    os.makedirs(os.path.join(path, "ledger", "_temporary", "0"))
    delta = spark.createDataFrame([("a", 1), ("b", 1)], "word string, n bigint")
    assert store.merge(delta, "b1") and not store.merge(delta, "b1")
    assert _counts(store.current().collect()) == {"a": 3, "b": 1}


def test_watermark_drops_only_late_lines(spark, small):
    every = {(r.window_start, r.word): r.n for r in ST.streaming_windowed_word_count(spark, small).collect()}
    timely = {(r.window_start, r.word): r.n for r in ST.streaming_word_count_watermark(spark, small).collect()}
    assert sum(timely.values()) < sum(every.values())
    assert all(n <= every[k] for k, n in timely.items())


def test_jobs_resume_from_their_state_folder(spark, small):
    state = os.path.join(tempfile.mkdtemp(prefix="tessera-state-"), "s")
    first = sorted(map(repr, ST.streaming_kmeans(spark, small, state=state).collect()))
    assert sorted(map(repr, ST.streaming_kmeans(spark, small, state=state).collect())) == first


def test_merge_rewrites_only_the_buckets_it_touches(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tessera-store-"), "counts")
    store = KeyedStore(spark, path, ["word"], buckets=16)
    words = [(f"w{i}", i) for i in range(200)]
    store.merge(spark.createDataFrame(words, "word string, n bigint"), "all")
    files = lambda: {os.path.join(d, f) for d, _, own in os.walk(path) for f in own if f.endswith(".parquet") and "ledger" not in d}
    before = files()
    store.merge(spark.createDataFrame([("w7", 1)], "word string, n bigint"), "one")
    assert len(files() - before) == 1 and len(before - files()) == 1  # one bucket written, its old state removed
    assert _counts(store.current().collect()) == dict(words) | {"w7": 8}
    assert store.superseded() == []
    # what a merge killed before its ledger row leaves behind is reported, not read
    os.makedirs(os.path.join(path, "v000002-dead", "_bucket=3"))
    assert [p.split("/")[-2] for p in store.superseded()] == ["v000002-dead"]
    assert _counts(store.current().collect()) == dict(words) | {"w7": 8}


def test_interrupted_split_loses_no_rows(spark, small):
    table = spark.read.parquet(os.path.join(small, "points.parquet"))
    root = tempfile.mkdtemp(prefix="tessera-arrivals-")
    seen: list[int] = []

    def run(stop_at: int | None):
        def batch(df, batch_id):
            seen.append(df.count())

        def take(stream):
            if len(seen) == stop_at:
                raise KeyboardInterrupt
            run_to_end(stream.select("point_id"), f"{root}/checkpoint", batch, "append")

        run_in_order(table, "observed_at", root, take, every=86_400)

    with pytest.raises(KeyboardInterrupt):
        run(3)
    assert len(seen) == 3 and sum(seen) < table.count()
    run(None)
    assert sum(seen) == table.count() and len(seen) > 10
    run(None)  # nothing new
    assert sum(seen) == table.count()
