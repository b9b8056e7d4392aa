"""Exact search for the vectors with the largest inner product, by segment statistics.

Vectors are cut into one, four and sixteen segments.  From the means and deviations of its segments
follows how large an inner product (or how small a distance) can be at best: segment by segment,
length times (product of means + product of deviations).  Candidates whose best case stays below
the k-th score of a part of the rows drop out, coarse segments first; the rest are computed exactly.

The searched rows stay in their partitions.  Queries are stored once, and each task reads them block by
block; only the best k rows of each query in each partition are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import open_storage
from tessera.session import work_dir

SEGMENTS = (1, 4, 16)
QUERY_ROWS, CANDIDATE_ROWS = 512, 8192
#: Components of searched rows that a task holds while it reads the queries once: 32 MB.
HELD_COMPONENTS = 4_000_000
FLOOR_ROWS = 1024


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row: means and deviations of its segments, weighted so that a product of rows is a bound."""
    out = []
    for part in np.array_split(x.astype(np.float64), min(segments, max(1, x.shape[1])), axis=1):
        root = np.sqrt(part.shape[1])
        out += [part.mean(1) * root, part.std(1) * root] if part.shape[1] else []
    return np.column_stack(out) if out else np.zeros((len(x), 1))


def _scores(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, as doubles where these hold every possible sum exactly."""
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * q.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return q.astype(kind) @ c.astype(kind).T


def best_of_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each query, up to ``k`` best rows of a block: query ids, row ids, scores. Integer vectors."""
    alive, floor = q_ids[:, None] != c_ids, np.full(len(q), -np.inf)
    some = slice(0, max(FLOOR_ROWS, 2 * k))
    if len(c[some]) > k:  # the k-th best of some rows: no lower score can be among the k best of all
        floor = np.partition(np.where(alive[:, some], _scores(q, c[some]), -np.inf), -k, axis=1)[:, -k]
    length = np.sqrt((q.astype(np.float64) ** 2).sum(1)), np.sqrt((c.astype(np.float64) ** 2).sum(1).max(initial=0))
    least = (floor - 1e-9 * length[0] * length[1] - 1e-3)[:, None]  # leaves room for rounding in the bounds
    for segments in SEGMENTS:
        alive &= segment_statistics(q, segments) @ segment_statistics(c, segments).T >= least
        left = alive.any(0)
        c_ids, c, alive = c_ids[left], c[left], alive[:, left]
    score = _scores(q, c)
    qi, ci = np.nonzero(alive & (score >= floor[:, None]))
    return _first_k(q_ids[qi], c_ids[ci], score[qi, ci].astype(np.int64), k)


def _first_k(query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, equal ones by row id."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], row[keep], score[keep]


def _by_size(batch: pa.RecordBatch, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, those of one length together, at most ``rows`` at once."""
    size = pa.compute.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
    for n in np.unique(size):
        own = batch.filter(pa.array(size == n))
        for part in (own.slice(at, rows) for at in range(0, own.num_rows, rows)):
            yield part.column("vec_id").to_numpy(), part.column("v").flatten().to_numpy().reshape(part.num_rows, int(n))


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The searched rows of a task, as many blocks at a time as it may hold."""
    waiting, components = [], 0
    for batch in batches:
        waiting.append(batch)
        components += len(batch.column("v").flatten())
        if components >= HELD_COMPONENTS:
            yield _joined(waiting)
            waiting, components = [], 0
    if waiting:
        yield _joined(waiting)


def _joined(batches: list[pa.RecordBatch]) -> list[tuple[np.ndarray, np.ndarray]]:
    return [block for whole in pa.Table.from_batches(batches).combine_chunks().to_batches() for block in _by_size(whole, CANDIDATE_ROWS)]


def _stored(folder: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of the queries in a folder of Parquet files."""
    storage, path = open_storage(folder)
    for file in sorted(f.path for f in storage.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet")):
        with storage.open_input_file(file) as opened:
            for batch in pa.parquet.ParquetFile(opened).iter_batches(QUERY_ROWS, columns=["vec_id", "v"]):
                yield from _by_size(batch, QUERY_ROWS)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``vectors`` with the largest inner product.

    Both have vec_id and v, an array of integers without nulls, whose products must fit 64 bits.
    Returns query_id, rank from 1, vec_id and score; equal scores go to the smaller vec_id.  A
    query isn't compared with its own vec_id, nor vectors with those of another length.
    """
    whole = F.col("vec_id").cast("long").alias("vec_id"), F.col("v").cast("array<long>").alias("v")
    asked = f"{work_dir(vectors.sparkSession, 'vectors')}/queries"
    queries.select(*whole).write.parquet(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _held(batches):
            for q_ids, q in _stored(asked):
                found = [best_of_block(q_ids, q, c_ids, c, k) for c_ids, c in held if c.shape[1] == q.shape[1]]
                if found:
                    best = _first_k(*(np.concatenate(column) for column in zip(*found)), k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["query_id", "vec_id", "score"])

    found = vectors.select(*whole).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and v: floor(scale * component) of each vector that has no null or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("v"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of ``embeddings`` among all others."""
    from tessera.llm.tables import table

    vectors = whole_vectors(table(spark, tables_dir, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
