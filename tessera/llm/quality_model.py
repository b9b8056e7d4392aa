"""A quality score for texts, learned from labelled ones.

Words get vectors by random indexing: every word has a sparse random index vector, and a word's
vector is the sum of the index vectors of the words around it, over all texts.  A text is the mean
and the spread of its words' vectors.  A network of two layers turns that into a probability, which
a temperature fitted on rows set aside keeps from being too sure.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import byte_texts, mix, small_batches, word_hashes

#: Words share this many vectors by hash, so the table has a fixed size.
WORDS, SIZE = 1 << 15, 32
_NEAR = (1, 2)
_PART = 512


def _index(h: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two places of a word's index vector that aren't 0, and their signs."""
    m = mix(h ^ np.uint64(0x1F83D9ABFB41BD6B))
    return [((m >> np.uint64(s)) % np.uint64(SIZE), 1.0 - 2.0 * ((m >> np.uint64(s + 30)) & np.uint64(1)).astype(np.float64)) for s in (0, 8)]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector per word hash, from the neighbours of every word in every text of ``docs``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORDS * SIZE)
        for batch in (b for big in batches for b in small_batches(big)):
            texts = [word_hashes(t) for t in byte_texts(batch.column("text"))]
            h = np.concatenate([np.zeros(0, np.uint64), *texts])
            doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            row = ((h % np.uint64(WORDS)) * np.uint64(SIZE)).astype(np.int64)
            for place, sign in _index(h):
                place = place.astype(np.int64)
                for d in _NEAR:
                    same = (doc[d:] == doc[:-d]).astype(np.float64)
                    total += np.bincount(row[d:] + place[:-d], sign[:-d] * same, WORDS * SIZE)
                    total += np.bincount(row[:-d] + place[d:], sign[d:] * same, WORDS * SIZE)
        parts = total.astype("<f4").reshape(-1, _PART * SIZE)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for part, values in ((p, v) for b in batches for p, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            sums[part] = sums.get(part, 0.0) + np.frombuffer(values, "<f4").astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.astype("<f4").tobytes() for v in sums.values()], pa.binary())], ["part", "sums"])

    schema = "part int, sums binary"
    merged = docs.select("text").mapInArrow(gather, schema).repartition(WORDS // _PART, "part").mapInArrow(add, schema)
    table = np.zeros((WORDS // _PART, _PART * SIZE), np.float32)
    for row in merged.collect():  # a table of fixed size
        table[row["part"]] = np.frombuffer(bytes(row["sums"]), "<f4")
    table = table.reshape(WORDS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word vectors; zeros for a text without words."""
    which = (word_hashes(text) % np.uint64(WORDS)).astype(np.int64)
    if not len(which):
        return np.zeros(2 * SIZE, np.float32)
    total, squares = np.zeros(SIZE), np.zeros(SIZE)
    for at in range(0, len(which), 1 << 16):
        own = vectors[which[at : at + (1 << 16)]]
        total += own.sum(0)
        squares += np.einsum("ij,ij->j", own, own)
    mean = total / len(which)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / len(which) - mean**2, 0))]).astype(np.float32)


@dataclass
class QualityNetwork:
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, good: np.ndarray, hidden: int = 32, rounds: int = 600, seed: int = 1) -> QualityNetwork:
    """Train on four fifths of the rows; the last fifth sets the temperature."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(x))
    aside, own = order[: len(x) // 5], order[len(x) // 5 :]
    net = QualityNetwork(x[own].mean(0), x[own].std(0) + 1e-6, [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    data, y = (x[own] - net.centre) / net.scale, good[own].astype(np.float64)
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    for step in range(1, rounds + 1):
        w1, b1, w2, b2 = net.layers
        inner = np.maximum(data @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -30, 30))) - y) / len(y)
        back = np.outer(error, w2) * (inner > 0)
        gradients = [data.T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, np.array([error.sum()])]
        for p, g, m, v in zip(net.layers, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(aside):
        margin, sign = net.margins(x[aside]), np.where(good[aside], 1.0, -1.0)
        losses = {t: np.logaddexp(0, -sign * margin / t).mean() for t in np.geomspace(0.25, 16, 61)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def _features(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in small_batches(big)):
            x = [pooled(t, sent.value).tobytes() for t in byte_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(x, pa.binary())], ["good", "x"])

    return docs.select("good", "text").mapInArrow(pool, "good boolean, x binary")


def fit_quality(labelled: DataFrame, vectors: np.ndarray) -> QualityNetwork:
    """Fit on all of ``labelled`` (text, good), which the caller keeps to a bounded number of rows.

    Without any labelled text, every score is one half.
    """
    rows = _features(labelled.where("good is not null"), vectors).collect()
    if not rows:
        return QualityNetwork(np.zeros(2 * SIZE), np.ones(2 * SIZE), [np.zeros((2 * SIZE, 1)), np.zeros(1), np.zeros(1), np.zeros(1)])
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float32).reshape(len(rows), -1).astype(np.float64)
    return fit_network(x, np.array([r["good"] for r in rows]))


def add_quality(docs: DataFrame, vectors: np.ndarray, net: QualityNetwork) -> DataFrame:
    """doc_id and score of every row of ``docs`` (doc_id, text); a null text counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast((vectors, net))  # both of fixed size

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model = sent.value
        for batch in (b for big in batches for b in small_batches(big)):
            x = np.array([pooled(t, table) for t in byte_texts(batch.column("text"))]).reshape(-1, 2 * SIZE)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, tables_dir: str, sample_rows: int = 8000) -> DataFrame:
    """Score every text of ``documents`` as ``labels.quality`` marks it, learning from two of three folds.

    The network learns from at most ``sample_rows`` labelled documents, the word vectors from all texts.
    """
    from tessera.llm.language_id import held_out
    from tessera.llm.tables import documents, table

    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where("quality is not null").where(~held_out("doc_id", 3, 1))
    chosen = labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    vectors = word_vectors(docs)
    net = fit_quality(docs.join(F.broadcast(chosen), "doc_id").select("text", (F.col("quality") == 1).alias("good")), vectors)
    scored = add_quality(docs, vectors, net)
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
