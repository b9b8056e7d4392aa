"""Packing documents into training sequences of a fixed number of tokens.

Only the count of pieces of each length is planned for, so the plan is as small for a billion
documents as for a thousand.  The plan first fills sequences exactly: for each length, longest
first, the gap it leaves is looked up among single lengths, then sums of two and of three, and
a combination is used as often as its lengths are available.  What is left goes by best fit.
Pieces then take the places planned for their length in the order of their number.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import encoder, read_tokenizer
from tessera.llm.text import light_batches
from tessera.session import work_dir

CAPACITY = 2048


class _Stock:
    """How many pieces of each length are left, and which sums of two lengths they can make."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.pairs = np.zeros(2 * capacity + 1, np.int64)
        have = np.flatnonzero(self.left)
        for a in have:
            self.pairs[a + have[have >= a]] += 1

    def take(self, combination: tuple[int, ...], times: int) -> None:
        for length, n in Counter(combination).items():
            self.left[length] -= n * times
            if not self.left[length]:
                have = np.flatnonzero(self.left)
                self.pairs[length + have] -= 1
                self.pairs[2 * length] -= 1

    def times(self, combination: tuple[int, ...]) -> int:
        return min(int(self.left[length]) // n for length, n in Counter(combination).items())

    def complements(self, length: int, capacity: int) -> Iterator[tuple[int, ...]]:
        """Up to three available lengths that add up to what ``length`` leaves, larger ones first."""
        gap = capacity - length
        if 0 < gap and self.left[gap]:
            yield (gap,)
        yield from self._two(gap)
        first = np.flatnonzero(self.left[: max(gap - 1, 0)])
        for a in first[self.pairs[gap - first] > 0][::-1].tolist():
            yield from ((a, *two) for two in self._two(gap - a) if two[0] <= a)

    def _two(self, total: int) -> Iterator[tuple[int, int]]:
        if total >= 2 and self.pairs[total]:
            a = np.arange((total + 1) // 2, total)
            for x in a[(self.left[a] > 0) & (self.left[total - a] > 0)].tolist():
                yield x, total - x


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences get each; every piece is in exactly one."""
    stock, plan = _Stock(counts, capacity), []
    for length in range(capacity, 0, -1):
        while stock.left[length]:
            found = [()] if length == capacity else stock.complements(length, capacity)
            best = next(((c, n) for x in found if (n := stock.times(c := (length, *x)))), None)
            if not best:
                break
            stock.take(*best)
            plan.append(best)
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        n = int(stock.left[length])
        while n and (gap := min((g for g, groups in open_.items() if g >= length and groups), default=0)):
            combination, times = open_[gap].pop()
            used = min(n, times)
            if used < times:
                open_[gap].append((combination, times - used))
            open_[gap - length].append(((*combination, length), used))
            n -= used
        each = capacity // length
        for size, times in ((each, n // each), (n % each, 1)):
            if size and times:
                open_[capacity - size * length].append(((length,) * size, times))
    return plan + [group for groups in open_.values() for group in groups]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length: the first number of the run, its first sequence and the offset."""
    rows, used, sequence = [], Counter(), 0
    for combination, times in plan:
        offset = 0
        for length in combination:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    rows.sort()
    length, first, sequence_, offset = np.array(rows or [(0, 0, 0, 0)], np.int64).T
    return {"key": (length << 44) + first, "first": first, "sequence": sequence_, "offset": offset}


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Encode documents and cut the long ones: a row per piece with its number within task and length.

    ``keep_ids`` adds the ids themselves.
    """
    definition, end = read_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"][: 8 if keep_ids else 7]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen, encode = TaskContext.get().partitionId(), Counter(), encoder(definition).encode
        for batch in (b for big in batches for b in light_batches(big)):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode([t or "" for t in batch.column("text").to_pylist()])):
                ids += end
                n = len(ids) // 4
                ends = range((n - 1) % capacity + 1, n + 1, capacity)
                start = 0
                for piece, stop in enumerate(ends):
                    own = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), task, seen[stop - start], np.frombuffer(own, "<i4"))[: len(names)])
                    seen[stop - start] += 1
                    start = stop
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, and
    with ``keep_ids`` also ids.  A null or empty text is
    its end id alone; a text over the capacity is cut so that only its first piece may be shorter
    than a sequence.  Repeated rows are packed as often as they occur, and other columns ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "pieces")
    encode_pieces(docs, tokenizer, capacity, end_id, keep_ids).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    places = _places(plan_sequences(counts, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    numbered = pieces.join(by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before")), ["length", "task"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(places["key"], (length.to_numpy() << 44) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": places["sequence"][run] + number - places["first"][run], "offset": places["offset"][run]})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    # only the numbers pass through Python, the ids stay where they are
    return numbered.select(*columns, place("length", F.col("number") + F.col("before")).alias("place")).select(*columns, "place.*")


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ids and the documents in them, in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    found = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return found.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document of ``documents`` into sequences of 2,048 tokens."""
    from tessera.llm.tables import documents, tokenizer_file

    return pack_documents(documents(spark, tables_dir), tokenizer or tokenizer_file())
