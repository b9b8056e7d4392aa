"""Token-id files with constant-time access by document key.

A store is a folder on shared storage with, per shard, ``NAME.ids`` (the raw ids of all its
documents, little-endian unsigned, of two bytes if the vocabulary allows, else of four) and ``NAME.idx``
(NumPy arrays one after another: keys, bounds in ids, bytes per id, the perfect hash's bit arrays, and
per hash number a fingerprint, the first document with that key and how many follow), and a Parquet
table ``shards`` that lists the shards in key order with their smallest and largest keys.  Names are unique to a task attempt and only the table makes them count,
so an attempt that is lost leaves nothing that is read.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.encoding import encoder, read_tokenizer
from tessera.llm.perfect_hash import PerfectHash, fingerprints
from tessera.llm.storage import open_storage
from tessera.llm.text import light_batches
from tessera.session import work_dir

_SHARDS = "part int, name string, n_docs long, n_ids long, low long, high long"
_DOCS = "part int, doc_id long, place long, n_tokens long, ids_crc32 long"


def _index(keys: np.ndarray, present: np.ndarray, bounds: np.ndarray, width: int) -> bytes:
    distinct, first, count = np.unique(keys[present], return_index=True, return_counts=True)
    first = np.flatnonzero(present)[first]
    table = PerfectHash.build(distinct)
    number = table.lookup(distinct)
    slots = np.zeros(len(distinct), [("fingerprint", "<u4"), ("first", "<u4"), ("count", "<u4")])
    slots["fingerprint"][number], slots["first"][number], slots["count"][number] = fingerprints(distinct), first, count
    out = io.BytesIO()
    for a in (keys, present, bounds, np.array(width), slots, *(np.packbits(b) for b in table.levels), np.array([len(b) for b in table.levels], np.int64)):
        np.save(out, a)
    return out.getvalue()


class Shard:
    """One shard, opened for keyed reads; only its index is held in memory."""

    def __init__(self, folder: str, name: str) -> None:
        store, path = open_storage(folder)
        with store.open_input_stream(f"{path}/{name}.idx") as f:
            data = io.BytesIO(f.read())
        arrays = []
        while data.tell() < len(data.getbuffer()):
            arrays.append(np.load(data))
        self.keys, self.present, self.bounds, width, self.slots, *bits, sizes = arrays
        self.width = int(width)
        self.table = PerfectHash([np.unpackbits(b, count=n).astype(bool) for b, n in zip(bits, sizes)])
        self.ids = store.open_input_file(f"{path}/{name}.ids")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each key: the first document that has it and how many follow one another (0: none)."""
        if not len(self.slots):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        number = self.table.lookup(keys)
        slot = self.slots[np.maximum(number, 0)]
        found = (number >= 0) & (slot["fingerprint"] == fingerprints(keys))
        found &= self.keys[slot["first"]] == keys  # absent keys can have a present one's fingerprint
        return slot["first"].astype(np.int64), np.where(found, slot["count"], 0).astype(np.int64)

    def read(self, document: int) -> np.ndarray:
        """The ids of one document, little-endian unsigned 32-bit."""
        start, end = self.bounds[document : document + 2].tolist()
        return np.frombuffer(self.ids.read_at((end - start) * self.width, start * self.width), f"<u{self.width}").astype("<u4")

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key."""
        first, count = (int(x[0]) for x in self.find(np.array([key], np.int64)))
        return [self.read(d) for d in range(first, first + count)]


class Store:
    """A whole store, opened for keyed reads: only shards whose range of keys holds a key are opened."""

    def __init__(self, folder: str) -> None:
        from pyarrow import parquet

        self.folder, (store, path) = folder, open_storage(folder)
        shards = parquet.read_table(f"{path}/shards", filesystem=store, columns=["part", "name", "low", "high"])
        shards = shards.filter(shards.column("low").is_valid()).sort_by("part")
        self.names = shards.column("name").to_pylist()
        self.low, self.high = (shards.column(c).to_numpy() for c in ("low", "high"))
        self.open: dict[str, Shard] = {}

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key; none if it isn't stored."""
        # shards are in key order; documents with one key may fill several
        own = self.names[np.searchsorted(self.high, key) : np.searchsorted(self.low, key, "right")]
        for name in own:
            if name not in self.open:
                self.open[name] = Shard(self.folder, name)
        return [ids for name in own for ids in self.open[name].get(key)]


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, shards: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    Every document ends with ``end_id``; a null or empty text is that id alone.  Documents with
    the same doc_id follow one another in any order, spread over shards if there are many, and
    those without doc_id come first and are not indexed.  Other columns are ignored.
    ``shards`` defaults to the session's number of shuffle partitions.
    """
    definition, end = read_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.monotonically_increasing_id()).alias("tie"))
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(shards, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, path = open_storage(folder)
        store.create_dir(path, recursive=True)
        own = encoder(definition)
        encode, width = own.encode, 2 if max(own.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        keys, present, sizes = [], [], [np.zeros(1, np.int64)]
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in (b for big in batches for b in light_batches(big)):
                ids = [x + end for x in encode([t or "" for t in batch.column("text").to_pylist()])]
                out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}").tobytes())
                sizes.append(np.array([len(x) // 4 for x in ids], np.int64))
                keys.append(batch.column("doc_id").fill_null(0).to_numpy())
                present.append(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
        if keys:
            bounds, own = np.cumsum(np.concatenate(sizes)), np.concatenate(keys)[np.concatenate(present)]
            with store.open_output_stream(f"{path}/{name}.idx") as out:
                out.write(_index(np.concatenate(keys), np.concatenate(present), bounds, width))
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "name": name, "n_docs": len(bounds) - 1, "n_ids": int(bounds[-1]), "low": own.min() if len(own) else None, "high": own.max() if len(own) else None}],
                pa.schema([("part", pa.int32()), ("name", pa.string()), *((c, pa.int64()) for c in ("n_docs", "n_ids", "low", "high"))]),
            )

    ordered.mapInArrow(write, _SHARDS).write.parquet(f"{folder}/shards")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids before it in the store), n_tokens, ids_crc32.

    Each document with a key is found through the index, so a key that it misplaces fails here.
    """
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards")
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.withColumn("before", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            shard = Shard(folder, row["name"])
            first, count = shard.find(shard.keys)
            order = np.arange(len(shard.keys))
            if np.any(shard.present & ((order < first) | (order >= first + count))):
                raise ValueError(f"the index of {row['name']} misplaces a key")
            crc = [zlib.crc32(shard.read(d)) for d in range(len(order))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(order), row["part"], np.int32)),
                    pa.array(shard.keys, mask=~shard.present),
                    pa.array(shard.bounds[:-1] + row["before"]),
                    pa.array(np.diff(shard.bounds)),
                    pa.array(crc, pa.int64()),
                ],
                ["part", "doc_id", "place", "n_tokens", "ids_crc32"],
            )

    spread = shards.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
    return spread.mapInArrow(read, _DOCS).select("doc_id", F.col("place").alias("start"), "n_tokens", "ids_crc32")


def token_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document of ``documents`` as a store and read it back by key."""
    from tessera.llm.tables import documents, tokenizer_file

    folder = work_dir(spark, "token-ids")
    write_store(documents(spark, tables_dir), folder, tokenizer or tokenizer_file())
    return read_store(spark, folder)
