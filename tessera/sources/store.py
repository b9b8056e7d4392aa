"""A stored keyed table that is updated by idempotent, batch-identified merges.

Rows lie in buckets by a hash of their keys.  Layout under the table's folder::

    v000000-<id>/_bucket=0/ ...   the buckets that a merge wrote
    ledger/                       a row per commit: version, batch_id, folder, its buckets

A merge reads and rewrites only the buckets that its rows fall into, in a folder of its own, and adds
its ledger row last.  One that is killed in between leaves a folder that nothing refers to, and can
simply run again.  Merging a batch id that the ledger already holds is a no-op, which makes replays
after a restart (for example a streaming micro-batch re-run from its checkpoint) safe.

After a commit the buckets that it replaced are removed if this process wrote them.  Those of earlier
runs stay; :meth:`KeyedStore.superseded` lists them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tessera.session import matching_paths, path_exists, remove_own

MODES = ("add", "replace")
_LEDGER = "version int, batch_id string, folder string, buckets int, written array<int>, rows string"
_BUCKET = "_bucket"


class KeyedStore:
    """``buckets`` counts when the table is created; by default it is the number of shuffle partitions."""

    _made: set[str] = set()  # folders that this process wrote, in any store

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], value: str = "n", buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.value = value
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # --- ledger ---------------------------------------------------------------------
    def _ledger(self) -> list:
        if not path_exists(self.spark, f"{self.path}/ledger"):
            return []
        return sorted(self.spark.read.schema(_LEDGER).parquet(f"{self.path}/ledger").collect(), key=lambda r: r["version"])

    def applied(self, batch_id: str) -> bool:
        return any(r["batch_id"] == batch_id for r in self._ledger())

    def version(self) -> int | None:
        led = self._ledger()
        return led[-1]["version"] if led else None

    @staticmethod
    def _places(ledger: list) -> dict[int, str]:
        """The folder that holds the latest state of each bucket."""
        return {bucket: r["folder"] for r in ledger for bucket in r["written"]}

    def superseded(self) -> list[str]:
        """Buckets on storage that hold no current rows: replaced ones of earlier runs, and remains of killed merges."""
        current = {f"{folder}/{_BUCKET}={bucket}" for bucket, folder in self._places(self._ledger()).items()}
        found = matching_paths(self.spark, f"{self.path}/v*/{_BUCKET}=*")
        return [p for p in found if "/".join(p.split("/")[-2:]) not in current]

    # --- reading and writing --------------------------------------------------------
    def _read(self, ledger: list, only: set[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(ledger[-1]["rows"]))
        folders: dict[str, list[int]] = {}
        for bucket, folder in self._places(ledger).items():
            if only is None or bucket in only:
                folders.setdefault(folder, []).append(bucket)
        reader = self.spark.read.schema(StructType(schema.fields).add(_BUCKET, IntegerType()))
        parts = [reader.parquet(f"{self.path}/{folder}").where(F.col(_BUCKET).isin(own)) for folder, own in folders.items()]
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], schema).withColumn(_BUCKET, F.lit(0))

    def current(self) -> DataFrame:
        """The latest committed state of the table, to be read before the next merge."""
        led = self._ledger()
        if not led:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self._read(led).drop(_BUCKET)

    def merge(self, delta: DataFrame, batch_id: str, mode: str = "add") -> bool:
        """Merge ``delta`` (keys + value) as batch ``batch_id``; False if already merged.

        ``"add"`` adds values to existing keys and inserts new ones (count deltas);
        ``"replace"`` overwrites the value of every key present in ``delta`` (running
        totals).  The first merge creates the table.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}")
        led = self._ledger()
        if any(r["batch_id"] == batch_id for r in led):
            return False
        buckets = led[0]["buckets"] if led else self.buckets
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int").alias(_BUCKET)
        delta = delta.select(*self.keys, self.value, bucket).persist()  # read twice
        try:
            touched = sorted(r[0] for r in delta.select(_BUCKET).distinct().collect())
            rows = delta.withColumn("_new", F.lit(1))
            if led:
                rows = self._read(led, set(touched)).withColumn("_new", F.lit(0)).unionByName(rows)
            value = F.sum(self.value).cast("bigint") if mode == "add" else F.max_by(self.value, "_new")
            merged = rows.repartition(_BUCKET).groupBy(_BUCKET, *self.keys).agg(value.alias(self.value))
            self._commit(merged, led, batch_id, buckets, touched)
        finally:
            delta.unpersist()
        return True

    def _commit(self, merged: DataFrame, ledger: list, batch_id: str, buckets: int, touched: list[int]) -> None:
        version = ledger[-1]["version"] + 1 if ledger else 0
        folder, before = f"v{version:06d}-{uuid.uuid4().hex[:12]}", self._places(ledger)
        merged.write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}")
        self._made.add(folder)
        entry = self.spark.createDataFrame([(version, batch_id, folder, buckets, touched, merged.drop(_BUCKET).schema.json())], _LEDGER)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")
        for bucket in touched:
            if before.get(bucket) in self._made:
                remove_own(self.spark, f"{self.path}/{before[bucket]}/{_BUCKET}={bucket}")
