"""Cutting a corpus into shards of a limited size by extendible hashing.

A document's address is the bits of a hash of its doc_id.  All documents start in one bucket; a
bucket over the limit splits on the next bit of its documents' addresses, the others stay whole.
The shard of a document is thus the shortest prefix of its address whose bucket fits.  Sizes are
summed once for a dozen bits at a time, and every prefix gets its size from these sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, work_dir

#: Bits that one pass over the sizes can split on.
STEP = 12
SHARD_BYTES = 16 << 20


def _addressed(docs: DataFrame) -> DataFrame:
    """Rows with their bytes and address; after the key's 60 bits come bits of the row itself."""
    bits = lambda column: F.substring(F.lpad(F.bin(column), 64, "0"), 1, 5 * STEP)
    address = F.concat(bits(F.xxhash64("doc_id")), bits(F.xxhash64(F.monotonically_increasing_id(), F.lit(1))))
    return docs.withColumn("_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")).withColumn("_address", address)


def _assigned(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of a stored table with ``_bytes`` and ``_address``, and the shard of each."""
    prefixes = []
    at = lambda end: F.substring("_address", 1, end)
    open_ = rows
    for end in range(STEP, 10 * STEP + 1, STEP):
        cells = open_.groupBy(at(end).alias("cell")).agg(F.sum("_bytes").alias("size"), F.count("*").alias("n"))
        above = cells.select("cell", "size", "n", F.explode(F.sequence(F.lit(end - STEP), F.lit(end))).alias("depth"))
        above = above.withColumn("shard", F.substring(F.col("cell"), F.lit(1), F.col("depth")))
        fits = above.groupBy("shard").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).where((F.col("size") <= limit) | (F.col("n") == 1))
        found = above.join(fits.select("shard", F.lit(True).alias("fits")), "shard", "left")
        found = cut_lineage(found.groupBy("cell").agg(F.min(F.when(F.col("fits"), F.col("depth"))).alias("depth")))
        placed = open_.join(found, at(end) == F.col("cell"))
        prefixes.append(placed.where("depth is not null").withColumn("shard", F.substring(F.col("_address"), F.lit(1), F.col("depth"))).drop("cell", "depth"))
        if found.where("depth is null").isEmpty():
            break
        open_ = placed.where("depth is null").drop("cell", "depth")
    out = prefixes[0]
    for more in prefixes[1:]:
        out = out.union(more)
    return out


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document of ``docs`` (doc_id, text): doc_id, n_bytes and shard.

    ``shard`` is a prefix of address bits, empty if everything fits into one.  No shard has more
    than ``limit`` bytes of text, except that a longer text has one to itself.  Rows that share a
    doc_id, or have none, part only where they don't fit together; a null text has no bytes.
    """
    folder = work_dir(docs.sparkSession, "addresses")
    _addressed(docs.select("doc_id", "text")).drop("text").write.parquet(folder)
    rows = _assigned(docs.sparkSession.read.parquet(folder), limit)
    return rows.select("doc_id", F.col("_bytes").alias("n_bytes"), "shard")


def write_shards(docs: DataFrame, folder: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` to ``folder``, which must not exist, with one file per shard.

    The files lie in folders ``shard=b...`` by address prefix.  They hold the rows of ``docs`` with all
    columns, whatever these are called, as one column ``document``.
    """
    staged = work_dir(docs.sparkSession, "addressed")
    whole = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    _addressed(whole).drop("text").write.parquet(staged)
    rows = _assigned(docs.sparkSession.read.parquet(staged), limit)
    named = rows.select("document", F.concat(F.lit("b"), "shard").alias("shard"))
    named.repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document of ``documents`` to a shard of at most 16 MiB of text."""
    from tessera.llm.tables import documents

    return assign_shards(documents(spark, tables_dir))
