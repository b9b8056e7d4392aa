"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before kept:

1. language: texts whose language can't be told go; ``lang`` becomes the language found.
2. quality: texts that fail a quality rule go.
3. near duplicates: one document of each group of similar texts stays.
4. secrets: credentials in texts are replaced by their kind.
5. packing: the texts become sequences of at most 2,048 token ids.

"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.language_id import keep_known_languages
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack_documents, packed_sequences
from tessera.llm.quality_rules import keep_good_texts
from tessera.llm.secret_scan import redact_secrets
from tessera.llm.tables import documents, tokenizer_file
from tessera.session import work_dir


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_known_languages(docs)


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packed_sequences(pack_documents(docs, tokenizer_file(), keep_ids=True))


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read by the next."""
    folder, docs = work_dir(spark, "pipeline"), documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
