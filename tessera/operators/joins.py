"""Equi-joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one row in so many; there are fewer such keys than this.
FREQUENT = 1000
#: Below so many rows a key strains no task, however large its part.
STRAIN = 10_000


def frequent_keys(counts: DataFrame, key: str, total: int) -> list:
    """The keys that hold more than a thousandth of ``total`` rows; ``counts`` has each key with its count ``n``."""
    if total < STRAIN:
        return []
    often = (F.col("n") > STRAIN) & (F.col("n") * FREQUENT > total) & F.col(key).isNotNull()
    return [r[0] for r in counts.where(often).select(key).collect()]


def look_up(rows: DataFrame, table: DataFrame, key: str, frequent: list, how: str = "inner") -> DataFrame:
    """``rows`` beside the one row that ``table`` has for their ``key``.

    Rows whose key is in ``frequent`` (see :func:`frequent_keys`) stay where they are, and the few
    rows of ``table`` for these keys are sent to all tasks; only the others are shuffled.
    """
    if not frequent:
        return rows.join(table, key, how)
    often = F.coalesce(F.col(key).isin(frequent), F.lit(False))
    few = F.broadcast(table.where(F.col(key).isin(frequent)))
    return rows.where(often).join(few, key, how).unionByName(rows.where(~often).join(table, key, how))
