"""Bit maps of fixed size that tell tasks which keys may matter.

A map is as small for any number of keys: a full one only spares nothing.  What it lets through is
always counted or compared exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mark(rows: DataFrame, hashes: Column, bits: int) -> np.ndarray:
    """A map of ``2 ** bits`` bits in which all ``hashes`` (64-bit integers) of ``rows`` are set."""
    h = rows.select(hashes.alias("h"))
    words = h.groupBy(F.shiftrightunsigned("h", 64 - bits + 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(h & 63 as int)))").alias("bits"))
    out = np.zeros(1 << (bits - 6), np.int64)
    found = words.toArrow()  # a row per word of the map at most
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out


def is_marked(marks: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Whether each of the hashes is set, or shares its bit with one that is."""
    shift = np.uint64(64 - int(len(marks)).bit_length() + 1)
    return (marks[(h.view(np.uint64) >> shift).astype(np.int64)] >> (h.view(np.int64) & 63)) & 1 == 1
