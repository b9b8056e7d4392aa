"""Vectorised helpers on the UTF-8 bytes of whole texts, used inside Spark tasks.

Words are runs of bytes other than space and ``\\t\\n\\v\\f\\r``; letter case folds A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes hashed at a time, so that a text of any length needs a fixed amount of memory.
PIECE_BYTES = 1 << 20

_CYCLE = 4096
_POWERS = np.cumprod(np.full(_CYCLE, 0x9E3779B97F4A7C15 | 1, np.uint64))


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [b or b"" for b in column.cast(pa.large_binary()).to_pylist()]


def small_batches(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Slices of a record batch, which keep the working set of a task small."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def light_batches(batch: pa.RecordBatch, column: str = "text", rows: int = 1000, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a record batch with at most ``size`` bytes of text each; a longer text is one by itself."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right"))
        stop = min(max(full, at + 1), at + rows)
        yield batch.slice(at, stop - at)
        at = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(text: bytes) -> Iterator[bytes]:
    at = 0
    while len(text) - at > PIECE_BYTES:
        end = at + PIECE_BYTES
        cut = max(text.rfind(c, at, end) for c in (b" ", b"\n"))
        if cut <= at:  # one word fills the piece: go on to where it ends
            found = [p for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f") if (p := text.find(c, end)) >= 0]
            cut = min(found, default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order."""
    out = []
    for piece in _pieces(text):
        a = np.frombuffer(piece, np.uint8)
        inside = np.zeros(len(a) + 2, np.int8)
        inside[1:-1] = ~SPACE[a]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(start):
            continue
        size = end - start
        a = a[inside[1:-1].view(bool)]
        first = np.cumsum(size) - size
        place = np.arange(len(a)) - np.repeat(first, size)
        value = (a.astype(np.uint64) + np.uint64(1)) * _POWERS[place % _CYCLE]
        if size.max() > _CYCLE:
            value = mix(value + (place // _CYCLE).astype(np.uint64))
        out.append(mix(np.add.reduceat(value, first) + size.astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text, A-Z taken as a-z.

    A text of fewer words is one shingle; a text without words has none.
    """
    h = word_hashes(text.lower())
    if not len(h):
        return h
    n = max(1, len(h) - width + 1)
    out = np.full(n, min(width, len(h)), np.uint64)
    for k in range(min(width, len(h))):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n])
    return np.unique(out)


def with_fields(docs: DataFrame, fields: str) -> StructType:
    """The schema of ``docs`` followed by ``fields``, written as in SQL."""
    return StructType([*docs.schema, *StructType.fromDDL(fields)])


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
