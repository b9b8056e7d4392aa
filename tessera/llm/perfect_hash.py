"""A minimal perfect hash over integer keys, built and queried with array operations.

Keys are hashed into a bit array; those that land alone stay, the others go on to the next,
smaller array.  A key's number is the count of set bits before its own, so n keys get the
numbers 0 to n - 1 at about three bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tessera.llm.text import mix

_ROOM = 1.6


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that are independent of its place."""
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A55A5A5A5A)) >> np.uint64(32)).astype(np.uint32)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    levels: list[np.ndarray]

    def __post_init__(self) -> None:
        counts = [np.cumsum(bits, dtype=np.int64) for bits in self.levels]
        before = np.cumsum([0, *(int(c[-1]) for c in counts)])
        self._number = [c - 1 + b for c, b in zip(counts, before)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys``: distinct integers."""
        rest, levels = keys.astype(np.uint64), []
        while len(rest):
            size = max(8, int(_ROOM * len(rest)))
            at = _place(rest, len(levels), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, bool)
            bits[at[alone]] = True
            levels.append(bits)
            rest = rest[~alone]
        return cls(levels)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for a key that was not built in, any number or -1."""
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, number) in enumerate(zip(self.levels, self._number)):
            at = _place(keys[open_], level, len(bits))
            hit = bits[at]
            out[open_[hit]] = number[at[hit]]
            open_ = open_[~hit]
        return out
