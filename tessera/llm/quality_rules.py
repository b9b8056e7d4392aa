"""Quality rules run as a cascade: a text meets the next rule only if it passed all earlier ones.

How long each rule takes and how many texts it rejects is measured on a sample; rules then run in
the order of texts rejected per second.  The order never changes a verdict, only its cost and
which of several failed rules is named.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import SPACE, byte_texts, mix, small_batches, unused, with_fields, word_hashes

SYMBOLS = b"#*$%&|<>"
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, bool)
_LOWER[97:123] = True


class Measures:
    """What rules ask of a text; each figure is computed when first asked for."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    @cached_property
    def bytes_(self) -> np.ndarray:
        return np.frombuffer(self.text, np.uint8)

    @cached_property
    def words(self) -> np.ndarray:
        return word_hashes(self.text)

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return int(np.count_nonzero(~SPACE[self.bytes_] & (self.bytes_ & 0xC0 != 0x80)))

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def _lines(self) -> list[bytes]:
        return [x for x in self.text.split(b"\n") if x.strip()]

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that the text has twice or more."""
        w = self.words
        if len(w) < 4:
            return 0
        window = mix(mix(w[:-2]) + w[1:-1]) + w[2:]
        _, which, count = np.unique(window, return_inverse=True, return_counts=True)
        again = count[which] > 1
        inside = np.zeros(len(w), bool)
        for k in range(3):
            inside[k : len(w) - 2 + k] |= again
        return int(inside.sum())

    @cached_property
    def capitals(self) -> float:
        """The share of A-Z among ASCII letters."""
        upper, lower = int(_UPPER[self.bytes_].sum()), int(_LOWER[self.bytes_].sum())
        return upper / max(1, upper + lower)


Rule = Callable[[Measures], bool]

#: Each rule says whether it rejects a text.
RULES: dict[str, Rule] = {
    "short": lambda m: m.n_words < 50,
    "repetitive": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated lines": lambda m: 10 * m.n_dup_lines > 3 * m.n_lines,
    "word length": lambda m: not 3 * m.n_words <= m.word_chars <= 15 * m.n_words,
    "capitals": lambda m: m.capitals > 0.5,
}


def order_rules(docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000) -> list[str]:
    """The rules' names, most rejections per second of work first, as measured on about ``sample_rows`` texts."""
    names = list(rules)
    total = docs.count()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = np.zeros(len(names)), np.zeros(len(names), np.int64)
        for text in (t for b in batches for t in byte_texts(b.column("text"))):
            for k, name in enumerate(names):
                began = time.perf_counter()
                rejected[k] += rules[name](Measures(text))
                spent[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(spent), pa.array(rejected)], ["rule", "seconds", "rejected"])

    sample = docs.select("text").sample(min(1.0, sample_rows / max(1, total)), seed=1)
    seen = sample.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n"))
    gain = {r["rule"]: r["n"] / max(r["s"], 1e-9) for r in seen.collect()}
    return sorted(names, key=lambda n: (-gain.get(n, 0.0), names.index(n)))


def add_verdict(docs: DataFrame, rules: Mapping[str, Rule] = RULES, figures: tuple[str, ...] = (), verdict: str = "rejected_by") -> DataFrame:
    """``docs`` with the rule that rejects each text, or null, in a column ``verdict``.

    ``figures`` names attributes of ``Measures`` to add as columns; they are then computed for
    every text.  Columns of these names are replaced.  A null text counts as empty.
    """
    order = order_rules(docs, rules)
    docs = docs.select(*(c for c in docs.columns if c not in (verdict, *figures)))
    schema = with_fields(docs, ", ".join([*(f"{name} long" for name in figures), f"{verdict} string"]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in small_batches(big)):
            failed, found = [], []
            for text in byte_texts(batch.column("text")):
                m = Measures(text)
                failed.append(next((name for name in order if rules[name](m)), None))
                found.append([getattr(m, f) for f in figures])
            new = [pa.array([x[k] for x in found], pa.int64()) for k in range(len(figures))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new, pa.array(failed, pa.string())], [*batch.schema.names, *figures, verdict])

    return docs.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition figures of every text of ``documents`` and the cascade's verdict."""
    from tessera.llm.tables import documents

    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = add_verdict(documents(spark, tables_dir).select("doc_id", "text"), figures=figures)
    return judged.select("doc_id", *figures, base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def keep_good_texts(docs: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with their columns as they are."""
    verdict = unused(docs, "rejected_by")
    return add_verdict(docs, rules, verdict=verdict).where(F.col(verdict).isNull()).select(*docs.columns)
