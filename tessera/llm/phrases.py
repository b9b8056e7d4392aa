"""Phrases whose words stand together far more often than apart.

1. Numpy prefix polynomials give every run of one to four words a fingerprint of 128 bits, whatever
   its length, from two subtractions.  Tasks count the fingerprints of a block of texts, Spark sums
   the counts and keeps a pointer to an occurrence.
2. A run is only counted if the shorter runs in it are frequent, so rare word sequences, nearly all
   of a corpus, never leave their task.  Which are frequent is told by a bit map of fixed size.
3. Only frequent runs are spelled out, from the texts that their pointers name.  The first and the
   last occurrence are both read, and must be the same words.
4. Scores come from whole-number arithmetic on the counts of a phrase and its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.marks import is_marked, mark
from tessera.llm.text import byte_texts, light_batches, mix
from tessera.operators.joins import frequent_keys, look_up
from tessera.session import stored, work_dir

LONGEST = 4
#: Bits of the map of frequent runs.
MARK_BITS = 27
#: Texts are taken in parts of about so many bytes, cut where no phrase can go on.
PART_BYTES = 1 << 18

_BREAKS = b".,;:!?\n\v\f\r"
_BREAK = np.isin(np.arange(256), list(_BREAKS))
_IN_WORD = ~_BREAK & ~np.isin(np.arange(256), [9, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = re.compile(rb"[^ \t.,;:!?\n\v\f\r]+")
_CUT = re.compile(rb"[.,;:!?\n\v\f\r]")
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Polynomials:
    """Prefix sums of ``values[i] * base ** i``; the fingerprint of a run is a difference, shifted to the start."""

    up = down = np.zeros(0, np.uint64)  # powers of the base and of its inverse, for all texts of a worker

    def __init__(self, values: np.ndarray) -> None:
        if len(self.up) < len(values) + 1:
            size = max(1 << 16, 2 * len(values))
            type(self).up, type(self).down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def _parts(texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """(row, offset, bytes) of each text, long ones cut after a mark that ends a phrase."""
    for row, text in enumerate(texts):
        at = 0
        while len(text) - at > PART_BYTES:
            found = max(text.rfind(bytes([b]), at, at + PART_BYTES) for b in _BREAKS)
            if found < 0:
                found = m.start() if (m := _CUT.search(text, at + PART_BYTES)) else len(text) - 1
            yield row, at, text[at : found + 1]
            at = found + 1
        yield row, at, text[at:]


class Runs:
    """The words of some texts, and fingerprints of every run of them that no mark interrupts."""

    def __init__(self, texts: list[tuple[int, int, bytes]], seeds: np.ndarray) -> None:
        """``seeds``: a number per row that tells apart runs that are not counted together."""
        sizes = np.array([len(t) + 1 for *_, t in texts], np.int64)
        a = np.frombuffer(b"".join(x for *_, t in texts for x in (t, b"\n")), np.uint8)
        first = np.cumsum(sizes) - sizes
        inside = np.zeros(len(a) + 2, np.int8)
        inside[1:-1] = _IN_WORD[a]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        part = np.searchsorted(first, start, "right") - 1
        self.row = np.array([r for r, *_ in texts], np.int64)[part]
        self.at = start - first[part] + np.array([o for _, o, _ in texts], np.int64)[part]
        self.piece = np.cumsum(_BREAK[a])[start] if len(a) else start
        size = end - start
        low = _LOWER[a].astype(np.uint64)
        word = mix(Polynomials(low + np.uint64(1)).of(start, end) + size.astype(np.uint64))
        # the second value of a word isn't a polynomial, so what fools one doesn't fool the other
        before = np.cumsum(size) - size
        place = (np.arange(size.sum()) - np.repeat(before, size)).astype(np.uint64)
        letters = mix(low[inside[1:-1].view(bool)] + (place << np.uint64(8)))
        check = mix(np.add.reduceat(letters, before)) if len(start) else word
        self.words, self.checks, self.row_seeds = Polynomials(word), Polynomials(check), seeds

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all runs of ``size`` words: the first word's number, the fingerprint and its second half."""
        i = np.arange(max(0, len(self.row) - size + 1))
        i = i[self.piece[i] == self.piece[i + size - 1]]
        seed = self.row_seeds[self.row[i]] + np.uint64(size)
        return i, mix(self.words.of(i, i + size) ^ mix(seed)), mix(self.checks.of(i, i + size) + seed)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], Runs]]:
    """The runs of some texts at a time, with their batch; a long text comes in several blocks."""
    for batch in (b for big in batches for b in light_batches(big, size=PART_BYTES)):
        langs, texts = batch.column("lang").to_pylist(), byte_texts(batch.column("text"))
        known = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
        seeds, parts = np.array([known[x] for x in langs], np.uint64), []
        for part in _parts(texts):
            if parts and sum(len(t) for *_, t in parts) + len(part[2]) > 2 * PART_BYTES:
                yield batch, texts, Runs(parts, seeds)
                parts = []
            parts.append(part)
        yield batch, texts, Runs(parts, seeds)


def _all_words(seeds: np.ndarray) -> np.ndarray:
    """Stands in for a fingerprint where all words of a language are counted."""
    return mix(mix(seeds))


def _counted(docs: DataFrame, sizes: range, marks: np.ndarray | None) -> DataFrame:
    """Counts of the runs of ``sizes`` words, if all runs in them of one word less than the first size are marked.

    Returns f and g (the fingerprint), n, and the smallest and largest key of a text with the run.
    Runs of one word come with a row per language for all of them, where g is 0.
    """
    sent = None if marks is None else docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, runs in _blocks(batches):
            keys, found = batch.column("text_key").to_numpy(), []
            if sizes[0] == 1:
                rows, n = np.unique(runs.row, return_counts=True)
                found.append((_all_words(runs.row_seeds[rows]), np.zeros(len(rows), np.uint64), n, keys[rows]))
            else:
                fits = np.zeros(len(runs.row) + 1, np.int64)
                i, f, _ = runs.of(sizes[0] - 1)
                fits[i] = is_marked(sent.value, f)
                fits = np.cumsum(np.append(0, fits))
            for size in sizes:
                i, f, g = runs.of(size)
                if sizes[0] > 1:
                    inner = size - sizes[0] + 2
                    keep = fits[i + inner] - fits[i] == inner
                    i, f, g = i[keep], f[keep], g[keep]
                _, first, of, n = np.unique(f, return_index=True, return_inverse=True, return_counts=True)
                if np.any(g[first][of] != g):  # runs that differ in their second half only
                    _, first, n = np.unique(np.column_stack([f, g]), axis=0, return_index=True, return_counts=True)
                found.append((f[first], g[first], n, keys[runs.row[i[first]]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)], ["f", "g", "n", "text_key"])

    found = docs.mapInArrow(count, "f long, g long, n long, text_key long").groupBy("f", "g")
    return found.agg(F.sum("n").alias("n"), F.min("text_key").alias("first"), F.max("text_key").alias("last"))


_SPELLED = "lang string, size int, f long, g long, n long, phrase string"


def _spelled(docs: DataFrame, runs: DataFrame, longest: int, folder: str) -> DataFrame:
    """The words of each of ``runs``, found in the texts that it points to: lang, size, phrase, n."""
    places = runs.select("f", "g", "n", F.explode(F.array_distinct(F.array("first", "last"))).alias("text_key"))
    # pointers go to the smallest and largest keys, so few texts are needed
    wanted, _ = stored(places.groupBy("text_key").agg(F.collect_list(F.struct("f", "g", "n")).alias("runs")), f"{folder}/wanted")
    texts = docs.join(wanted.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts, runs in _blocks(batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            f, g, n = (c.to_numpy().view(np.uint64) for c in batch.column("runs").flatten().flatten())
            total = (g == 0) & (f == _all_words(runs.row_seeds)[0]) & (len(runs.row) > 0)
            out = [(0, k, "") for k in np.flatnonzero(total)]
            for size in range(1, longest + 1):
                i, own_f, own_g = runs.of(size)
                own_f, first = np.unique(own_f, return_index=True)
                place = np.minimum(np.searchsorted(own_f, f), max(0, len(own_f) - 1))
                for k in np.flatnonzero((own_f[place] == f) & (own_g[first][place] == g)) if len(own_f) else ():
                    at, words = int(runs.at[i[first[place[k]]]]), []
                    for _ in range(size):
                        word = _WORD.search(texts[0], at)
                        words.append(word[0].lower())
                        at = word.end()
                    out.append((size, k, b" ".join(words).decode()))
            size, k, phrase = zip(*out) if out else ((), (), ())
            k = np.array(k, np.int64)
            columns = [np.array(size, np.int32), *(c[k].view(np.int64) for c in (f, g, n))]
            lang = batch.column("lang").take(pa.array(np.zeros(len(k), np.int64)))
            yield pa.RecordBatch.from_arrays([lang, *map(pa.array, columns), pa.array(phrase, pa.string())], [c.split()[0] for c in _SPELLED.split(", ")])

    found = texts.join(wanted, "text_key").select("lang", "text", "runs").mapInArrow(spell, _SPELLED)
    both = found.groupBy("lang", "size", "f", "g", "n").agg(F.min("phrase").alias("phrase"), F.max("phrase").alias("other"))
    same = F.when(F.col("phrase") == F.col("other"), F.col("phrase")).otherwise(F.raise_error(F.lit("two phrases have the same fingerprint")))
    return both.select("lang", "size", same.alias("phrase"), "n")


def frequent_runs(docs: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """Runs of up to ``longest`` words that occur ``least`` times or more: lang, size, phrase, n.

    ``docs`` has text and lang.  A row of size 0 per language holds the number of its words.
    """
    folder = work_dir(docs.sparkSession, "phrases")
    lang = F.coalesce("lang", F.lit("und"))
    docs = docs.select(lang.alias("lang"), "text", F.xxhash64(lang, "text").alias("text_key")).where("text is not null")
    levels, marks = [], None
    for sizes in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if len(sizes):
            level, _ = stored(_counted(docs, sizes, marks).where((F.col("n") >= least) | (F.col("g") == 0)), f"{folder}/runs-{sizes[0]}")
            levels.append(level)
            marks = mark(level, F.col("f"), MARK_BITS)
    runs = levels[0]
    for level in levels[1:]:
        runs = runs.union(level)
    return _spelled(docs, runs, longest, folder)


def phrases(docs: DataFrame, least: int = 30, most: int = 2000, inside: int = 80, longest: int = LONGEST) -> DataFrame:
    """The ``most`` firmest phrases of every language in ``docs`` (text, lang).

    Words are split at spaces and tabs, letter case folds A-Z only, and no phrase goes across
    ``. , ; : ! ?`` or the end of a line.  A phrase of 2 to ``longest`` words that occurs ``a >= least``
    times can be cut in two; with ``l`` and ``r`` occurrences of the parts, the cut scores
    ``2000000 * a / (l + r)``, rounded down, and the lowest score counts, of equal ones the first.
    Phrases of which ``inside`` per cent or more stand within one longer phrase are left out.

    Returns lang, rank, phrase, a, l, r, n (words in that language) and score.  Equal scores go by
    ``a``, then by the phrase's bytes.  A null lang is ``und``; null and empty texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "phrase-scores")
    runs, _ = stored(frequent_runs(docs.select("text", "lang"), least, longest).withColumn("key", F.concat_ws("\n", "lang", "phrase")), f"{folder}/runs")
    words = F.split("phrase", " ")
    part = lambda start, size: F.concat_ws("\n", "lang", F.array_join(F.slice(words, start, size), " "))
    long = runs.where("size > 1").select("lang", "key", "phrase", "size", F.col("n").alias("a"))
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts, n = stored(cuts.select("key", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")), f"{folder}/cuts")
    for side, name in (("first", "l"), ("rest", "r")):  # a part is as frequent as the whole, so it is among the runs
        often = frequent_keys(cuts.groupBy(side).agg(F.count(F.lit(1)).alias("n")), side, n)
        cuts = look_up(cuts, runs.select(F.col("key").alias(side), F.col("n").alias(name)), side, often)
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    worst = cuts.withColumn("score", score).groupBy("key").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.explode(F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> struct(s as s, m as m))))"))
    parts = long.where("size > 2").withColumn("span", spans).select(part(F.col("span.s"), F.col("span.m")).alias("key"), "a")
    holders = parts.groupBy("key").agg(F.max("a").alias("held"))
    free = long.join(holders, "key", "left").where(F.expr(f"held is null or 100 * cast(held as decimal(20,0)) < {int(inside)} * cast(a as decimal(20,0))"))

    scored = free.join(worst, "key").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # first within parts of a language, so that no task sorts all of it
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    ahead = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= most)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    totals = runs.where("size = 0").select("lang", "n")  # a row per language
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of every language in ``documents``."""
    from tessera.llm.tables import documents

    return phrases(documents(spark, tables_dir))
