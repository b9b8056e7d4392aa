"""Language identification in two steps: the language family, then the language within it.

Features are the counts of letter sequences of one to three letters, hashed to a fixed number of
columns.  One linear classifier per family picks the family; within it, a linear support vector
machine for every pair of its languages votes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.linear_svm import fit_svm
from tessera.llm.text import small_batches, unused, with_fields

#: Families of closely related languages, by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "be": "slavic", "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}
UNKNOWN = "und"
COLUMNS = 4096
#: Letters counted at a time, so that a text of any length needs a fixed amount of memory.
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.frombuffer(bytes(chr(c).isalpha() for c in range(0x110000)), bool)


def letter_features(text: str | None) -> np.ndarray | None:
    """A unit vector of letter-sequence counts (square roots), or None for a text without letters."""
    text = text or ""
    counts = np.zeros(COLUMNS, np.float32)
    for at in range(0, len(text), _PIECE):
        code = np.frombuffer(text[max(0, at - 2) : at + _PIECE].lower().encode("utf-32-le", "surrogatepass"), "<u4")
        code = np.where(_letters()[code], code, 0).astype(np.uint32)
        two = code[:-1] * np.uint32(0x9E3779B1) + code[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + code[2:]
        for gram, used in ((code, code > 0), (two, (code[:-1] > 0) | (code[1:] > 0)), (three, code[1:-1] > 0)):
            hashed = (gram[used] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
            counts += np.bincount(hashed, minlength=COLUMNS)
    norm = float(np.sqrt(counts.sum()))
    return np.sqrt(counts) / norm if norm else None


@dataclass
class LanguageModel:
    """``families``: each family's languages and classifier; ``pairs``: a classifier per related pair."""

    families: dict[str, tuple[list[str], tuple[np.ndarray, float]]]
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 without letters or languages."""
        x = letter_features(text)
        if x is None or not self.families:
            return UNKNOWN, 0.0
        margins = {f: float(x @ w + b) for f, (_, (w, b)) in self.families.items()}
        family = max(margins, key=margins.get)
        languages = self.families[family][0]
        votes = {lang: [0, 0.0] for lang in languages}
        for a, b in combinations(languages, 2):
            w, bias = self.pairs[a, b]
            margin = float(x @ w + bias)
            votes[a if margin > 0 else b][0] += 1
            votes[a][1] += margin
            votes[b][1] -= margin
        best = max(languages, key=lambda lang: votes[lang])
        nearest = min((m if best == a else -m for (a, b), m in self._margins(x, languages) if best in (a, b)), default=np.inf)
        return best, float(1 / (1 + np.exp(-4 * min(margins[family], nearest, 9.0))))

    def _margins(self, x: np.ndarray, languages: list[str]) -> Iterator[tuple[tuple[str, str], float]]:
        for pair in combinations(languages, 2):
            w, b = self.pairs[pair]
            yield pair, float(x @ w + b)


def fit_languages(docs: DataFrame, per_language: int = 700, families: Mapping[str, str] = FAMILIES) -> LanguageModel:
    """Fit on about ``per_language`` random rows of each language of ``docs`` (text, lang).

    Rows without language or letters are left out.  With a single language, it is always chosen.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in small_batches(big)):
            found = [(lang, x.tobytes()) for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text"))) if (x := letter_features(text)) is not None]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.binary()))], ["lang", "x"])

    sample = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed=1)
    rows = sample.mapInArrow(features, "lang string, x binary").collect()
    if not rows:
        return LanguageModel({}, {})
    x = np.frombuffer(b"".join(bytes(r["x"]) for r in rows), np.float32).reshape(len(rows), COLUMNS)
    lang = np.array([r["lang"] for r in rows])
    groups: dict[str, list[str]] = {}
    for code in sorted(set(lang.tolist())):
        groups.setdefault(families.get(code, code), []).append(code)
    whole = {f: (codes, fit_svm(x, np.isin(lang, codes)) if len(groups) > 1 else (np.zeros(COLUMNS, np.float32), 1.0)) for f, codes in groups.items()}
    pairs = {}
    for codes in groups.values():
        for a, b in combinations(codes, 2):
            own = (lang == a) | (lang == b)
            pairs[a, b] = fit_svm(x[own], lang[own] == a)
    return LanguageModel(whole, pairs)


def add_language(docs: DataFrame, model: LanguageModel, pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of ``text`` and its confidence, in place of columns so named."""
    docs = docs.select(*(c for c in docs.columns if c not in (pred, score)))
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights per pair of languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in small_batches(big)):
            found = [sent.value.predict(t) for t in batch.column("text").to_pylist()]
            new = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, pred, score])

    return docs.mapInArrow(predict, with_fields(docs, f"{pred} string, {score} double"))


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the fold that no model learns from; false without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every text of ``documents``, learning from three of four folds."""
    from tessera.llm.tables import documents

    docs = documents(spark, tables_dir).withColumn("held_out", held_out("doc_id", 4, 2))
    model = fit_languages(docs.where("not held_out"))
    return add_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop the texts whose language cannot be told, and put the language found into ``lang``.

    The model learns from the languages that ``docs`` states.  Columns stay as they are.
    """
    lang, score = unused(docs, "found_lang"), unused(docs, "found_score")
    labelled = add_language(docs, fit_languages(docs), lang, score).where(F.col(lang) != UNKNOWN)
    return labelled.withColumn("lang", F.col(lang)).select(*docs.columns)
