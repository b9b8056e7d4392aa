"""Aligning the tokens of two vocabularies over the same texts.

Both sides write out the same bytes: a space and the text.  Side A is a byte-level vocabulary, side B
a SentencePiece one.  For each start of a token the other side's token that covers it is found by an
as-of merge keyed by document; both directions together give every pair of tokens that overlap.
Where two tokens end together the text can be cut for both sides at once: such ends make the groups,
and the tokens that meet there are linked.

How often two ids are linked in the whole corpus says how well they translate into one another.
These counts stay distributed: tasks count the links of a block of documents, Spark sums the counts,
and each block gets back those of the id pairs it has.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.encoding import Encoder, Remembered, read_tokenizer
from tessera.llm.text import light_batches
from tessera.session import work_dir

#: Words that a worker remembers for each side before it forgets those not met for long.
REMEMBERED_WORDS = 200_000
#: Bytes of text aligned at a time; a longer text is aligned by itself.
ALIGNED_BYTES = 1 << 18
_WORDS = re.compile(r" *[^ ]+| +")
_ROWS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class _Pieces(Remembered):
    """The SentencePiece ids of words, each with its leading spaces, as bytes."""

    def __init__(self, encode, spelling: list[bytes], space: int, most: int) -> None:
        super().__init__(most)
        self.encode, self.spelling, self.space = encode, spelling, np.array([space], "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode the words that are new, all in one call. A word that isn't written out exactly has no ids."""
        self[" "] = self.space  # the library adds one space itself, but none to an empty text
        new = [w for w in words if w not in self and w not in self.older]
        for word, ids in zip(new, self.encode([w[1:] for w in new], num_threads=1)):
            self[word] = array("I", ids).tobytes() if b"".join([self.spelling[i] for i in ids]) == word.encode() else b""


class Vocabularies:
    """Ids of both sides and the bytes that each id writes out."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a = Encoder(definition, REMEMBERED_WORDS)
        letter = {x: b for b, x in self.a.known.letters.items()} | {chr(b): b for b in range(256) if b not in self.a.known.letters}
        self.a_bytes = [b""] * self.a.tokenizer.get_vocab_size()
        for token, i in self.a.tokenizer.get_vocab().items():
            self.a_bytes[i] = bytes(letter[x] for x in token) if all(x in letter for x in token) else token.encode()
        own = SentencePieceProcessor(model_proto=model)
        pieces = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if own.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # no piece goes on past the end of a word, so words can be encoded one at a time
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.encode_b, self.pieces = own.encode, _Pieces(own.encode, self.b_bytes, own.piece_to_id("▁"), REMEMBERED_WORDS)
        self.a_size, self.b_size = (np.array([len(b) for b in side], np.int64) for side in (self.a_bytes, self.b_bytes))

    def b(self, texts: list[str]) -> list[np.ndarray]:
        """The pieces that write out a space and each text; fewer bytes where they can't."""
        if not self.by_word:
            ids = [self.encode_b(t) for t in texts]
            return [np.array(own if b"".join([self.b_bytes[i] for i in own]) == b" " + t.encode() else [], "<u4") for t, own in zip(texts, ids)]
        self.pieces.forget()
        words = [_WORDS.findall(" " + t) if t else [] for t in texts]
        self.pieces.learn({w for own in words for w in own})
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, own)), "<u4") for own in words]

    @property
    def spelled(self) -> list[bytes]:
        """How ids are written in a digest: A before a comma, A before a bar, B before a comma, B before a semicolon."""
        return [b"%d%s" % (i, mark) for side, marks in ((self.a_bytes, b",|"), (self.b_bytes, b",;")) for mark in (marks[:1], marks[1:]) for i in range(len(side))]


@lru_cache(maxsize=1)
def _vocabularies(definition: str, model: bytes) -> tuple[Vocabularies, list[bytes]]:
    found = Vocabularies(definition, model)
    return found, found.spelled


@dataclass
class Aligned:
    """The tokens of a batch of texts, side by side: document, id and byte range of each, and their overlaps."""

    a: pd.DataFrame  # doc, id, start, end
    b: pd.DataFrame
    overlaps: np.ndarray  # rows of a and of b
    together: np.ndarray  # whether the two end at the same byte


def _tokens(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """All tokens of a batch; byte places run on from one document to the next."""
    flat = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64)
    end = np.cumsum(sizes[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": flat, "start": end - sizes[flat], "end": end})


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token the row of the other side's token in which it starts."""
    other = others[["doc", "start"]].assign(row=np.arange(len(others)))
    return pd.merge_asof(tokens[["doc", "start"]], other, on="start", by="doc")["row"].to_numpy(np.int64)


def align(texts: list[str | None], vocabularies: Vocabularies) -> Aligned:
    """Align the tokens of each text. Texts that either side can't write out exactly have no tokens."""
    none, sides = np.zeros(0, np.int64), ([], [])
    wholes = [" " + t if t else "" for t in texts]
    for whole, ids, b in zip(wholes, vocabularies.a.encode(wholes), vocabularies.b([t or "" for t in texts])):
        a, size = np.frombuffer(ids, "<u4"), len(whole.encode())
        # neither side writes a byte that isn't the text's next one, so it is whole if none is missing
        same = vocabularies.a_size[a].sum() == size == vocabularies.b_size[b].sum()
        for side, own in zip(sides, (a, b)):
            side.append(own if same else none)
    a, b = _tokens(sides[0], vocabularies.a_size), _tokens(sides[1], vocabularies.b_size)
    from_a = np.column_stack([np.arange(len(a)), _covering(a, b)])
    from_b = np.column_stack([_covering(b, a), np.arange(len(b))])
    # two tokens that start together are found from both directions
    from_b = from_b[a["start"].to_numpy()[from_b[:, 0]] < b["start"].to_numpy()]
    overlaps = np.concatenate([from_a, from_b])
    overlaps = overlaps[np.lexsort((overlaps[:, 1], overlaps[:, 0]))]
    return Aligned(a, b, overlaps, a["end"].to_numpy()[overlaps[:, 0]] == b["end"].to_numpy()[overlaps[:, 1]])


def token_overlaps(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Every pair of overlapping tokens of ``docs`` (doc_id, text).

    Returns doc_id, a_place and b_place (from 0 in their document), a_id, b_id and ends_together.
    ``tokenizer`` is the file of a byte-level vocabulary, ``model`` that of a SentencePiece one.
    Null and empty texts, and those that either can't write out exactly, have no rows.
    """
    load = _loader(tokenizer, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in light_batches(big)):
            found = align(batch.column("text").to_pylist(), load()[0])
            (i, j), doc = found.overlaps.T, found.a["doc"].to_numpy()
            place = lambda side, rows: rows - np.searchsorted(side["doc"].to_numpy(), side["doc"].to_numpy()[rows])
            columns = [batch.column("doc_id").take(pa.array(doc[i])), place(found.a, i), place(found.b, j), found.a["id"].to_numpy()[i], found.b["id"].to_numpy()[j], found.together]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["doc_id", "a_place", "b_place", "a_id", "b_id", "ends_together"])

    schema = "doc_id long, a_place long, b_place long, a_id long, b_id long, ends_together boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def _loader(tokenizer: str, model: str):
    definition = read_tokenizer(tokenizer)
    with open(model, "rb") as f:
        proto = f.read()
    return lambda: _vocabularies(definition, proto)


def _digests(found: Aligned, n: int, spelled: list[bytes], a_vocabulary: int, b_vocabulary: int) -> list[str]:
    """Per document the SHA-256 of its groups, spelled as ``a1,a2|b1;a3|b2,b3``."""
    i, j = found.overlaps[found.together].T
    last_a, last_b = np.zeros(len(found.a), bool), np.zeros(len(found.b), bool)
    last_a[i] = last_b[j] = True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    # in writing order a token of A follows the B tokens of earlier groups, one of B the A tokens of its own too
    out = np.empty(len(found.a) + len(found.b), np.int64)
    ends_a, ends_b = np.append(i + 1, len(found.a)), np.concatenate([[0], j + 1])
    out[np.arange(len(found.a)) + ends_b[group_a]] = found.a["id"].to_numpy() + a_vocabulary * last_a
    out[np.arange(len(found.b)) + ends_a[group_b]] = found.b["id"].to_numpy() + 2 * a_vocabulary + b_vocabulary * last_b
    ends = np.cumsum(np.bincount(found.a["doc"], minlength=n) + np.bincount(found.b["doc"], minlength=n))
    words = list(map(spelled.__getitem__, out.tolist()))
    parts = zip(np.append(0, ends[:-1]).tolist(), ends.tolist())
    return [hashlib.sha256(b"".join(words[s:e])[:-1]).hexdigest() if e > s else "" for s, e in parts]


def _linked(texts: list[str | None], vocabularies: Vocabularies, spelled: list[bytes]) -> tuple[np.ndarray, ...]:
    """Per text its tokens on both sides, its links and digest; and the pair of ids of each link, all texts in turn."""
    n, found = len(texts), align(texts, vocabularies)
    i, j = found.overlaps[found.together].T
    count = lambda rows: np.bincount(rows, minlength=n).astype(np.int64)
    doc, sha = found.a["doc"].to_numpy(), _digests(found, n, spelled, len(vocabularies.a_bytes), len(vocabularies.b_bytes))
    return count(doc), count(found.b["doc"]), count(doc[i]), np.array(sha, object), (found.a["id"].to_numpy()[i] << 32) + found.b["id"].to_numpy()[j]


def alignment_totals(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """How well the tokens of each document of ``docs`` (doc_id, text) align, a row per row.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs that end together), n_best (links
    to the id that B's id is linked with most often in all of ``docs``, ties included), count_sum (how
    often the linked ids are linked in all of ``docs``, summed over links) and groups_sha256 (a digest of
    the ids by group, empty without tokens).  Texts without tokens as in :func:`token_overlaps` have
    zeros.  Repeated rows count each time, other columns are ignored.
    """
    load, spark = _loader(tokenizer, model), docs.sparkSession
    folder = work_dir(spark, "aligned")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, (vocabularies, spelled) = TaskContext.get().partitionId() << 33, load()
        for batch in (b for big in batches for b in light_batches(big)):
            # aligned a few at a time: the tables of tokens take a hundred times the room of the texts
            parts = [_linked(part.column("text").to_pylist(), vocabularies, spelled) for part in light_batches(batch, size=ALIGNED_BYTES)]
            n_a, n_b, n_links, sha, linked = (np.concatenate(x) for x in zip(*parts))
            pairs, of, times = np.unique(linked, return_inverse=True, return_counts=True)
            columns = {
                "doc_id": batch.column("doc_id").to_pylist(),
                "n_a": n_a,
                "n_b": n_b,
                "n_links": n_links,
                "sha": sha,
                "pairs": pairs,
                "times": times,
            }
            links = of.astype("<u2" if len(pairs) < 1 << 16 else "<u4").tobytes()
            kinds = [pa.list_(pa.string() if name == "sha" else pa.int64()) for name in columns]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([c], t) for c, t in zip(columns.values(), kinds)), pa.array([links], pa.binary())], ["block", *columns, "links"])
            block += 1

    kinds = "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_links array<long>, sha array<string>, pairs array<long>, times array<long>, links binary"
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, kinds).write.parquet(folder)
    blocks = spark.read.schema(kinds).parquet(folder)
    counted = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.times").alias("n"))
    counted.withColumn("b", F.expr("pair & 4294967295")).write.parquet(f"{folder}-counts")
    counts = spark.read.schema("pair long, n long, b long").parquet(f"{folder}-counts")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # a row per id of B's vocabulary at most
    known = counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    own = blocks.select("block", F.explode("pairs").alias("pair")).join(known, "pair")
    own = own.groupBy("block").agg(F.collect_list(F.struct("pair", "n", "best")).alias("known"))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            get = lambda name: row.column(name).flatten()
            known = row.column("known").flatten()
            pair, times, best = (np.asarray(c.to_numpy(zero_copy_only=False)) for c in known.flatten()) if len(known) else (np.zeros(0, np.int64),) * 3
            order = np.argsort(pair)  # as in the block's own list of pairs
            links = np.frombuffer(row.column("links")[0].as_py(), "<u2" if len(pair) < 1 << 16 else "<u4")
            n_links = get("n_links").to_numpy()
            sums = []
            for value in (best, times):
                before = np.append(0, np.cumsum(value.astype(np.int64)[order][links]))
                end = np.cumsum(n_links)
                sums.append(pa.array(before[end] - before[end - n_links]))
            yield pa.RecordBatch.from_arrays([get("doc_id"), get("n_a"), get("n_b"), get("n_links"), get("n_links"), *sums, get("sha")], [f.split()[0] for f in _ROWS.split(", ")])

    joined = blocks.select("block", "doc_id", "n_a", "n_b", "n_links", "sha", "links").join(own, "block", "left").drop("block")
    return joined.mapInArrow(total, _ROWS)


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of every document of ``documents``."""
    from tessera.llm.tables import documents, tokenizer_file

    return alignment_totals(documents(spark, tables_dir), tokenizer or tokenizer_file(), model or tokenizer_file("piece_bpe_32k.model"))
