"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary.

All ways to spell a word with known pieces form a lattice.  A forward pass sums the probability of
reaching each place in the word; a backward pass draws pieces from its end in proportion to these
sums, so every spelling comes up as often as its probability says.  Draws depend only on the row's
key and the word's place, so a text always gets the same pieces, on any machine.

A word is a run of spaces and what follows up to the next space or line break.  The lattices of all
new words of a batch are built many at a time and kept for later batches; all draws are made together.
Shares are whole numbers, so the words that happen to be built together do not change a draw.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import light_batches, mix, small_batches, with_fields

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS = re.compile(r"\n| *[^ \n]+| +")
#: Bits of a share: the ways into a place share out 2 ** _SHARE.
_SHARE = 24
#: Ways between places that are kept from one batch to the next; beyond that the lattices start anew.
_KEPT_WAYS = 1 << 22
#: Characters of new words whose lattices are built together.
_BUILT_AT_ONCE = 1 << 15


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class PieceDecoder:
    """The bytes behind every piece of a vocabulary."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        self.bytes_, self.byte_id, self.scores = [], {}, {}
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_id[int(piece[3:-1], 16)] = i
                self.bytes_.append(bytes([int(piece[3:-1], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self.bytes_.append(b"")
            else:
                self.scores[i] = vocabulary.get_score(i)
                self.bytes_.append(piece.replace("▁", " ").encode())

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded, character for character."""
        return b"".join([self.bytes_[i] for i in ids])[1:].decode("utf-8", "surrogatepass")


class PieceSampler(PieceDecoder):
    """``sharpness``: 1 draws by piece probability, more favours likely spellings, fewer pieces.

    Vocabularies of merged pairs carry ranks in place of probabilities; a piece then counts as
    likely as its rank is low, by Zipf's law.  Characters without a piece are spelled in bytes.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0) -> None:
        super().__init__(model)
        if len(self.byte_id) < 256:
            raise ValueError("the vocabulary can't spell every text: it has no piece for each byte")
        pieces = [(self._hash(self.bytes_[i].decode()), i, -sharpness * math.log(11.0 + max(0.0, -score))) for i, score in self.scores.items()]
        pieces.sort()
        self.hashes, self.ids, self.weights = (np.array(x, t) for x, t in zip(zip(*pieces), (np.uint64, np.int64, np.float64)))
        # Maps of hashed strings: which may be a piece, and which may begin a longer one.
        self.maybe, self.begins = np.zeros(1 << 22, bool), np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True
        for piece in (b.decode("utf-8", "replace") for b in self.bytes_):
            h = 0
            for c in piece[:-1]:
                h = self._hash(c, h)
                self.begins[h >> 42] = True
        self.longest = max(len(b.decode("utf-8", "replace")) for b in self.bytes_)
        self.rare = -sharpness * 4 * math.log(len(self.bytes_))
        self._forget()

    def _forget(self) -> None:
        self.number = _Numbers()
        self.start, self.end, self.reach, self.back = (np.zeros(0, np.int64) for _ in range(4))
        self.piece = np.zeros(0, np.int32)

    @staticmethod
    def _hash(piece: str, h: int = 0) -> int:
        """The hash of a string that follows one with the hash ``h``."""
        for c in piece:
            h = (h * int(_FACTOR) + ord(c) + 1) % 2**64
        return h

    def _ways(self, words: list[str], size: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """Pieces found in the words, by length: where they start, the length, piece and weight."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        left = np.repeat(np.cumsum(size), size) - np.arange(len(code))
        at, h = np.arange(len(code)), np.zeros(len(code), np.uint64)
        for length in range(1, self.longest + 1):
            fits = left[at] >= length
            at = at[fits]
            h = h[fits] * _FACTOR + code[at + length - 1] + np.uint64(1)
            slot = h >> np.uint64(42)
            likely = np.flatnonzero(self.maybe[slot])
            known = np.minimum(np.searchsorted(self.hashes, h[likely]), len(self.hashes) - 1)
            same = self.hashes[known] == h[likely]
            found, known = likely[same], known[same]
            yield at[found], length, self.ids[known], self.weights[known]
            if length == 1:  # a character without a piece stands for itself until it is spelled in bytes
                hit = np.zeros(len(at), bool)
                hit[found] = True
                yield at[~hit], 1, -code[at[~hit]].astype(np.int64) - 1, np.full(int((~hit).sum()), self.rare)
            longer = self.begins[slot]
            at, h = at[longer], h[longer]

    def _learn(self, words: list[str]) -> None:
        """Add the lattices of new words, built for as many words at a time as the processor's cache holds."""
        ends, new, at = np.cumsum([len(w) for w in words]), [], 0
        first = int(self.end[-1]) + 1 if len(self.end) else 0
        while at < len(words):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _BUILT_AT_ONCE, "right")))
            start, end, reach, piece, back = self._lattice(words[at:stop])
            new.append((start + first, end + first, reach + (first << _SHARE), piece.astype(np.int32), back + first))
            first, at = int(new[-1][1][-1]) + 1, stop
        for name, found in zip(("start", "end", "reach", "piece", "back"), zip(*new)):
            kept = getattr(self, name)
            setattr(self, name, np.concatenate([kept, *found], dtype=kept.dtype, casting="same_kind"))

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each word starts and ends, and for all ways into all places: running share, piece, place before.

        Places are numbered through all words.  The shares of a place lie between its number and the next.
        """
        size = np.array([len(w) for w in words], np.int64)
        root = np.cumsum(size + 1) - size - 1
        place = np.arange(size.sum()) + np.repeat(np.arange(len(words)), size)
        depth = place - np.repeat(root, size)
        found = [(place[at], place[at] + n, depth[at] + n, piece, weight) for at, n, piece, weight in self._ways(words, size)]
        start, end, level, piece, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        start, end, level, piece, weight = (x[order] for x in (start, end, level, piece, weight))
        by_level = np.argsort(level.astype(np.min_scalar_type(int(level.max(initial=0)))), kind="stable")
        total, reach = np.zeros(int(size.sum()) + len(words)), np.zeros(len(end), np.int64)
        for ways in np.split(by_level, np.cumsum(np.bincount(level, minlength=1))[:-1])[1:]:
            sums, here = total[start[ways]] + weight[ways], end[ways]
            first = np.flatnonzero(np.diff(here, prepend=-1))
            count = np.diff(first, append=len(ways))
            most = np.maximum.reduceat(sums, first)
            chance = np.exp(sums - np.repeat(most, count))
            whole = np.add.reduceat(chance, first)
            total[here[first]] = most + np.log(whole)
            share = np.rint(chance / np.repeat(whole, count) * 2**_SHARE).astype(np.int64)
            running = np.cumsum(share)
            running -= np.repeat(running[first] - share[first], count)
            running[first + count - 1] = 2**_SHARE
            reach[ways] = (here << _SHARE) + np.minimum(running, 2**_SHARE)
        return root, root + size, reach, piece, start

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its key."""
        if not texts:
            return []
        split = [_WORDS.findall(" " + t) for t in texts]
        sizes = [len(words) for words in split]
        if len(self.reach) > _KEPT_WAYS:
            self._forget()
        known = len(self.number)
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
        if len(self.number) > known:
            self._learn(list(islice(self.number, known, None)))
        place = np.concatenate([np.arange(n, dtype=np.uint64) for n in sizes])
        seed = mix(np.repeat(mix(np.array(keys, np.int64).view(np.uint64)), sizes) + place * _FACTOR)
        drawn, pieces = self._draw(self.end[word], self.start[word], seed)
        return self._spelled(drawn, np.cumsum([0, *sizes]), pieces)

    def _draw(self, node: np.ndarray, start: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk all words back from their ends at once: where each word's pieces begin, and the pieces."""
        count, steps = np.zeros(len(node), np.int64), []
        open_ = np.argsort(node)  # equal words side by side: their ways lie close together in memory
        while len(open_):
            chance = (mix(seed[open_] + np.uint64(len(steps) + 1)) >> np.uint64(64 - _SHARE)).astype(np.int64)
            way = np.searchsorted(self.reach, (node[open_] << _SHARE) + chance, "right")
            steps.append((open_, self.piece[way]))
            count[open_] += 1
            node[open_] = self.back[way]
            open_ = open_[node[open_] > start[open_]]
        begin = np.concatenate([[0], np.cumsum(count)])
        out = np.zeros(begin[-1], np.int64)
        for step, (word, found) in enumerate(steps):
            out[begin[word + 1] - 1 - step] = found
        return begin, out

    def _spelled(self, begin: np.ndarray, words: np.ndarray, pieces: np.ndarray) -> list[np.ndarray]:
        """Put bytes in place of characters without a piece, and cut the pieces by text."""
        bounds, unknown = begin[words], pieces < 0
        if unknown.any():
            spelled = [[self.byte_id[b] for b in chr(-c - 1).encode("utf-8", "surrogatepass")] for c in pieces[unknown].tolist()]
            size = np.ones(len(pieces), np.int64)
            size[unknown] = [len(x) for x in spelled]
            pieces = np.repeat(pieces, size)
            pieces[np.repeat(unknown, size)] = np.concatenate(spelled)
            bounds = np.concatenate([[0], np.cumsum(size)])[bounds]
        return [pieces[a:b].astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def _sampler(model: bytes, sharpness: float) -> PieceSampler:
    return PieceSampler(model, sharpness)


@lru_cache(maxsize=2)
def _decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(model)


def encode_pieces(docs: DataFrame, model: str, sharpness: float = 1.0, keep: Sequence[str] = ()) -> DataFrame:
    """Sampled piece ids of every row of ``docs`` (doc_id, text), drawn by doc_id: doc_id, ids.

    A null text counts as empty; an empty text is the single piece of its leading space.  Rows that
    repeat a doc_id and text get the same ids.  ``model`` is a vocabulary file.  The columns ``keep``
    stay beside the ids, others are ignored.
    """
    with open(model, "rb") as f:
        content = f.read()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(content, sharpness)
        for batch in (b for big in batches for b in light_batches(big)):
            ids = sampler.encode([t or "" for t in batch.column("text").to_pylist()], batch.column("doc_id").fill_null(0).to_pylist())
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            found = pa.ListArray.from_arrays(ends, np.concatenate(ids))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(batch.column, keep), found], ["doc_id", *keep, "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, "text")
    return rows.mapInArrow(sample, with_fields(rows.drop("text"), "ids array<int>"))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text`` to the rows of ``encoded`` (ids): the texts as they were before encoding."""
    with open(model, "rb") as f:
        content = f.read()

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(content)
        for batch in (b for big in batches for b in small_batches(big, 500)):
            texts = [None if ids is None else decoder.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(restore, with_fields(encoded, "text string"))


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every text of ``documents``: doc_id, ids, and whether these decode to the text."""
    from tessera.llm.tables import documents, tokenizer_file

    model, key = model or tokenizer_file("piece_bpe_32k.model"), F.xxhash64(F.coalesce("text", F.lit("")))
    encoded = encode_pieces(documents(spark, tables_dir).withColumn("text_key", key), model, keep=["text_key"])
    return decode_pieces(encoded, model).select("doc_id", "ids", (F.xxhash64("text") == F.col("text_key")).alias("lossless"))
