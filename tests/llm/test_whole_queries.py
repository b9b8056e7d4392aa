"""Queries over stored tables against the rules written out in plain Python, and odd tables."""

from __future__ import annotations

import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import language_id, packing, piece_sampling, quality_model, token_store
from tessera.llm.tables import tokenizer_file


@pytest.fixture(scope="module")
def ids(spark, odd_dir) -> dict[int, np.ndarray]:
    """Every document's ids with the end id, straight from the library."""
    vocabulary = Tokenizer.from_file(tokenizer_file())
    vocabulary.encode_special_tokens = True
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: np.array([*vocabulary.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in rows}


def test_packed_pieces_hold_the_right_ids(spark, odd_dir, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, odd_dir).collect():
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length and zlib.crc32(own.tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(ids)
    for doc_id, own in pieces.items():
        own.sort()
        assert [p for p, *_ in own] == list(range(len(own))) and all(n == 2048 for _, _, n in own[1:])
        assert [s for _, s, _ in own] == np.cumsum([0, *(n for *_, n in own)])[:-1].tolist() and sum(n for *_, n in own) == len(ids[doc_id])
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) <= 2048


def test_packed_sequences_are_the_documents_in_order(spark, odd_dir, ids):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).where("length(text) < 3000 or text is null")
    found = packing.packed_sequences(packing.pack_documents(docs, tokenizer_file(), keep_ids=True)).collect()
    assert sum(len(r.doc_ids) for r in found) == docs.count()
    for r in found:
        assert r.ids == np.concatenate([ids[d] for d in r.doc_ids]).tolist()


def test_stored_ids_and_look_ups(spark, odd_dir, ids):
    at = 0
    for r in token_store.token_ids(spark, odd_dir).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids[r.doc_id]), zlib.crc32(ids[r.doc_id].tobytes()))
        at += r.n_tokens
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-store-"), "store")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(0, 400, 2)] + [(8, "again")] * 90 + [(None, "x")], "doc_id long, text string")
    token_store.write_store(docs, folder, tokenizer_file(), shards=7)
    store = token_store.Store(folder)
    assert [len(store.get(k)) for k in (0, 8, 398, -1, 7, 399, 10**12)] == [1, 91, 1, 0, 0, 0, 0]
    one = token_store.Store(folder)
    one.get(398)
    assert len(one.open) == 1  # other shards stay closed


def test_sampled_pieces_decode_to_their_texts(spark, odd_dir):
    rows = piece_sampling.document_pieces(spark, odd_dir).select("doc_id", "lossless").collect()
    assert len(rows) == spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count() and all(r.lossless for r in rows)


def test_folds_and_labels(spark, odd_dir):
    held = lambda doc_id, folds, own: zlib.crc32(str(doc_id).encode()) % folds == own
    truth = {r.doc_id: r for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "lang", "text").collect()}
    rows = language_id.document_languages(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth) and all(r.held_out == held(r.doc_id, 4, 2) for r in rows)
    tried = [r for r in rows if r.held_out and truth[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in tried) > 0.9 * len(tried)
    good = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(odd_dir, "labels.parquet")).collect() if r.quality is not None}
    rows = quality_model.document_quality_scores(spark, odd_dir).collect()
    assert len(rows) == len(truth) and all(r.held_out == held(r.doc_id, 3, 1) and r.predicted == (r.score >= 0.5) for r in rows)
    tried = [r for r in rows if r.held_out and r.doc_id in good]
    assert sum(r.predicted == good[r.doc_id] for r in tried) > 0.9 * len(tried)
