"""Operators on whole corpora, against brute force and exact round trips. All texts are made up."""

from __future__ import annotations

import math
import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import packing as P
from tessera.llm import piece_sampling as PS
from tessera.llm import sharding as SH
from tessera.llm import token_store as TS
from tessera.llm import top_k as K
from tessera.llm.encoding import Encoder, read_tokenizer
from tessera.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, source string"


def _texts(n: int) -> list[str]:
    """Families of edited copies: every text is a base of 60 words with up to ten replaced."""
    pick, out = random.Random(1), []
    for k in range(n):
        words = [f"w{k % 6}x{j}" for j in range(60)]
        for _ in range(pick.choice([0, 0, 1, 2, 3, 5, 10])):
            words[pick.randrange(60)] = pick.choice(["u", "v", f"n{pick.randrange(40)}"])
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "s") for k, t in enumerate(_texts(150))]
    rows += [(200, None, "s"), (201, "", "s"), (202, "W0x0 w0x1", "s"), (203, "w0x0  W0X1", "s"), (3, rows[3][1], "s"), (None, "a b", "s"), (204, "long " * 5000, "s")]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_encode_as_whole_texts_do():
    encoder, pick = Encoder(read_tokenizer(tokenizer_file())), random.Random(2)
    texts = ["".join(pick.choice("aébZ  \n\t.,'s!_1٣ß中🎉 　\x1c") for _ in range(pick.randrange(30))) for _ in range(3000)]
    assert encoder.encode(texts) == [encoder.whole(t) for t in texts]


def test_marks_after_a_word_are_remembered_apart_from_it():
    encoder = Encoder(read_tokenizer(tokenizer_file()))
    texts = ["größe*** Größe, one,*** isn't it's' (two) \"three\"; a_b x'!", "one two*** three."]
    assert encoder.encode(texts) == [encoder.whole(t) for t in texts]
    assert {" two***", "***"} <= set(encoder.known) and " two" not in encoder.known


def test_pieces_do_not_depend_on_the_words_built_together(monkeypatch):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts, found, most = _texts(40) + ["", "🎉" * 30, "long" * 50], [], []
    for at_once in (1, 100, 1 << 20):
        monkeypatch.setattr(PS, "_BUILT_AT_ONCE", at_once)
        sampler, build, sizes = PS.PieceSampler(model), PS.PieceSampler._lattice, []
        sampler._lattice = lambda words: sizes.append(sum(map(len, words))) or build(sampler, words)
        found.append([x.tolist() for x in sampler.encode(texts, list(range(len(texts))))])
        most.append(max(sizes))
    assert found[0] == found[1] == found[2] and most[1] <= 201 < most[2]
    assert [PS.PieceDecoder(model).decode(x) for x in found[0]] == texts


def test_store_gives_back_every_document(spark, docs):
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-ids-"), "store")
    TS.write_store(docs, folder, tokenizer_file(), shards=3)
    encoder, want = Encoder(read_tokenizer(tokenizer_file())), defaultdict(list)
    for r in docs.collect():
        want[r.doc_id].append(encoder.whole(r.text or "") + bytes(4))
    got = sorted(TS.read_store(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert all(r.ids_crc32 in map(zlib.crc32, want[r.doc_id]) for r in got) and len(got) == docs.count()
    shards = [TS.Shard(folder, r.name) for r in spark.read.parquet(f"{folder}/shards").collect()]
    assert sorted(x.tobytes() for s in shards for x in s.get(3)) == sorted(want[3])
    assert not any(s.get(999) for s in shards)


def test_packing_loses_and_overlaps_nothing(docs):
    rows = P.pack_documents(docs, tokenizer_file(), capacity=256).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.piece == 0 or r.length == 256
    for parts in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(parts))])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len({r.doc_id for r in rows}) == len({r.doc_id for r in docs.collect()})
    assert P.pack_documents(docs.limit(0), tokenizer_file()).count() == 0


def test_plan_uses_every_piece_once():
    pick = random.Random(4)
    for _ in range(30):
        counts = {pick.randrange(1, 101): pick.randrange(1, 9) for _ in range(20)}
        plan, used = P.plan_sequences(counts, 100), defaultdict(int)
        for combination, times in plan:
            assert sum(combination) <= 100
            for length in combination:
                used[length] += times
        assert used == counts
    assert sum(n for _, n in P.plan_sequences({50: 2, 30: 1, 20: 1, 40: 1, 10: 1}, 100)) == 2


def test_shards_keep_their_limit(spark, docs):
    one_key = docs.withColumn("doc_id", docs.doc_id * 0 + 5)
    for table in (docs, one_key):
        size, rows = defaultdict(int), SH.assign_shards(table, 6000).collect()
        for r in rows:
            size[r.shard] += r.n_bytes
        alone = {r.shard for r in rows if r.n_bytes > 6000}
        assert len(rows) == table.count() and all(n <= 6000 or s in alone for s, n in size.items())
        assert len(alone) == 1 and size[alone.pop()] == 25000
    folder = os.path.join(tempfile.mkdtemp(prefix="tessera-shards-"), "out")
    SH.write_shards(docs, folder, 6000)
    assert spark.read.parquet(folder).count() == docs.count()


def test_top_k_matches_brute_force(spark):
    values = np.random.default_rng(1).integers(-3, 4, (300, 20))
    rows = [(k, [x / 64 for x in v]) for k, v in enumerate(values.tolist())]
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [1.0]), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = K.whole_vectors(table)
    got = defaultdict(list)
    for r in K.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    scores = values @ values.T
    assert len(got) == 15
    for q, found in got.items():
        assert found == sorted(((int(scores[q, k]), k) for k in range(300) if k != q), key=lambda x: (-x[0], x[1]))[:7]


def test_pieces_are_sampled_fairly_and_restore_the_text(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = PS.encode_pieces(docs, model)
    assert all(r.text == texts[r.doc_id] for r in PS.decode_pieces(encoded, model).collect())
    with open(model, "rb") as f:
        sampler = PS.PieceSampler(f.read())
    for text in ("▁ a  b▁", "日本 \n\n🎉", " x "):
        assert sampler.decode(sampler.encode([text], [1])[0].tolist()) == text
    weight = dict(zip(sampler.ids.tolist(), sampler.weights.tolist()))
    piece = {sampler.bytes_[i].decode(): i for i in weight}

    def spellings(rest: str) -> list[tuple[int, ...]]:
        ways = [(piece[rest[:k]], *more) for k in range(1, len(rest) + 1) if rest[:k] in piece for more in spellings(rest[k:])]
        return ways if rest else [()]

    chance = {way: math.exp(sum(weight[i] for i in way)) for way in spellings(" hello")}
    drawn = Counter(tuple(x.tolist()) for x in sampler.encode(["hello"] * 20_000, list(range(20_000))))
    assert len(chance) > 20 and all(abs(drawn[way] / 20_000 - p / sum(chance.values())) < 0.015 for way, p in chance.items())
    assert (sampler.encode(["other words", "hello"], [9, 4])[1] == sampler.encode(["hello"], [4])[0]).all()


def test_pipeline_keeps_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, docs = docs.count(), stage(spark, docs, small)
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"] and 0.6 * before < docs.count() <= before, name
