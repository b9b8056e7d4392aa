"""Keep-mode rank rounds until no rank moves any more, for graphs whose pages are 64-bit numbers.

Ranks can take a hundred rounds to settle, so the bytes that a round moves decide what such a run
costs.  The graph is dealt into blocks of pages once, and each block learns which of its pages receive
something from which other block.  From then on a round sends, for each pair of blocks, bare numbers in
an order that both sides know: by how much the sum of shares for each of these pages has changed.

Shares are whole multiples of a small power of two, so sums are exact in any order and changes can be
added up for as many rounds as it takes.  Changes shrink from round to round, and their leading zero
bytes are left out.  Once it is known which round is the last, the final few are done again in doubles,
so that ranks carry no trace of the rounding to multiples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import DAMPING, teleport
from tessera.operators.pagerank import RankResult, RoundStats, pagerank_graph
from tessera.session import cut_lineage

#: A block's links take a few dozen megabytes in the task that works on it.
LINKS_PER_BLOCK = 1 << 22
#: Rounds between two checkpoints; in between, a lost block is computed again from the last one.  Spark's
#: description of a plan doubles with each cached round in it, so there can't be many.
CHECKPOINT_ROUNDS = 5
#: Final rounds in doubles.
FINE_ROUNDS = 3

_DEALT = "block int, page long, rank double, links array<long>"
_LISTS = ("pages", "ranks", "degrees", "rows", "starts", "targets", "slots")
_SENT = "block int, source int, " + ", ".join(f"{c} binary" for c in _LISTS)
_BLOCK = "block int, repeated boolean, vertices binary, sources binary, sizes binary, places binary, senders binary, " + ", ".join(f"{c} binary" for c in _LISTS[1:])
_PARTS = "block int, source int, numbers binary, pages long, total double, change double"
_NO_SUMS = pa.table({"block": pa.array([], pa.int32()), "source": pa.array([], pa.int32()), "numbers": pa.array([], pa.binary())})
_OWN = -1  # the source of what a block keeps for itself


def _block_of(pages: np.ndarray, blocks: int) -> np.ndarray:
    mixed = (pages.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(31)
    return (mixed % np.uint64(blocks)).astype(np.int32)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers by place value, all lowest bytes first, without the bytes that are zero in all of them."""
    folded = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)  # small ones of either sign have leading zeros
    width = max(1, (int(folded.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(folded.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]).tobytes()


def unpack(packed: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n:
        found = np.frombuffer(packed, np.uint8).reshape(-1, n)
        out[:, : len(found)] = found.T
    folded = out.reshape(-1).view("<u8")
    return (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "boolean": pa.bool_()}
    names, types = zip(*(f.split() for f in schema.split(", ")))
    return pa.table([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=list(names))


def _numbers(table: pa.Table, name: str, kind: type, row: int = 0) -> np.ndarray:
    return np.frombuffer(table.column(name)[row].as_buffer(), kind)


def _deal(graph: DataFrame, blocks: int) -> DataFrame:
    """The graph's blocks, a row each, with all that their rounds need to know."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _block_of(batch.column("page").to_numpy(), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *batch.columns], ["block", *batch.schema.names])

    def send(table: pa.Table) -> pa.Table:
        """Tell each other block which of its pages this one links to, in the order in which shares will come."""
        own, links = table.column("block")[0].as_py(), table.column("links").combine_chunks()
        degrees = np.diff(links.offsets.to_numpy()).astype(np.int32)
        to, rows = links.flatten().to_numpy(), np.repeat(np.arange(len(degrees), dtype=np.int32), degrees)
        block = _block_of(to, blocks)
        order = np.lexsort((to, block))
        to, rows, block = to[order], rows[order], block[order]
        starts = np.flatnonzero(np.append(True, (to[1:] != to[:-1]) | (block[1:] != block[:-1]))[: len(to)]).astype(np.int32)
        targets, first = np.unique(block[starts], return_index=True)
        slots = np.append(first, len(starts)).astype(np.int32)
        none = (None,) * (len(_LISTS) - 1)
        sent = [(q, own, to[starts[a:b]].tobytes(), *none) for q, a, b in zip(targets.tolist(), slots, slots[1:])]
        pages, ranks = (table.column(c).to_numpy() for c in ("page", "rank"))
        return _rows(_SENT, [(own, _OWN, *(x.tobytes() for x in (pages, ranks, degrees, rows, starts, targets, slots))), *sent])

    def place(table: pa.Table) -> pa.Table:
        """Number the pages of a block and find those that each other block sends shares to."""
        ids = {source: _numbers(table, "pages", np.int64, k) for k, source in enumerate(table.column("source").to_pylist())}
        kept = [table.column(c)[list(ids).index(_OWN)].as_py() if _OWN in ids else b"" for c in _LISTS[1:]]
        pages = ids.pop(_OWN, np.zeros(0, np.int64))
        vertices, sources = np.unique(np.concatenate([pages, *ids.values()])), sorted(ids)
        places = [np.searchsorted(vertices, ids[s]).astype(np.int32) for s in sources]
        found = (vertices, np.array(sources, np.int32), np.array([len(p) for p in places], np.int32), np.concatenate([*places, np.zeros(0, np.int32)]), np.searchsorted(vertices, pages).astype(np.int32))
        return _rows(_BLOCK, [(table.column("block")[0].as_py(), len(np.unique(pages)) < len(pages), *(x.tobytes() for x in found), *kept)])

    dealt = graph.select(F.col("page").cast("long").alias("page"), F.col("rank").cast("double").alias("rank"), F.col("links").cast("array<long>").alias("links"))
    sent = dealt.mapInArrow(deal, _DEALT).repartition(blocks, "block").groupBy("block").applyInArrow(send, _SENT)
    return sent.repartition(blocks, "block").groupBy("block").applyInArrow(place, _BLOCK)


def _settle(t: int, scale: float, damping: float):
    """Round ``t`` of a block: add up what came in, and send on by how much its own shares have changed."""
    base = teleport(damping)

    def run(block: pa.Table, parts: pa.Table) -> pa.Table:
        own, n = block.column("block")[0].as_py(), block.column("vertices")[0].as_buffer().size // 8
        senders, degrees, rows, starts, targets, slots = (_numbers(block, c, np.int32) for c in ("senders", "degrees", "rows", "starts", "targets", "slots"))
        given = _numbers(block, "ranks", np.float64)
        share = lambda ranks: np.rint(ranks / np.maximum(degrees, 1) * scale).astype(np.int64)
        if t == 0:
            received, change, total, shares = np.zeros(n, np.int64), None, float(given.sum()), share(given)
        else:
            came = dict(zip(parts.column("source").to_pylist(), range(parts.num_rows)))
            get = lambda source, size: unpack(parts.column("numbers")[came[source]].as_buffer(), size)
            before, places, at = get(_OWN, n), _numbers(block, "places", np.int32), 0
            received = before.copy()
            for source, size in zip(_numbers(block, "sources", np.int32).tolist(), _numbers(block, "sizes", np.int32).tolist()):
                received[places[at : at + size]] += get(source, size)
                at += size
            ranks, old = base + damping * (received / scale), base + damping * (before / scale)
            change, total = float(np.abs(ranks - old).max()) if t > 1 else None, float(ranks.sum())
            shares = share(ranks[senders]) - share(given if t == 1 else old[senders])
        out = [(own, _OWN, pack(received), n, total, change)]
        ends = np.append(starts, len(rows))
        for target, a, b in zip(targets.tolist(), slots[:-1].tolist(), slots[1:].tolist()):
            sums = np.add.reduceat(shares[rows[ends[a] : ends[b]]], starts[a:b] - ends[a])
            out.append((target, own, pack(sums), None, None, None))
        return _rows(_PARTS, out)

    return run


def _fine(scale: float, damping: float, start: int | None = None, last: bool = False):
    """A round in doubles, from what a block kept after round ``start`` or from the sums that came in."""
    base = teleport(damping)

    def run(block: pa.Table, parts: pa.Table) -> pa.Table:
        own, pages = block.column("block")[0].as_py(), _numbers(block, "vertices", np.int64)
        senders, degrees, rows, starts, targets, slots = (_numbers(block, c, np.int32) for c in ("senders", "degrees", "rows", "starts", "targets", "slots"))
        if start is None:
            sums, places, at = np.zeros(len(pages)), _numbers(block, "places", np.int32), 0
            came = dict(zip(parts.column("source").to_pylist(), range(parts.num_rows)))
            for source, size in zip(_numbers(block, "sources", np.int32).tolist(), _numbers(block, "sizes", np.int32).tolist()):
                sums[places[at : at + size]] += _numbers(parts, "numbers", np.float64, came[source])
                at += size
        else:
            sums = unpack(parts.column("numbers")[0].as_buffer(), len(pages)) / scale
        ranks = base + damping * sums
        if last:
            return pa.table({"page": pages, "rank": ranks})
        shares = (ranks[senders] if start != 0 else _numbers(block, "ranks", np.float64)) / np.maximum(degrees, 1)
        found = np.add.reduceat(shares[rows], starts) if len(starts) else shares[:0]
        return _rows("block int, source int, numbers binary", [(q, own, found[a:b].tobytes()) for q, a, b in zip(targets.tolist(), slots, slots[1:])]) if len(targets) else _NO_SUMS

    return run


def settled_ranks(graph: DataFrame, tol: float, iterations: int = 100, damping: float = DAMPING, links_per_block: int = LINKS_PER_BLOCK) -> RankResult:
    """Run keep-mode rounds over ``graph`` (page, rank, links) until none of them moves a rank by more than ``tol``.

    The last round is the first from the second on in which that is so, or number ``iterations``.
    A graph that names a page twice, lacks values or has boundless ranks goes through :func:`pagerank_graph`.
    """
    spark = graph.sparkSession
    missing = F.col("page").isNull() | F.col("rank").isNull() | F.col("links").isNull() | F.exists("links", lambda x: x.isNull())
    n, links, mass, lacking = graph.agg(F.count(F.lit(1)), F.sum(F.size("links")), F.sum(F.abs("rank")), F.max(missing)).first()
    plain = lambda: pagerank_graph(graph, iterations=iterations, damping=damping, mode="keep", tol=tol)
    # no page can ever hold more than all ranks together, which are at most one for each vertex or what they were
    if iterations < 1 or not n or lacking or not (mass or 0.0) < 2.0**40:
        return plain()
    most = max(n + links, mass)
    scale = 2.0 ** min(44, 61 - int(np.ceil(np.log2(most))))
    blocks = max(spark.sparkContext.defaultParallelism, -(-links // links_per_block))
    plan = cut_lineage(_deal(graph, blocks)).repartition(blocks, "block").persist(StorageLevel.MEMORY_AND_DISK)
    kept, history = [], []  # the latest rounds
    try:
        if plan.agg(F.max("repeated")).first()[0]:
            return plain()
        empty = spark.createDataFrame([], _PARTS)
        for t in range(iterations + 1):
            came = (kept[-1] if kept else empty).groupBy("block")
            sent = plan.groupBy("block").cogroup(came).applyInArrow(_settle(t, scale, damping), _PARTS)
            if t and t % CHECKPOINT_ROUNDS == 0:
                sent = cut_lineage(sent)
            following = sent.repartition(blocks, "block").persist(StorageLevel.MEMORY_AND_DISK)
            found = following.where(F.col("source") == _OWN).agg(F.sum("pages"), F.sum("total"), F.max("change")).first()
            kept.append(following)
            if len(kept) > FINE_ROUNDS + 1:
                kept.pop(0).unpersist()
            if t:
                history.append(RoundStats(t, *found))
            if t > 1 and found[2] <= tol:
                break
        came, start = kept[0].where(F.col("source") == _OWN), t + 1 - len(kept)
        for k in range(start, t):
            fine = _fine(scale, damping, start if k == start else None)
            came = plan.groupBy("block").cogroup(came.groupBy("block")).applyInArrow(fine, "block int, source int, numbers binary").repartition(blocks, "block")
        fine = _fine(scale, damping, last=True)
        found = cut_lineage(plan.groupBy("block").cogroup(came.groupBy("block")).applyInArrow(fine, "page long, rank double"))
    finally:
        for held in (plan, *kept):
            held.unpersist()
    return RankResult(found, t, t > 1 and history[-1].max_change <= tol, history)
