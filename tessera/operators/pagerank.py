"""Iterated, damped rank propagation over a link graph.

Each round, a page that holds a rank and has ``k > 0`` listed links sends ``rank / k`` along
every listed link (repeats and self-links count).  Then, with damping ``d``:

* ``mode="keep"``: every vertex (declared page or link target) gets ``(1 - d) + d * received``,
  ``1 - d`` if it received nothing.  Vertices never disappear.
* ``mode="drop"``: only pages that received at least one share (even a zero one) hold a rank
  in the next round, at ``(1 - d) + d * received``; the others drop out and stop sending,
  which can cascade until no page is left.

Ranks start from the input and are never normalised, so they need not sum to one.

Execution plan, chosen so the work per task stays bounded on very large graphs:

* A source with very many distinct targets is split into ``ceil(fan_out / block_size)``
  salted blocks (salt = hash of the target), so no single task holds a hub's whole list.
* The edges are hash-partitioned by ``(src, salt)`` once, repeated links collapse into a
  multiplicity ``m`` within that same exchange, and the result is cached.  For a graph
  given as link arrays, degrees come from each row, so this is the only setup shuffle.
* A round hash-joins the ranks of sending pages (one row per page and block, the only side
  exchanged) against the cached edges in place, then sums contributions by target with
  map-side partial aggregation, which absorbs hub pages.
* Zero rows join the contributions in that one grouped sum: they make every vertex present
  in keep mode (no outer join) and carry each page's block count into the next round, so
  no join on the target, where hub pages would skew it, is needed.
* Every round's ranks are checkpointed to the shared checkpoint folder, which truncates the
  plan and bounds recomputation after an executor loss to one round.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.graph import DAMPING, damped, to_edges
from tessera.session import cut_lineage

MODES = ("keep", "drop")
DEFAULT_BLOCK_SIZE = 1 << 15


@dataclass
class RoundStats:
    iteration: int
    pages: int
    total_rank: float
    max_change: float | None = None


@dataclass
class RankResult:
    """Final ranks ``(page, rank)`` plus what happened along the way."""

    ranks: DataFrame
    iterations: int
    converged: bool
    history: list[RoundStats] = field(default_factory=list)

    def history_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(h.iteration, h.pages, h.total_rank, h.max_change) for h in self.history]
        return spark.createDataFrame(
            rows, "iteration int, pages bigint, total_rank double, max_change double"
        )


@dataclass
class LinkPlan:
    """Prepared, cached link structure reused by every round."""

    edges: DataFrame  # src, salt, dst, k, m  (hash-partitioned by src, salt; cached)
    senders: DataFrame  # page, nsalt for every page with out-links (cached)

    def release(self) -> None:
        self.edges.unpersist()
        self.senders.unpersist()


def _blocks(fan_out, block_size: int):
    return F.greatest(F.lit(1), F.ceil(fan_out / F.lit(block_size))).cast("int")


def _finish(exploded: DataFrame, senders: DataFrame, n: int) -> LinkPlan:
    """Partition weighted edges by (src, salt) once; repeated links collapse into ``m``.

    The grouping keys include the partitioning keys, so the aggregation reuses the single
    exchange instead of adding one.
    """
    weighted = (
        exploded.repartition(n, "src", "salt")
        .groupBy("src", "salt", "dst")
        .agg(F.count(F.lit(1)).alias("m"), F.max("k").alias("k"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Materialise now: only a built cache exposes its (src, salt) partitioning to the
    # planner, which lets every round, the first included, join without re-shuffling edges.
    weighted.count()
    senders = senders.persist(StorageLevel.MEMORY_AND_DISK)
    senders.count()
    return LinkPlan(weighted, senders)


def prepare_graph(graph: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, num_partitions: int | None = None) -> LinkPlan:
    """Prepare a graph ``(page, rank, links)``: degrees come from each row, no shuffle needed."""
    n = num_partitions or int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = graph.where(F.size("links") > 0).select(
        F.col("page").alias("src"),
        F.size("links").cast("long").alias("k"),
        _blocks(F.size(F.array_distinct("links")), block_size).alias("nsalt"),
        "links",
    )
    exploded = rows.select("src", "k", "nsalt", F.explode("links").alias("dst")).select(
        "src", F.pmod(F.xxhash64("dst"), F.col("nsalt")).cast("int").alias("salt"), "dst", "k"
    )
    return _finish(exploded, rows.select(F.col("src").alias("page"), "nsalt"), n)


def prepare_links(
    edges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, num_partitions: int | None = None
) -> LinkPlan:
    """Prepare an edge list ``(src, dst)``; per-source degree and fan-out need one aggregation."""
    n = num_partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    per_src = pairs.groupBy("src").agg(
        F.sum("m").alias("k"), _blocks(F.count(F.lit(1)), block_size).alias("nsalt")
    )
    exploded = (
        edges.join(per_src, "src")
        .select("src", F.pmod(F.xxhash64("dst"), F.col("nsalt")).cast("int").alias("salt"), "dst", "k")
    )
    return _finish(exploded, per_src.select(F.col("src").alias("page"), "nsalt"), n)


def _round(
    state: DataFrame, plan: LinkPlan, mode: str, damping: float, first: bool, declared: DataFrame | None = None
) -> DataFrame:
    """One rank round: ``state (page, rank, nsalt)`` -> next ``(page, rank, nsalt, prev)``.

    Shares and zero rows meet in one grouped sum.  The zero rows carry each page's block
    count (and in keep mode make every vertex present); a ``received`` flag tells drop mode
    which pages actually received a share.
    """
    sending = state.where(F.col("nsalt") > 0).select(
        F.col("page").alias("src"),
        "rank",
        F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt"),
    )
    # Hash the (small) sending side per partition and stream the cached edges, which are
    # already partitioned by (src, salt); only the sending ranks are exchanged.
    shares = sending.hint("shuffle_hash").join(plan.edges, ["src", "salt"]).select(
        F.col("dst").alias("page"),
        ((F.col("rank") / F.col("k")) * F.col("m")).alias("share"),
        F.lit(None).cast("int").alias("nsalt"),
        F.lit(None).cast("double").alias("prev"),
        F.lit(1).alias("received"),
    )
    if mode == "keep" and first:
        base = declared.select(
            "page", F.lit(0.0).alias("share"), "nsalt", F.col("rank").alias("prev"), F.lit(0).alias("received")
        ).unionByName(
            plan.edges.select(
                F.col("dst").alias("page"), F.lit(0.0).alias("share"), F.lit(None).cast("int").alias("nsalt"),
                F.lit(None).cast("double").alias("prev"), F.lit(0).alias("received"),
            )
        )
    elif mode == "keep":
        base = state.select(
            "page", F.lit(0.0).alias("share"), "nsalt", F.col("rank").alias("prev"), F.lit(0).alias("received")
        )
    else:
        base = plan.senders.select(
            "page", F.lit(None).cast("double").alias("share"), "nsalt",
            F.lit(None).cast("double").alias("prev"), F.lit(0).alias("received"),
        )
    summed = base.unionByName(shares).groupBy("page").agg(
        F.sum("share").alias("inbound"),
        F.max("nsalt").alias("nsalt"),
        F.max("prev").alias("prev"),
        F.max("received").alias("received"),
    )
    if mode == "drop":
        summed = summed.where(F.col("received") == 1)
    return summed.select(
        "page",
        damped(F.coalesce(F.col("inbound"), F.lit(0.0)), damping).alias("rank"),
        F.coalesce(F.col("nsalt"), F.lit(0)).alias("nsalt"),
        "prev",
    )


def pagerank(
    pages: DataFrame,
    edges: DataFrame,
    iterations: int = 8,
    damping: float = DAMPING,
    mode: str = "keep",
    tol: float | None = None,
    track: bool = False,
    on_round: Callable[[int, DataFrame], None] | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    num_partitions: int | None = None,
    plan: LinkPlan | None = None,
) -> RankResult:
    """Run rank rounds from declared ``pages (page, rank)`` over ``edges (src, dst)``.

    ``iterations`` caps the rounds.  With ``tol`` (keep mode), stop after the first round
    ``t >= 2`` in which no vertex's rank moved by more than ``tol``.  ``track`` records the
    number of ranked pages and their total after each round (round 0 is the input).
    ``on_round(t, ranks)`` is called with each round's checkpointed ranks, e.g. to save
    snapshots.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    if tol is not None and mode != "keep":
        raise ValueError("a convergence tolerance needs mode='keep'")
    plan = prepare_links(edges, block_size, num_partitions) if plan is None else plan
    history: list[RoundStats] = []
    declared = pages.select("page", "rank").join(plan.senders, "page", "left").select(
        "page", "rank", F.coalesce(F.col("nsalt"), F.lit(0)).alias("nsalt")
    )
    state = declared
    if track:
        s = pages.agg(F.count(F.lit(1)), F.sum("rank")).first()
        history.append(RoundStats(0, int(s[0]), float(s[1] or 0.0)))
    converged = False
    done = 0
    try:
        for t in range(1, iterations + 1):
            state = cut_lineage(_round(state, plan, mode, damping, first=(t == 1), declared=declared))
            done = t
            if track or tol is not None:
                s = state.agg(
                    F.count(F.lit(1)),
                    F.sum("rank"),
                    F.max(F.abs(F.col("rank") - F.col("prev"))),
                ).first()
                change = None if s[2] is None else float(s[2])
                history.append(RoundStats(t, int(s[0]), float(s[1] or 0.0), change))
                if tol is not None and t >= 2 and change is not None and change <= tol:
                    converged = True
            if on_round is not None:
                on_round(t, state.select("page", "rank"))
            if converged:
                break
            if mode == "drop" and not track and t < iterations and state.isEmpty():
                done = iterations
                break
    finally:
        plan.release()
    return RankResult(state.select("page", "rank"), done, converged, history)


def graph_parts(graph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a graph ``(page, rank, links)`` into declared ``pages`` and ``edges (src, dst)``."""
    return graph.select("page", "rank"), to_edges(graph).select("src", "dst")


def pagerank_graph(graph: DataFrame, **kwargs) -> RankResult:
    """:func:`pagerank` over a graph ``(page, rank, links)``, prepared straight from its rows."""
    plan = prepare_graph(
        graph, kwargs.pop("block_size", DEFAULT_BLOCK_SIZE), kwargs.pop("num_partitions", None)
    )
    return pagerank(graph.select("page", "rank"), None, plan=plan, **kwargs)


def step(graph: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One keep-mode round that returns the next graph ``(page, rank, links)``.

    Every vertex is kept; link targets without a row of their own get an empty link list,
    so the output is a complete input for the next round.  A single round needs no
    prepared edge table: shares are exploded from the link lists (so every link target
    appears), declared pages add a zero share, one grouped sum covers every vertex, and the
    link lists are joined back.
    """
    shares = graph.select(
        "rank", F.size("links").alias("k"), F.explode("links").alias("page")
    ).select("page", (F.col("rank") / F.col("k")).alias("share"))
    zeros = graph.select("page", F.lit(0.0).alias("share"))
    ranks = zeros.unionByName(shares).groupBy("page").agg(damped(F.sum("share"), damping).alias("rank"))
    empty = F.array().cast(graph.schema["links"].dataType)
    return ranks.join(graph.select("page", "links"), "page", "left").select(
        "page", "rank", F.coalesce(F.col("links"), empty).alias("links")
    )


def ordered_step(graph: DataFrame, damping: float = DAMPING) -> DataFrame:
    """:func:`step` with the pages in order, for graphs of one row per page that are written each round.

    Link lists are most of such a graph.  They are moved once: received ranks and link lists meet in
    the exchange that puts the pages in order, where each page's rows lie side by side.
    """
    received = graph.select("rank", F.size("links").alias("k"), F.explode("links").alias("page")).groupBy("page").agg(
        F.sum(F.col("rank") / F.col("k")).alias("inbound")
    )
    rows = graph.select("page", F.lit(None).cast("double").alias("inbound"), "links").unionByName(
        received, allowMissingColumns=True
    )
    empty = F.array().cast(graph.schema["links"].dataType)
    return rows.repartitionByRange("page").sortWithinPartitions("page").groupBy("page").agg(
        damped(F.coalesce(F.max("inbound"), F.lit(0.0)), damping).alias("rank"),
        F.coalesce(F.first("links", ignorenulls=True), empty).alias("links"),
    )


@dataclass
class PlacedPages:
    """Link lists in page order that stay where they are while only ranks move."""

    lists: DataFrame  # part, id, page, links: partition ``part`` holds one range of pages, in order (cached)
    places: DataFrame  # id, part  (hash-partitioned by id; cached)
    parts: int

    def release(self) -> None:
        self.lists.unpersist()
        self.places.unpersist()


def _page_id(page: Column) -> Column:
    return F.xxhash64(page)


def place_pages(graph: DataFrame) -> PlacedPages | None:
    """Lay out a graph that has one row for every vertex, link targets included, for :func:`placed_step`.

    Rounds tell pages apart by a 64-bit hash of their names.  None if two pages share one.
    """
    n = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = graph.select("page").repartitionByRange(n, "page").select("page", F.spark_partition_id().alias("part"))
    starts = sorted(r[0] for r in ranges.groupBy("part").agg(F.min("page")).select("min(page)").collect())
    parts = max(1, len(starts))
    later = F.array(*map(F.lit, starts[1:])).cast("array<string>")
    part = F.size(F.filter(later, lambda start: start <= F.col("page")))
    lists = graph.select(part.alias("part"), _page_id(F.col("page")).alias("id"), "page", "links")
    lists = lists.repartitionById(parts, "part").sortWithinPartitions("page").persist(StorageLevel.MEMORY_AND_DISK)
    lists.count()  # only a built cache shows the planner where its rows lie
    places = lists.select("id", "part").repartition(n, "id").persist(StorageLevel.MEMORY_AND_DISK)
    placed = PlacedPages(lists, places, parts)
    if (places.groupBy("id").count().agg(F.max("count")).first()[0] or 1) == 1:
        return placed
    placed.release()
    return None


def placed_step(graph: DataFrame, placed: PlacedPages, damping: float = DAMPING) -> DataFrame:
    """:func:`ordered_step` for a graph whose link lists are in place: only received ranks are moved."""
    # a plain explode has Spark look for empty lists first, which parses every list of a text twice
    links = graph.select("rank", F.size("links").alias("k"), F.explode_outer("links").alias("page")).where("page IS NOT NULL")
    received = links.groupBy(_page_id(F.col("page")).alias("id")).agg(F.sum(F.col("rank") / F.col("k")).alias("inbound"))
    sent = received.hint("shuffle_hash").join(placed.places, "id").repartitionById(placed.parts, "part")
    return placed.lists.join(sent.hint("shuffle_hash"), ["part", "id"], "left").sortWithinPartitions("page").select(
        "page", damped(F.coalesce(F.col("inbound"), F.lit(0.0)), damping).alias("rank"), "links"
    )
