"""Link-graph steps on a graph ``(page, rank, links array)`` with one row per declared page.

Pages may be strings or integers.  Links keep their listed order; repeated links and
self-links count, and a link target need not be declared (it is then a vertex with no
links).  Degree and in-degree counts are ``bigint``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def to_edges(graph: DataFrame) -> DataFrame:
    """One row per listed link: ``(src, pos, dst)`` with ``pos`` 0-based in the list."""
    return graph.select(F.col("page").alias("src"), F.posexplode("links").alias("pos", "dst")).select(
        "src", F.col("pos").cast("int").alias("pos"), "dst"
    )


def initial_ranks(graph: DataFrame) -> DataFrame:
    """Starting ranks as given by the input: ``(page, rank)`` for every declared page."""
    return graph.select("page", "rank")


def out_degree(graph: DataFrame) -> DataFrame:
    """``(page, degree)``: length of each declared page's link list, repeats included."""
    return graph.select("page", F.size("links").cast("bigint").alias("degree"))


def dangling(graph: DataFrame) -> DataFrame:
    """Declared pages without out-links, with their input rank."""
    return graph.where(F.size("links") == 0).select("page", "rank")


def vertices(graph: DataFrame) -> DataFrame:
    """Every vertex once: declared pages together with all link targets."""
    targets = graph.select(F.explode("links").alias("page"))
    return graph.select("page").unionByName(targets).distinct()


def in_degree(graph: DataFrame) -> DataFrame:
    """``(page, in_degree)`` for every vertex; 0 for a declared page nobody links to.

    Declared pages enter the count as zero rows, so one grouped sum (with map-side partial
    aggregation, which absorbs hub pages) gives all vertices.
    """
    links = graph.select(F.explode("links").alias("page"), F.lit(1).alias("one"))
    declared = graph.select("page", F.lit(0).alias("one"))
    return links.unionByName(declared).groupBy("page").agg(F.sum("one").cast("bigint").alias("in_degree"))


def degree_histogram(graph: DataFrame) -> DataFrame:
    """``(kind, degree, pages)``: vertex counts per out-degree ('out') and in-degree ('in')."""
    outs = out_degree(graph).select(F.lit("out").alias("kind"), "degree")
    ins = in_degree(graph).select(F.lit("in").alias("kind"), F.col("in_degree").alias("degree"))
    return outs.unionByName(ins).groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("pages"))


def contributions(graph: DataFrame) -> DataFrame:
    """Round-one shares ``(src, pos, dst, share)``: each page sends ``rank / degree`` per link.

    The division happens after exploding, so pages without links never divide by zero.
    """
    return graph.select(
        F.col("page").alias("src"),
        "rank",
        F.size("links").alias("k"),
        F.posexplode("links").alias("pos", "dst"),
    ).select("src", F.col("pos").cast("int").alias("pos"), "dst", (F.col("rank") / F.col("k")).alias("share"))


def sum_inbound(contribs: DataFrame) -> DataFrame:
    """``(page, inbound)``: total share arriving at each page that receives at least one."""
    return contribs.groupBy(F.col("dst").alias("page")).agg(F.sum("share").alias("inbound"))


def attach_ranks(graph: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, pos, dst, rank)``: edges with their source's rank; edges from unranked pages vanish.

    Ranks join the link lists, which are exploded afterwards, so no single edge is shuffled.
    """
    ranked = graph.select("page", "links").join(ranks.select("page", "rank"), "page")
    edges = ranked.select(F.col("page").alias("src"), "rank", F.posexplode("links").alias("pos", "dst"))
    return edges.select("src", F.col("pos").cast("int").alias("pos"), "dst", "rank")


def merge_inbound(graph: DataFrame, inbound: DataFrame) -> DataFrame:
    """Full outer join of link lists and received rank: ``(page, links, inbound)``.

    A target without a row of its own gets no links; a page that received nothing gets 0.0.
    ``inbound`` is the sum of this graph's :func:`contributions`, which has every link target.
    """
    return graph.select("page", "links").join(inbound, "page", "full").select(
        "page",
        F.coalesce(F.col("links"), F.array().cast(graph.schema["links"].dataType)).alias("links"),
        F.coalesce(F.col("inbound"), F.lit(0.0)).alias("inbound"),
    )


def teleport(damping: float = DAMPING) -> float:
    """``1 - d`` computed in decimal, so a damping of 0.85 gives exactly the double 0.15."""
    return float(Decimal(1) - Decimal(str(damping)))


def damped(inbound: F.Column, damping: float = DAMPING) -> F.Column:
    """``(1 - d) + d * inbound``, the unnormalised damped rank."""
    return F.lit(teleport(damping)) + F.lit(damping) * inbound
