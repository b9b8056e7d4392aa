"""Connected parts of a link graph, by repeated contraction.

In each round every vertex moves onto the one that comes first, in an order drawn anew for the
round, among itself and its neighbours.  Links follow their ends; those within one vertex and
repeated ones vanish.  At least a fixed share of the vertices is expected to go in each round,
whatever the shape of the graph, so long chains need no more than a few dozen rounds and all rounds
together cost about as much as the first.  The rounds are then read backwards to find where each
vertex went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import frequent_keys, look_up
from tessera.session import stored, work_dir


def _heads(links: DataFrame, turn: int) -> DataFrame:
    """(vertex, head, n): where each vertex goes in round ``turn``, and its number of links."""
    place = lambda end: F.xxhash64(end, F.lit(turn))
    near = links.groupBy("a").agg(F.min_by("b", place("b")).alias("b"), F.min(place("b")).alias("first"), F.count(F.lit(1)).alias("n"))
    return near.select(F.col("a").alias("vertex"), F.when(place("a") < F.col("first"), F.col("a")).otherwise(F.col("b")).alias("head"), "n")


def _contracted(links: DataFrame, folder: str) -> DataFrame | None:
    """(vertex, head) for every vertex with a link: the vertex that stands for its part in the end.

    ``links`` (a, b) holds each link in both directions.
    """
    links, n = stored(links, f"{folder}/links")
    rounds: list[tuple[DataFrame, list]] = []
    while n:
        turn = len(rounds)
        heads, vertices = stored(_heads(links, turn), f"{folder}/heads-{turn}")
        frequent = frequent_keys(heads, "vertex", n)  # each vertex is as frequent at one end as at the other
        crowds = heads.groupBy("head").agg(F.count(F.lit(1)).alias("n"))
        rounds.append((heads.select("vertex", "head"), frequent_keys(crowds, "head", vertices)))
        for end in ("a", "b"):
            moved = look_up(links, heads.select(F.col("vertex").alias(end), "head"), end, frequent)
            links = moved.drop(end).withColumnRenamed("head", end)
        links, n = stored(links.where("a <> b").select("a", "b").distinct(), f"{folder}/links-{turn}")
    found = None
    for heads, frequent in reversed(rounds):
        if found is not None:
            later = found.select(F.col("vertex").alias("head"), F.col("head").alias("last"))
            heads = look_up(heads, later, "head", frequent, "left").select("vertex", F.coalesce("last", "head").alias("head"))
        found = heads
    return found


def components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The connected part of every vertex: ``(page, component, size)``.

    ``vertices`` has a column ``page``, ``edges`` the columns ``src`` and ``dst``, which count in
    either direction.  ``component`` is the smallest vertex of the part and ``size`` their number.
    An end of a link need not be among the vertices.  Repeated rows count once, nulls not at all.
    """
    folder = work_dir(vertices.sparkSession, "components")
    ends = edges.where("src is not null and dst is not null").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    apart = ends.where("a <> b")
    found = _contracted(apart.union(apart.select("b", "a")).distinct(), folder)
    pages = vertices.where("page is not null").select("page").union(ends.select("a")).union(ends.select("b")).distinct()
    if found is None:
        return pages.select("page", F.col("page").alias("component"), F.lit(1).cast("long").alias("size"))
    placed = pages.join(found, pages["page"] == found["vertex"], "left").select("page", F.coalesce("head", "page").alias("part"))
    placed, n = stored(placed, f"{folder}/placed")
    parts = placed.groupBy("part").agg(F.min("page").alias("component"), F.count(F.lit(1)).alias("n"))
    found = look_up(placed, parts, "part", frequent_keys(parts, "part", n))
    return found.select("page", "component", F.col("n").alias("size"))
