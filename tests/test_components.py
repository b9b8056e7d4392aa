"""Connected parts against a plain union-find, on shapes that are hard for naive rounds."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tessera.operators import joins
from tessera.operators.components import components
from tessera.plans.graph import graph_components_job


def union_find(pages, edges) -> dict:
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for p in pages:
        root(p)
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    sizes = Counter(map(root, list(parent)))
    return {x: (root(x), sizes[root(x)]) for x in list(parent)}


def _chain(n: int) -> list[tuple[int, int]]:
    return [(i, i + 1) for i in range(n - 1)]


CASES = {
    "a chain in order": (list(range(700)), _chain(700)),
    "a star and a lone page": ([0, 5000], [(0, i) for i in range(1, 1500)]),
    "repeated links, self-links and a page of its own": ([1, 2, 3], [(2, 1), (1, 2), (1, 2), (3, 3)]),
    "no links": ([4, 4, 9], []),
    "random": ([], [(random.Random(i).randrange(400), random.Random(-i).randrange(400)) for i in range(1, 260)]),
}


@pytest.mark.parametrize("name", CASES)
def test_parts_equal_union_find(spark, name):
    pages, edges = CASES[name]
    got = components(
        spark.createDataFrame([(p,) for p in pages], "page long"), spark.createDataFrame(edges, "src long, dst long")
    ).collect()
    assert len(got) == len({r.page for r in got})
    assert {r.page: (r.component, r.size) for r in got} == union_find(pages, edges)


def test_nulls_and_empty_tables(spark):
    none = components(spark.createDataFrame([], "page long"), spark.createDataFrame([], "src long, dst long"))
    assert none.collect() == []
    some = components(spark.createDataFrame([(None,), (3,)], "page long"), spark.createDataFrame([(1, None), (None, 2)], "src long, dst long"))
    assert [tuple(r) for r in some.collect()] == [(3, 3, 1)]


def test_parts_of_the_link_graph(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/link_graph.parquet").to_pylist()
    want = union_find([r["page_id"] for r in rows], [(r["page_id"], x) for r in rows for x in r["links"]])
    got = graph_components_job(spark, odd_dir).collect()
    assert {r.page_id: (r.component, r.size) for r in got} == want and len(got) == len(want)


def test_frequent_keys_are_looked_up_without_a_shuffle(spark):
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(None, 0), (2, 0), (3, 0)], "k long, v long")
    table = spark.createDataFrame([(1, "a"), (2, "b")], "k long, name string")
    plain = rows.join(table, "k", "left")
    for frequent in ([], [1], [1, 3]):
        assert sorted(joins.look_up(rows, table, "k", frequent, "left").collect(), key=str) == sorted(plain.collect(), key=str)
    counts = spark.createDataFrame([(1, 30_000), (2, 9_000), (None, 50_000)], "k long, n long")
    assert joins.frequent_keys(counts, "k", 89_000) == [1] and joins.frequent_keys(counts, "k", 100) == []


def test_a_large_hub_keeps_its_part(spark):
    """Above the size from which keys are looked up apart."""
    edges = spark.range(1, 30_001).selectExpr("0 as src", "id as dst").union(spark.range(5).selectExpr("40000 + id", "40001 + id"))
    got = components(spark.createDataFrame([], "page long"), edges)
    assert sorted(map(tuple, got.groupBy("component", "size").count().collect())) == [(0, 30_001, 30_001), (40_000, 6, 6)]
