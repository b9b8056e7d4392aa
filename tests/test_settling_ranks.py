"""Rank rounds that go on until the ranks settle."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import settling_ranks as SR
from tessera.operators.pagerank import pagerank_graph

GRAPH = "page long, rank double, links array<long>"


def _graph(pages: int = 300) -> list[tuple]:
    draw = np.random.default_rng(5)
    # links repeat, lead to the page itself, to a hub and to pages without a row
    rows = [(p, float(draw.integers(0, 5)) / 4, [*draw.integers(-20, pages, draw.integers(0, 9)).tolist(), *[7] * (p % 3)]) for p in range(pages)]
    return [*rows, (2**63 - 1, 2.0, [-(2**63), 3, 3]), (pages, 1.0, [])]


def _same(found, want) -> None:
    assert (found.iterations, found.converged) == (want.iterations, want.converged)
    found, want = (dict(map(tuple, r.ranks.collect())) for r in (found, want))
    assert found.keys() == want.keys() and all(found[p] == pytest.approx(want[p], abs=1e-10, nan_ok=True) for p in want)


@pytest.mark.parametrize("tol, most", [(0.2, 100), (0.0, 2)])
def test_ranks_and_rounds_equal_those_of_plain_rounds(spark, tol, most):
    graph = spark.createDataFrame(_graph(), GRAPH)
    _same(SR.settled_ranks(graph, tol, most, links_per_block=200), pagerank_graph(graph, iterations=most, mode="keep", tol=tol))


def test_ranks_that_plain_rounds_hit_exactly_are_hit_exactly(spark):
    graph = spark.createDataFrame([(1, 1.0, list(range(2, 10))), (2, 1.0, [20, 21])], GRAPH)
    found, want = SR.settled_ranks(graph, 1e-6), pagerank_graph(graph, iterations=100, mode="keep", tol=1e-6)
    assert set(map(tuple, found.ranks.collect())) == set(map(tuple, want.ranks.collect()))


@pytest.mark.parametrize("odd", [(5, 1.0, [1]), (400, 1.0, [None, 1]), (400, None, [1]), (400, float("nan"), [1])])
def test_graphs_with_repeated_pages_or_odd_values_are_ranked_too(spark, odd):
    graph = spark.createDataFrame([(5, 1.0, [6, 1]), (1, 0.5, [5]), odd], GRAPH)
    _same(SR.settled_ranks(graph, 1e-6, 3), pagerank_graph(graph, iterations=3, mode="keep", tol=1e-6))


def test_a_round_moves_a_few_bytes_for_each_changed_sum():
    changes = np.array([0, -1, 100, -(2**15), 2**15 - 1], np.int64)
    assert len(SR.pack(changes)) == 2 * len(changes)
    for numbers in (changes, changes[:0], np.array([2**62, -(2**62)])):
        assert SR.unpack(SR.pack(numbers), len(numbers)).tolist() == numbers.tolist()
