"""Rank rounds on small hand-made graphs with values worked out by hand."""

from __future__ import annotations

import pytest

from tessera.operators import graph as G
from tessera.operators import pagerank as PR
from tessera.sources.adjacency import parse_adjacency

GRAPH_SCHEMA = "page string, rank double, links array<string>"


def _ranks(result):
    return {r.page: r.rank for r in result.ranks.collect()}


@pytest.fixture()
def four_pages(spark):
    rows = [("A", 0.25, ["B", "C", "D"]), ("B", 0.25, ["A", "D"]), ("C", 0.25, ["A"]), ("D", 0.25, ["B", "C"])]
    return spark.createDataFrame(rows, GRAPH_SCHEMA)


@pytest.mark.parametrize("mode", ["keep", "drop"])
@pytest.mark.parametrize(
    "rounds,a,others",
    [(1, 0.46875, 0.327083333333), (2, 0.56703125, 0.421822916667), (8, 1.025703735587, 0.718941563099)],
)
def test_four_page_sample(spark, four_pages, mode, rounds, a, others):
    got = _ranks(PR.pagerank_graph(four_pages, iterations=rounds, mode=mode))
    assert got["A"] == pytest.approx(a, abs=1e-9)
    for p in "BCD":
        assert got[p] == pytest.approx(others, abs=1e-9)


@pytest.fixture()
def separating(spark):
    # S has no in-links, A repeats a link, B links itself, X is only a target, Z is isolated.
    rows = [("S", 1.0, ["A"]), ("A", 1.0, ["B", "B", "X"]), ("B", 1.0, ["A", "B"]), ("Z", 1.0, [])]
    return spark.createDataFrame(rows, GRAPH_SCHEMA)


@pytest.mark.parametrize(
    "mode,rounds,expected",
    [
        ("keep", 1, {"A": 1.425, "B": 1.141666666667, "X": 0.433333333333, "S": 0.15, "Z": 0.15}),
        ("keep", 2, {"A": 0.762708333333, "B": 1.442708333333, "X": 0.55375, "S": 0.15, "Z": 0.15}),
        ("keep", 8, {"A": 0.709270857620, "B": 0.991949214792, "X": 0.355089178586, "S": 0.15, "Z": 0.15}),
        ("drop", 1, {"A": 1.425, "B": 1.141666666667, "X": 0.433333333333}),
        ("drop", 2, {"A": 0.635208333333, "B": 1.442708333333, "X": 0.55375}),
        ("drop", 8, {"A": 0.509640035861, "B": 0.810541927839, "X": 0.300450945989}),
    ],
)
def test_modes_differ_on_unreached_pages(spark, separating, mode, rounds, expected):
    got = _ranks(PR.pagerank_graph(separating, iterations=rounds, mode=mode))
    assert set(got) == set(expected)
    for p, v in expected.items():
        assert got[p] == pytest.approx(v, abs=1e-9)


def test_drop_mode_cascade_empties_a_chain(spark):
    g = spark.createDataFrame([("A", 1.0, ["B"]), ("B", 1.0, ["C"])], GRAPH_SCHEMA)
    res = PR.pagerank_graph(g, iterations=4, mode="drop", track=True)
    assert [h.pages for h in res.history] == [2, 2, 1, 0, 0]
    assert res.ranks.count() == 0


def test_salted_blocks_give_the_same_ranks(spark, separating):
    plain = _ranks(PR.pagerank_graph(separating, iterations=5, mode="keep"))
    salted = _ranks(PR.pagerank_graph(separating, iterations=5, mode="keep", block_size=1))
    assert plain.keys() == salted.keys()
    for p in plain:
        assert salted[p] == pytest.approx(plain[p], abs=1e-12)


def test_keep_mode_total_follows_the_damping_rule(spark, four_pages):
    # With no dangling pages, S' = 0.15 N + 0.85 S.
    res = PR.pagerank_graph(four_pages, iterations=4, mode="keep", track=True)
    totals = [h.total_rank for h in res.history]
    for before, after in zip(totals, totals[1:]):
        assert after == pytest.approx(0.15 * 4 + 0.85 * before, abs=1e-12)


def test_four_rounds_twice_equal_eight(spark, four_pages):
    half = PR.step(PR.step(PR.step(PR.step(four_pages))))
    resumed = _ranks(PR.pagerank_graph(half, iterations=4))
    straight = _ranks(PR.pagerank_graph(four_pages, iterations=8))
    for p in straight:
        assert resumed[p] == pytest.approx(straight[p], abs=1e-12)


def test_structure_steps(spark, separating):
    assert {(r.page, r.in_degree) for r in G.in_degree(separating).collect()} == {
        ("S", 0), ("A", 2), ("B", 3), ("X", 1), ("Z", 0)
    }
    assert {r.page for r in G.dangling(separating).collect()} == {"Z"}
    assert {r.page for r in G.vertices(separating).collect()} == {"S", "A", "B", "X", "Z"}


def _lines(spark, lines):
    rows = [(i, "f", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_path string, line string")


def test_tab_parser_edge_cases(spark):
    lines = ["Z\t0.15", "Y\t0.15\t", "A\t1\tB,C,", "Q\t1\tB,,C", "P 1 B", "My page\t1\tB", "", "   ",
             "N\tn/a\tB", "D\t1\tB", "D\t2\tC", "E\t1e999\tB"]
    parsed = parse_adjacency(_lines(spark, lines), "tab")
    graph = {r.page: (r.rank, list(r.links)) for r in parsed.graph.collect()}
    assert graph == {
        "Z": (0.15, []), "Y": (0.15, []), "A": (1.0, ["B", "C"]), "Q": (1.0, ["B", "", "C"]),
        "My page": (1.0, ["B"]),
    }
    reasons = {r.line: r.reason for r in parsed.rejected.collect()}
    assert reasons == {
        "P 1 B": "bad_rank", "": "blank", "   ": "blank", "N\tn/a\tB": "bad_rank",
        "D\t1\tB": "duplicate_page", "D\t2\tC": "duplicate_page", "E\t1e999\tB": "bad_rank",
    }


def test_whitespace_parser_edge_cases(spark):
    lines = ["A 1 B", "My page\t1\tB", "Z\t0.15\t", "C\t1\tB,C,"]
    parsed = parse_adjacency(_lines(spark, lines), "whitespace")
    graph = {r.page: (r.rank, list(r.links)) for r in parsed.graph.collect()}
    assert graph == {"A": (1.0, ["B"]), "Z": (0.15, []), "C": (1.0, ["B", "C"])}
    assert {r.line: r.reason for r in parsed.rejected.collect()} == {"My page\t1\tB": "bad_rank"}
