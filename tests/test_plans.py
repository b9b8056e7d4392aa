"""Physical plans have the intended shape, and results do not depend on partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import kmeans as K
from tessera.operators import pagerank as PR
from tessera.operators import text as T
from tessera.plans import cluster as C
from tessera.plans import graph as G
from tessera.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_stays_in_the_jvm_with_partial_aggregation(spark, small):
    plan = _plan(T.word_count(read_table(spark, small, "corpus_lines")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "partial_count" in plan


def test_filters_and_columns_reach_the_scan(spark, small):
    df = read_table(spark, small, "points").where(F.col("observed_at") < F.lit(C.SPLIT_TIME)).select("point_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(observed_at), LessThan(observed_at" in plan
    assert "ReadSchema: struct<point_id:bigint,observed_at:timestamp>" in plan


def test_rank_round_joins_cached_edges_in_place(spark, small):
    g = G.link_graph(spark, small)
    plan_obj = PR.prepare_graph(g)
    try:
        declared = g.select("page", "rank").join(plan_obj.senders, "page", "left").select(
            "page", "rank", F.coalesce(F.col("nsalt"), F.lit(0)).alias("nsalt")
        )
        text = _plan(PR._round(declared, plan_obj, "keep", 0.85, True, declared))
        assert "ShuffledHashJoin" in text
        lines = text.splitlines()
        scans = [i for i, line in enumerate(lines) if "InMemoryTableScan [src" in line]
        assert scans
        for i in scans:
            depth = lines[i].index("InMemoryTableScan")
            parent = next(
                line for line in reversed(lines[:i]) if len(line) - len(line.lstrip(" :+-")) < depth - 3
            )
            assert "Exchange" not in parent, parent
    finally:
        plan_obj.release()


def test_rank_results_do_not_depend_on_partitioning(spark, small):
    g = G.link_graph(spark, small)
    one = {r.page: r.rank for r in PR.pagerank_graph(g.coalesce(1), iterations=3, num_partitions=1).ranks.collect()}
    many = {r.page: r.rank for r in PR.pagerank_graph(g.repartition(5), iterations=3, num_partitions=7).ranks.collect()}
    assert one.keys() == many.keys()
    for p in one:
        assert many[p] == pytest.approx(one[p], rel=1e-12, abs=1e-12)


def test_squared_euclidean_cost_never_rises(spark, small):
    pts = C.valid_points(spark, small).select("id", "features")
    for res in K.fit(pts, [K.KMeansRun(s, c, "sqeuclidean") for s, c in C.seed_sets(spark, small).items()]):
        costs = [h.cost for h in res.history] + [res.cost]
        for before, after in zip(costs, costs[1:]):
            assert after <= before * (1 + 1e-12) + 1e-9


def test_iterative_assignment_needs_no_shuffle_of_points(spark, small):
    pts = C.valid_points(spark, small).select("features")
    seeds = C.seed_sets(spark, small)["k4"]
    schema = "run int, cluster int, n long, cost double, " + ", ".join(f"s{i} double" for i in range(8))
    df = pts.mapInArrow(K._partial_sums([(0, "sqeuclidean", *_ids(seeds))], 8, True), schema)
    plan = _plan(df.groupBy("run", "cluster").agg(F.sum("n")))
    above, below = plan.split("MapInArrow", 1)
    # Points are never hash-shuffled; the one hash exchange moves per-task partial sums.
    assert "hashpartitioning" not in below
    assert above.count("hashpartitioning(run") == 1


def _ids(centers):
    import numpy as np

    ids = np.array(sorted(centers), dtype=np.int32)
    return ids, np.array([centers[int(k)] for k in ids], dtype=float)


def test_a_written_round_moves_link_lists_once(spark, monkeypatch, tmp_path):
    graph = spark.createDataFrame([("b", 1.0, ["a", "c", "c"]), ("a", 0.5, ["b"]), ("d", 2.0, [])], "page string, rank double, links array<string>")
    plans, write = [], G.write_adjacency

    def watched(ranked, path, sort=True):
        plans.append(_plan(ranked.orderBy("page") if sort else ranked))
        write(ranked, path, sort)

    monkeypatch.setattr(G, "write_adjacency", watched)
    G._write_rounds(graph, str(tmp_path), range(1, 2))
    assert plans[0].count("Exchange") == 2  # received ranks by page, then these and the link lists in order
    lines = [r.value.split("\t") for r in spark.read.text(f"{tmp_path}/iter01").coalesce(1).collect()]
    want = {r.page: (r.rank, ",".join(r.links)) for r in PR.step(graph).collect()}
    assert {page: (float(rank), links) for page, rank, links in lines} == want
    parts = sorted(p for p in os.listdir(f"{tmp_path}/iter01") if p.startswith("part-"))
    pages = [line.split("\t")[0] for p in parts for line in open(f"{tmp_path}/iter01/{p}", encoding="utf-8")]
    assert pages == ["a", "b", "c", "d"]


@pytest.mark.parametrize("alike", [False, True])
def test_later_written_rounds_leave_link_lists_in_place(spark, monkeypatch, tmp_path, alike):
    rows = [("b", 1.0, ["a", "", "c", "c"]), ("a", 0.5, ["b", "é"]), ("d e", 2.0, []), ("Z", 0.0, ["Z", "a", "😀"]), ("\uff5e", 3.0, ["b"])]
    graph = spark.createDataFrame(rows, "page string, rank double, links array<string>")
    plans, write = [], G.write_adjacency

    def watched(ranked, path, sort=True):
        plans.append(_plan(ranked).splitlines())
        write(ranked, path, sort)

    monkeypatch.setattr(G, "write_adjacency", watched)
    if alike:  # pages that can't be told apart by their ids take the way of the first round
        monkeypatch.setattr(PR, "_page_id", lambda page: F.length(page).cast("long"))
    G._write_rounds(graph, str(tmp_path), range(1, 4))
    G._write_rounds(G.read_adjacency(spark, f"{tmp_path}/iter03", "tab").graph, str(tmp_path), range(4, 6), complete=True)

    joined = [next((i for i, line in enumerate(plan) if "InMemoryTableScan [part" in line and "links" in line), None) for plan in plans]
    assert [at is not None for at in joined] == ([False] * 5 if alike else [False, True, True, True, True])
    for plan, at in zip(plans, joined):
        if at is not None:
            assert "ShuffledHashJoin" in plan[at - 1] and not any("Exchange" in line or "Sort " in line for line in plan[:at])
    for t in range(1, 6):
        graph = PR.step(graph).localCheckpoint()
        parts = sorted(p for p in os.listdir(f"{tmp_path}/iter{t:02d}") if p.startswith("part-"))
        lines = [line.rstrip("\n").split("\t") for p in parts for line in open(f"{tmp_path}/iter{t:02d}/{p}", encoding="utf-8")]
        want = sorted((r.page, pytest.approx(r.rank, rel=1e-12), ",".join(r.links)) for r in graph.collect())
        assert [(page, float(rank), links) for page, rank, links in lines] == want
