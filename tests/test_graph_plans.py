"""Link-graph jobs agree with their DuckDB statements on the stored tables."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_rows
from tessera.plans import graph as P

CASES = [
    ("graph_edges", P.graph_edges, P.GRAPH_EDGES_SQL),
    ("initial_ranks", P.initial_ranks, P.INITIAL_RANKS_SQL),
    ("out_degree", P.out_degree, P.OUT_DEGREE_SQL),
    ("in_degree", P.in_degree, P.IN_DEGREE_SQL),
    ("dangling_pages", P.dangling_pages, P.DANGLING_PAGES_SQL),
    ("graph_vertices", P.graph_vertices, P.GRAPH_VERTICES_SQL),
    ("degree_histogram", P.degree_histogram, P.DEGREE_HISTOGRAM_SQL),
    ("rank_contributions", P.rank_contributions, P.RANK_CONTRIBUTIONS_SQL),
    ("inbound_rank", P.inbound_rank, P.INBOUND_RANK_SQL),
    ("links_join_ranks", P.links_join_ranks, P.LINKS_JOIN_RANKS_SQL),
    ("links_outer_inbound", P.links_outer_inbound, P.LINKS_OUTER_INBOUND_SQL),
    ("pagerank_step", P.pagerank_step, P.PAGERANK_STEP_SQL),
    ("graph_pagerank_keep", P.graph_pagerank_keep, P.GRAPH_PAGERANK_KEEP_SQL),
    ("graph_pagerank_drop", P.graph_pagerank_drop, P.GRAPH_PAGERANK_DROP_SQL),
    ("top_ranked_pages", P.top_ranked_pages, P.TOP_RANKED_PAGES_SQL),
    ("pagerank_rank_mass", P.pagerank_rank_mass, P.PAGERANK_RANK_MASS_SQL),
    ("pagerank_drop_survivors", P.pagerank_drop_survivors, P.PAGERANK_DROP_SURVIVORS_SQL),
    ("iteration_snapshots", P.iteration_snapshots, P.ITERATION_SNAPSHOTS_SQL),
    ("pagerank_resume_job", P.pagerank_resume_job, P.PAGERANK_RESUME_JOB_SQL),
    ("lineitem_pagerank_keep", P.lineitem_pagerank_keep, P.LINEITEM_PAGERANK_KEEP_SQL),
    ("lineitem_pagerank_drop", P.lineitem_pagerank_drop, P.LINEITEM_PAGERANK_DROP_SQL),
    ("adjacency_scan_tab", P.adjacency_scan_tab, P.ADJACENCY_SCAN_TAB_SQL),
    ("adjacency_scan_whitespace", P.adjacency_scan_whitespace, P.ADJACENCY_SCAN_WHITESPACE_SQL),
    ("adjacency_quarantine", P.adjacency_quarantine, P.ADJACENCY_QUARANTINE_SQL),
    ("adjacency_sink", P.adjacency_sink, P.ADJACENCY_SINK_SQL),
    ("pagerank_keep_job", P.pagerank_keep_job, P.PAGERANK_KEEP_JOB_SQL),
    ("pagerank_drop_job", P.pagerank_drop_job, P.PAGERANK_DROP_JOB_SQL),
    ("pagerank_continue_job", P.pagerank_continue_job, P.PAGERANK_CONTINUE_JOB_SQL),
    ("pagerank_top_movers", P.pagerank_top_movers, P.PAGERANK_TOP_MOVERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_graph_job_matches_sql(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql))


def test_converged_run_stops_when_ranks_settle(spark, small):
    out = P.pagerank_converged(spark, small)
    iters = {r.iteration for r in out.select("iteration").distinct().collect()}
    assert len(iters) == 1
    t = iters.pop()
    assert 2 <= t <= 100
    # The result equals a plain run of the same number of rounds.
    from tessera.operators import pagerank as PR

    plain = PR.pagerank_graph(P.link_graph(spark, small), iterations=t, mode="keep").ranks
    assert_same_rows(
        out.select("page_id", "rank").collect(),
        [tuple(r) for r in plain.collect()],
    )
