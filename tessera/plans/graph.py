"""Link-graph jobs: graph structure reports and damped rank runs.

Functions take ``(spark, tables_dir)`` and return DataFrames.  Three graph inputs are used:

* ``link_graph``: integer page ids with link arrays (one row per declared page);
* ``adjacency_lines``: raw link-list text, parsed with a quarantine of bad lines;
* ``lineitem``: a part-to-part graph from consecutive order lines with large quantities.

The ``*_SQL`` constants give the same results in DuckDB SQL; rank runs are written there as
one materialised step per round.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators import pagerank as PR
from tessera.operators.components import components
from tessera.operators.settling_ranks import settled_ranks
from tessera.session import matching_paths, refuse_existing, work_dir
from tessera.sources.adjacency import parse_adjacency, read_adjacency, write_adjacency
from tessera.sources.snapshots import read_snapshots, write_snapshot
from tessera.sources.tables import read_table

ROUNDS = 8
DAMPING = 0.85


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer link graph as ``(page, rank, links)``."""
    return read_table(spark, tables_dir, "link_graph").select(F.col("page_id").alias("page"), "rank", "links")


def _as_page_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("page", "page_id")


# --- DuckDB statement builders --------------------------------------------------------


def _rank_sql(edges: str, pages: str, mode: str, rounds: int, damping: float = DAMPING) -> str:
    """DuckDB CTE chain for ``rounds`` rank rounds; final relation ``r{rounds}(page, rank)``.

    ``edges`` yields ``(src, dst, k)`` with ``k`` the source's out-degree, ``pages`` yields
    ``(page, rank)`` for declared pages.
    """
    base = float(Decimal(1) - Decimal(str(damping)))
    parts = [f"e AS MATERIALIZED ({edges})", f"r0 AS MATERIALIZED ({pages})"]
    if mode == "keep":
        parts.append("v AS MATERIALIZED (SELECT page FROM r0 UNION SELECT dst FROM e)")
    for t in range(1, rounds + 1):
        recv = f"SELECT e.dst AS page, sum(r.rank / e.k) AS inbound FROM e JOIN r{t-1} r ON e.src = r.page GROUP BY e.dst"
        if mode == "keep":
            body = (
                f"SELECT v.page, CAST({base!r} AS DOUBLE) + CAST({damping!r} AS DOUBLE) * coalesce(s.inbound, 0.0) AS rank "
                f"FROM v LEFT JOIN ({recv}) s ON v.page = s.page"
            )
        else:
            body = f"SELECT page, CAST({base!r} AS DOUBLE) + CAST({damping!r} AS DOUBLE) * inbound AS rank FROM ({recv})"
        parts.append(f"r{t} AS MATERIALIZED ({body})")
    return "WITH " + ",\n".join(parts) + "\n"


_LG_EDGES = "SELECT page_id AS src, unnest(links) AS dst, len(links) AS k FROM link_graph"
_LG_PAGES = "SELECT page_id AS page, rank FROM link_graph"

# --- structure of the integer link graph ----------------------------------------------


def graph_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed link: ``(src, pos, dst)``."""
    return G.to_edges(link_graph(spark, tables_dir))


GRAPH_EDGES_SQL = """
SELECT page_id AS src, CAST(unnest(range(len(links))) AS INTEGER) AS pos, unnest(links) AS dst
FROM link_graph WHERE len(links) > 0
"""


def initial_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting ranks of declared pages, as given."""
    return _as_page_id(G.initial_ranks(link_graph(spark, tables_dir)))


INITIAL_RANKS_SQL = "SELECT page_id, rank FROM link_graph"


def out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed out-links per declared page, repeats included."""
    return _as_page_id(G.out_degree(link_graph(spark, tables_dir)))


OUT_DEGREE_SQL = "SELECT page_id, CAST(len(links) AS BIGINT) AS degree FROM link_graph"


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link entries pointing at each vertex; 0 for declared pages nobody links."""
    return _as_page_id(G.in_degree(link_graph(spark, tables_dir)))


IN_DEGREE_SQL = """
WITH t AS (SELECT unnest(links) AS page_id FROM link_graph),
v AS (SELECT page_id FROM link_graph UNION SELECT page_id FROM t)
SELECT v.page_id, count(t.page_id) AS in_degree FROM v LEFT JOIN t USING (page_id) GROUP BY v.page_id
"""


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared pages without out-links, with their input rank."""
    return _as_page_id(G.dangling(link_graph(spark, tables_dir)))


DANGLING_PAGES_SQL = "SELECT page_id, rank FROM link_graph WHERE len(links) = 0"


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared page and link target once."""
    return _as_page_id(G.vertices(link_graph(spark, tables_dir)))


GRAPH_VERTICES_SQL = "SELECT page_id FROM link_graph UNION SELECT unnest(links) FROM link_graph"


def graph_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected part of every vertex, links taken in either direction: ``(page_id, component, size)``.

    Small parts are pages cut off from the rest of the crawl.
    """
    g = link_graph(spark, tables_dir)
    return _as_page_id(components(g.select("page"), G.to_edges(g)))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many vertices have each out-degree and each in-degree."""
    return G.degree_histogram(link_graph(spark, tables_dir))


DEGREE_HISTOGRAM_SQL = f"""
WITH ind AS ({IN_DEGREE_SQL})
SELECT 'out' AS kind, CAST(len(links) AS BIGINT) AS degree, count(*) AS pages FROM link_graph GROUP BY 2
UNION ALL
SELECT 'in', in_degree, count(*) FROM ind GROUP BY 2
"""


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-one share sent along each listed link: ``(src, pos, dst, share)``."""
    return G.contributions(link_graph(spark, tables_dir))


RANK_CONTRIBUTIONS_SQL = """
SELECT page_id AS src, CAST(unnest(range(len(links))) AS INTEGER) AS pos, unnest(links) AS dst,
       rank / len(links) AS share
FROM link_graph WHERE len(links) > 0
"""


def inbound_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total round-one share arriving at each page that receives one."""
    return _as_page_id(G.sum_inbound(G.contributions(link_graph(spark, tables_dir))))


INBOUND_RANK_SQL = f"SELECT dst AS page_id, sum(share) AS inbound FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY dst"


def links_join_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge with its source's drop-mode round-one rank; unranked sources' edges vanish."""
    g = link_graph(spark, tables_dir)
    ranks = G.sum_inbound(G.contributions(g)).select("page", G.damped(F.col("inbound"), DAMPING).alias("rank"))
    return G.attach_ranks(g, ranks)


LINKS_JOIN_RANKS_SQL = f"""
WITH r AS (SELECT page_id AS page, 0.15::DOUBLE + 0.85::DOUBLE * inbound AS rank FROM ({INBOUND_RANK_SQL}))
SELECT e.src, e.pos, e.dst, r.rank FROM ({GRAPH_EDGES_SQL}) e JOIN r ON e.src = r.page
"""


def links_outer_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex's link list beside the rank it received in round one (gaps: [] or 0.0)."""
    g = link_graph(spark, tables_dir)
    return _as_page_id(G.merge_inbound(g, G.sum_inbound(G.contributions(g))))


LINKS_OUTER_INBOUND_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL}), i AS ({INBOUND_RANK_SQL})
SELECT v.page_id, coalesce(g.links, []::BIGINT[]) AS links, coalesce(i.inbound, 0.0) AS inbound
FROM v LEFT JOIN link_graph g USING (page_id) LEFT JOIN i USING (page_id)
"""

# --- rank runs over the integer link graph --------------------------------------------


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keep-mode round; every vertex with its new rank and its links for the next round."""
    return _as_page_id(PR.step(link_graph(spark, tables_dir), DAMPING))


PAGERANK_STEP_SQL = (
    _rank_sql(_LG_EDGES, _LG_PAGES, "keep", 1)
    + "SELECT r1.page AS page_id, r1.rank, coalesce(g.links, []::BIGINT[]) AS links FROM r1 LEFT JOIN link_graph g ON r1.page = g.page_id"
)


def graph_pagerank_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight keep-mode rounds: every vertex's rank."""
    res = PR.pagerank_graph(link_graph(spark, tables_dir), iterations=ROUNDS, damping=DAMPING, mode="keep")
    return _as_page_id(res.ranks)


GRAPH_PAGERANK_KEEP_SQL = _rank_sql(_LG_EDGES, _LG_PAGES, "keep", ROUNDS) + f"SELECT page AS page_id, rank FROM r{ROUNDS}"


def graph_pagerank_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight drop-mode rounds: ranks of the pages still holding one."""
    res = PR.pagerank_graph(link_graph(spark, tables_dir), iterations=ROUNDS, damping=DAMPING, mode="drop")
    return _as_page_id(res.ranks)


GRAPH_PAGERANK_DROP_SQL = _rank_sql(_LG_EDGES, _LG_PAGES, "drop", ROUNDS) + f"SELECT page AS page_id, rank FROM r{ROUNDS}"


def top_ranked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred highest keep-mode ranks after eight rounds, ties by smaller page id."""
    ranks = graph_pagerank_keep(spark, tables_dir)
    top = ranks.orderBy(F.col("rank").desc(), F.col("page_id").asc()).limit(100)
    w = Window.orderBy(F.col("rank").desc(), F.col("page_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "page_id", "rank")


TOP_RANKED_PAGES_SQL = (
    _rank_sql(_LG_EDGES, _LG_PAGES, "keep", ROUNDS)
    + f"SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position, page AS page_id, rank FROM r{ROUNDS} ORDER BY rank DESC, page LIMIT 100"
)


def pagerank_rank_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked vertices and their total rank at the input and after each keep-mode round."""
    res = PR.pagerank_graph(link_graph(spark, tables_dir), iterations=ROUNDS, damping=DAMPING, mode="keep", track=True)
    return res.history_frame(spark).select("iteration", "pages", "total_rank")


PAGERANK_RANK_MASS_SQL = _rank_sql(_LG_EDGES, _LG_PAGES, "keep", ROUNDS) + "\nUNION ALL\n".join(
    f"SELECT {t} AS iteration, count(*) AS pages, sum(rank) AS total_rank FROM r{t}" for t in range(ROUNDS + 1)
)


def pagerank_drop_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages still holding a rank, and their total, after each drop-mode round."""
    res = PR.pagerank_graph(link_graph(spark, tables_dir), iterations=ROUNDS, damping=DAMPING, mode="drop", track=True)
    return (
        res.history_frame(spark)
        .where(F.col("iteration") >= 1)
        .select("iteration", "pages", F.coalesce(F.col("total_rank"), F.lit(0.0)).alias("total_rank"))
    )


PAGERANK_DROP_SURVIVORS_SQL = _rank_sql(_LG_EDGES, _LG_PAGES, "drop", ROUNDS) + "\nUNION ALL\n".join(
    f"SELECT {t} AS iteration, count(*) AS pages, coalesce(sum(rank), 0.0) AS total_rank FROM r{t}"
    for t in range(1, ROUNDS + 1)
)


def pagerank_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep-mode rounds until no rank moves by more than 1e-6 (from round 2), at most 100."""
    res = settled_ranks(link_graph(spark, tables_dir), tol=1e-6, iterations=100, damping=DAMPING)
    return _as_page_id(res.ranks).withColumn("iteration", F.lit(res.iterations).cast("int"))


def iteration_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight keep-mode rounds, each saved as a snapshot; all snapshots read back."""
    path = work_dir(spark, "rank-snapshots")

    def save(t: int, ranks: DataFrame) -> None:
        write_snapshot(ranks.select(F.col("page").alias("page_id"), "rank"), path, t)

    PR.pagerank_graph(link_graph(spark, tables_dir), iterations=ROUNDS, damping=DAMPING, mode="keep", on_round=save)
    return read_snapshots(spark, path).select("iteration", "page_id", "rank")


ITERATION_SNAPSHOTS_SQL = _rank_sql(_LG_EDGES, _LG_PAGES, "keep", ROUNDS) + "\nUNION ALL\n".join(
    f"SELECT CAST({t} AS INTEGER) AS iteration, page AS page_id, rank FROM r{t}" for t in range(1, ROUNDS + 1)
)


def save_rank_state(ranks: DataFrame, graph: DataFrame, path: str) -> None:
    """Durably store a round's full state: every vertex with its rank and links."""
    empty = F.array().cast(graph.schema["links"].dataType)
    state = ranks.join(graph.select("page", "links"), "page", "left").select(
        "page", "rank", F.coalesce(F.col("links"), empty).alias("links")
    )
    state.write.mode("errorifexists").parquet(path)


def pagerank_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four keep-mode rounds, save round 4, then resume from the saved state alone to round 8."""
    path = work_dir(spark, "rank-resume") + "/round-4"
    g = link_graph(spark, tables_dir)
    first = PR.pagerank_graph(g, iterations=4, damping=DAMPING, mode="keep")
    save_rank_state(first.ranks, g, path)
    resumed = spark.read.parquet(path)
    second = PR.pagerank_graph(resumed, iterations=ROUNDS - 4, damping=DAMPING, mode="keep")
    return _as_page_id(second.ranks)


PAGERANK_RESUME_JOB_SQL = GRAPH_PAGERANK_KEEP_SQL

# --- the part-to-part graph from order lines ------------------------------------------


def lineitem_edges(spark: SparkSession, tables_dir: str, min_quantity: float = 45.0) -> DataFrame:
    """Edges ``a.l_partkey -> b.l_partkey`` for consecutive lines of one order.

    ``b.l_linenumber = a.l_linenumber + 1`` within the same ``l_orderkey`` and
    ``a.l_quantity >= min_quantity``; repeated pairs give repeated edges and null keys give
    none.  The quantity filter is applied before the self-join and pushed to the scan.
    """
    li = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity")
    a = li.where(
        (F.col("l_quantity") >= F.lit(min_quantity))
        & F.col("l_orderkey").isNotNull()
        & F.col("l_linenumber").isNotNull()
        & F.col("l_partkey").isNotNull()
    ).select("l_orderkey", (F.col("l_linenumber") + 1).alias("next_line"), F.col("l_partkey").alias("src"))
    b = li.where(
        F.col("l_orderkey").isNotNull() & F.col("l_linenumber").isNotNull() & F.col("l_partkey").isNotNull()
    ).select("l_orderkey", F.col("l_linenumber").alias("next_line"), F.col("l_partkey").alias("dst"))
    return a.join(b, ["l_orderkey", "next_line"]).select("src", "dst")


_LI_EDGES_RAW = """
SELECT a.l_partkey AS src, b.l_partkey AS dst FROM lineitem a JOIN lineitem b
  ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
WHERE a.l_quantity >= 45 AND a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL
"""
_LI_EDGES = f"SELECT src, dst, count(*) OVER (PARTITION BY src) AS k FROM ({_LI_EDGES_RAW})"
_LI_PAGES = f"SELECT DISTINCT src AS page, 0.25::DOUBLE AS rank FROM ({_LI_EDGES_RAW})"


def _lineitem_rank(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    edges = lineitem_edges(spark, tables_dir).persist()  # start pages, degrees and links all come from it
    pages = edges.select(F.col("src").alias("page")).distinct().withColumn("rank", F.lit(0.25))
    try:
        return PR.pagerank(pages, edges, iterations=ROUNDS, damping=DAMPING, mode=mode).ranks
    finally:
        edges.unpersist()


def lineitem_pagerank_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight keep-mode rounds over the part-to-part graph, every part starting at 0.25."""
    return _lineitem_rank(spark, tables_dir, "keep")


LINEITEM_PAGERANK_KEEP_SQL = _rank_sql(_LI_EDGES, _LI_PAGES, "keep", ROUNDS) + f"SELECT page, rank FROM r{ROUNDS}"


def lineitem_pagerank_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight drop-mode rounds over the part-to-part graph."""
    return _lineitem_rank(spark, tables_dir, "drop")


LINEITEM_PAGERANK_DROP_SQL = _rank_sql(_LI_EDGES, _LI_PAGES, "drop", ROUNDS) + f"SELECT page, rank FROM r{ROUNDS}"

# --- link-list text -------------------------------------------------------------------


def _adjacency(spark: SparkSession, tables_dir: str, sep: str):
    return parse_adjacency(read_table(spark, tables_dir, "adjacency_lines"), sep)


def _scan(spark: SparkSession, tables_dir: str, sep: str, rejects: str | None) -> DataFrame:
    parsed = _adjacency(spark, tables_dir, sep)
    parsed.rejected.write.parquet(rejects or work_dir(spark, f"rejected-lines-{sep}"))
    return parsed.graph


def adjacency_scan_tab(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Good tab-separated link-list lines as ``(page, rank, links)``.

    Bad lines are written to the folder ``rejects`` with line_id and reason.
    """
    return _scan(spark, tables_dir, "tab", rejects)


def adjacency_scan_whitespace(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Good whitespace-separated link-list lines as ``(page, rank, links)``; bad ones go to ``rejects``."""
    return _scan(spark, tables_dir, "whitespace", rejects)


def adjacency_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line tab parsing rejects, with its reason."""
    return _adjacency(spark, tables_dir, "tab").rejected


def adjacency_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tab-parsed graph as link-list text and parse it back."""
    out = work_dir(spark, "adjacency-sink")
    write_adjacency(_adjacency(spark, tables_dir, "tab").graph, out)
    return read_adjacency(spark, out, "tab").graph


def _write_rounds(graph: DataFrame, folder: str, rounds: range, complete: bool = False) -> DataFrame:
    """Write keep-mode rounds of a parsed graph to ``folder/iterNN``; returns the last one as read back.

    Each round reads the text of the one before, as ``page<TAB>rank<TAB>links`` lines ordered by page,
    so every round's output is a complete input for the next.  A failing round raises and stops the job.
    Once every link target has a line of its own (``complete``: from the start), link lists no longer move.
    """
    spark, graph = graph.sparkSession, graph.persist()
    placed = PR.place_pages(graph) if complete else None
    try:
        for t in rounds:
            out = f"{folder}/iter{t:02d}"
            ranked = PR.placed_step(graph, placed, DAMPING) if placed else PR.ordered_step(graph, DAMPING)
            write_adjacency(ranked, out, sort=False)
            previous, graph = graph, read_adjacency(spark, out, "tab", unique=True).graph
            previous.unpersist()
            if not placed and t < rounds[-1]:
                graph = graph.persist()
                placed = PR.place_pages(graph) if t == rounds[0] else None
    finally:
        if placed:
            placed.release()
    return graph


def rank_pages(lines: DataFrame, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Rank the pages of tab-separated link lists; every round is written to the new folder ``folder``.

    ``lines`` has line_id, file_path and line.  Bad lines go to ``folder/rejected`` with a reason.
    Returns ``(page, rank)`` after the last round; :func:`continue_ranks` goes on from there.
    """
    refuse_existing(lines.sparkSession, folder)
    parsed = parse_adjacency(lines, "tab")
    parsed.rejected.write.parquet(f"{folder}/rejected")
    return _write_rounds(parsed.graph, folder, range(1, rounds + 1)).select("page", "rank")


def last_round(spark: SparkSession, folder: str) -> int:
    """The number of the last round that was written to its end in ``folder``."""
    done = [re.search(r"/iter(\d+)/_SUCCESS$", path) for path in matching_paths(spark, f"{folder}/iter*/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no complete round in {folder}")
    return max(int(found[1]) for found in done)


def continue_ranks(spark: SparkSession, previous: str, folder: str, rounds: int = ROUNDS) -> DataFrame:
    """Run ``rounds`` more from the last complete round in ``previous`` and write them to the new ``folder``.

    Rounds keep counting, and nothing else of the earlier run is read; a round that was cut short is
    left out.  Returns ``(page, rank)`` after the last one.
    """
    refuse_existing(spark, folder)
    t = last_round(spark, previous)
    graph = read_adjacency(spark, f"{previous}/iter{t:02d}", "tab", unique=True).graph
    return _write_rounds(graph, folder, range(t + 1, t + rounds + 1), complete=True).select("page", "rank")


def pagerank_keep_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Parse tab link lists, then eight keep-mode rounds, each written as link-list text to ``folder``."""
    return rank_pages(read_table(spark, tables_dir, "adjacency_lines"), folder or work_dir(spark, "rank-rounds"))


def pagerank_continue_job(spark: SparkSession, tables_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """Rank link lists for eight rounds in folder ``first``, then go on for eight more in ``second``.

    Returns ``(page, rank_8, rank_16)``.  Neither folder may exist.
    """
    first, second = first or work_dir(spark, "rank-rounds"), second or work_dir(spark, "rank-rounds")
    refuse_existing(spark, second)
    early = pagerank_keep_job(spark, tables_dir, first)
    late = continue_ranks(spark, first, second)
    return early.withColumnRenamed("rank", "rank_8").join(late.withColumnRenamed("rank", "rank_16"), "page")


def pagerank_drop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse whitespace link lists and run eight drop-mode rounds."""
    root = work_dir(spark, "rank-drop")
    parsed = _adjacency(spark, tables_dir, "whitespace")
    parsed.rejected.write.mode("errorifexists").parquet(f"{root}/rejected")
    res = PR.pagerank_graph(parsed.graph, iterations=ROUNDS, damping=DAMPING, mode="drop")
    return res.ranks


# --- DuckDB statements for the link-list parsers --------------------------------------


def _parsed_sql(sep: str) -> str:
    """Parsed lines ``(line_id, file_path, line, page, rank, links, reason, declared)``."""
    ws = r"[ \t\n\x0B\f\r]"
    if sep == "tab":
        fields = r"string_split(regexp_replace(line, '\t+$', ''), chr(9))"
    else:
        fields = f"regexp_split_to_array(regexp_replace(line, '{ws}+$', ''), '{ws}+')"
    return rf"""
WITH f AS (SELECT line_id, file_path, line, {fields} AS fields FROM adjacency_lines),
p AS (SELECT *, fields[1] AS page, fields[2] AS rank_text, fields[3] AS links_text,
             regexp_full_match(line, '{ws}*') AS blank FROM f),
q AS (SELECT *, CASE WHEN regexp_full_match(coalesce(rank_text, ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(rank_text AS DOUBLE) END AS rank0 FROM p),
r AS (SELECT *, CASE WHEN blank THEN 'blank' WHEN rank0 IS NULL OR isinf(rank0) OR isnan(rank0) THEN 'bad_rank' END AS reason,
             CASE WHEN links_text IS NULL OR regexp_replace(links_text, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(links_text, ',+$', ''), ',') END AS links
      FROM q)
SELECT line_id, file_path, line, page, rank0 AS rank, links, reason,
       count(*) FILTER (WHERE reason IS NULL) OVER (PARTITION BY page) AS declared
FROM r
"""


def _graph_sql(sep: str) -> str:
    return f"SELECT page, rank, links FROM ({_parsed_sql(sep)}) WHERE reason IS NULL AND declared = 1"


ADJACENCY_SCAN_TAB_SQL = _graph_sql("tab")
ADJACENCY_SCAN_WHITESPACE_SQL = _graph_sql("whitespace")
ADJACENCY_SINK_SQL = ADJACENCY_SCAN_TAB_SQL
ADJACENCY_QUARANTINE_SQL = f"""
SELECT line_id, file_path, line, coalesce(reason, 'duplicate_page') AS reason FROM ({_parsed_sql('tab')})
WHERE reason IS NOT NULL OR declared > 1
"""


def _text_rank_sql(sep: str, mode: str, rounds: int = ROUNDS) -> str:
    g = _graph_sql(sep)
    edges = f"SELECT page AS src, unnest(links) AS dst, len(links) AS k FROM ({g})"
    pages = f"SELECT page, rank FROM ({g})"
    return _rank_sql(edges, pages, mode, rounds)


PAGERANK_KEEP_JOB_SQL = _text_rank_sql("tab", "keep") + f"SELECT page, rank FROM r{ROUNDS}"
PAGERANK_DROP_JOB_SQL = _text_rank_sql("whitespace", "drop") + f"SELECT page, rank FROM r{ROUNDS}"
PAGERANK_CONTINUE_JOB_SQL = (
    _text_rank_sql("tab", "keep", 2 * ROUNDS) + "SELECT page, r8.rank AS rank_8, r16.rank AS rank_16 FROM r8 JOIN r16 USING (page)"
)


# --- where rank is still moving -------------------------------------------------------


def pagerank_top_movers(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` vertices whose keep-mode rank changes most between rounds 4 and 8.

    Both rounds come from one run: the round-4 ranks are the checkpointed state handed to
    the round callback, so nothing is recomputed.  Ordered by absolute change descending,
    ties by smaller page id.
    """
    kept: dict[int, DataFrame] = {}

    def keep_round(t: int, ranks: DataFrame) -> None:
        if t == 4:
            kept[4] = ranks

    res = PR.pagerank_graph(link_graph(spark, tables_dir), iterations=ROUNDS, damping=DAMPING, mode="keep",
                            on_round=keep_round)
    both = kept[4].select("page", F.col("rank").alias("rank_4")).join(
        res.ranks.select("page", F.col("rank").alias("rank_8")), "page"
    ).withColumn("change", F.col("rank_8") - F.col("rank_4"))
    order = [F.abs(F.col("change")).desc(), F.col("page").asc()]
    top = both.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col("page").alias("page_id"), "rank_4", "rank_8", "change",
    )


PAGERANK_TOP_MOVERS_SQL = _rank_sql(_LG_EDGES, _LG_PAGES, "keep", ROUNDS) + """
SELECT CAST(row_number() OVER (ORDER BY abs(r8.rank - r4.rank) DESC, r8.page) AS INTEGER) AS position,
       r8.page AS page_id, r4.rank AS rank_4, r8.rank AS rank_8, r8.rank - r4.rank AS change
FROM r8 JOIN r4 USING (page) ORDER BY abs(r8.rank - r4.rank) DESC, r8.page LIMIT 100
"""
