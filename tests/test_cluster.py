"""Clustering: single-round jobs against DuckDB, iterative jobs against a NumPy loop."""

from __future__ import annotations

import tempfile

import duckdb
import numpy as np
import pytest

from row_checks import assert_same_rows, duck_rows
from tessera.operators import kmeans as K
from tessera.plans import cluster as P

CASES = [
    ("points_source", P.points_source, P.POINTS_SOURCE_SQL),
    ("points_quarantine", P.points_quarantine, P.POINTS_QUARANTINE_SQL),
    ("point_count", P.point_count, P.POINT_COUNT_SQL),
    ("assign_manhattan", P.assign_manhattan, P.ASSIGN_MANHATTAN_SQL),
    ("assign_euclidean", P.assign_euclidean, P.ASSIGN_EUCLIDEAN_SQL),
    ("distances_manhattan", P.distances_manhattan, P.DISTANCES_MANHATTAN_SQL),
    ("distances_euclidean", P.distances_euclidean, P.DISTANCES_EUCLIDEAN_SQL),
    ("centroid_update", P.centroid_update, P.CENTROID_UPDATE_SQL),
    ("centroid_shift", P.centroid_shift, P.CENTROID_SHIFT_SQL),
    ("centroids_moved", P.centroids_moved, P.CENTROIDS_MOVED_SQL),
    ("points_with_centroid", P.points_with_centroid, P.POINTS_WITH_CENTROID_SQL),
    ("kmeans_metric_disagreement", P.kmeans_metric_disagreement, P.KMEANS_METRIC_DISAGREEMENT_SQL),
    ("points_store", P.points_store, P.POINTS_STORE_SQL),
    ("centroids_store", P.centroids_store, P.CENTROIDS_STORE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_cluster_job_matches_sql(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql), rel=1e-9, abs_=1e-7)


# --- a direct NumPy version of the clustering rules -----------------------------------


def brute_kmeans(x: np.ndarray, seeds: dict[int, tuple], metric: str, tol=1e-6, max_iter=100):
    centers = {k: np.array(c) for k, c in seeds.items()}
    history = []
    converged = False
    t = 0
    while True:
        t += 1
        ids = sorted(centers)
        c = np.stack([centers[k] for k in ids])
        diff = x[:, None, :] - c[None, :, :]
        d = np.abs(diff).sum(axis=2) if metric == "manhattan" else (diff * diff).sum(axis=2)
        best = d.argmin(axis=1)  # first minimum = lowest id among ties
        cost = float(d[np.arange(len(x)), best].sum())
        new = {ids[j]: x[best == j].mean(axis=0) for j in range(len(ids)) if (best == j).any()}
        delta = float(sum(((new[k] - centers[k]) ** 2).sum() for k in new))
        moved = sum(
            1 for k in new if (np.abs(new[k] - centers[k]) > 1e-12 * np.maximum(1.0, np.abs(centers[k]))).any()
        )
        history.append((t, {k: v.copy() for k, v in new.items()}, delta, moved, cost))
        centers = new
        stop = moved == 0 if metric == "manhattan" else delta <= tol
        if stop:
            converged = True
            break
        if t >= max_iter:
            break
    return centers, t, converged, history


def _valid_matrix(tables_dir: str) -> np.ndarray:
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT features FROM read_parquet('{tables_dir}/points.parquet')
        WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8
          AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x)))"""
    ).fetchall()
    return np.array([r[0] for r in rows], dtype=float)


def _seed_sets(tables_dir: str) -> dict:
    con = duckdb.connect()
    out: dict = {}
    for s, k, c in con.execute(f"SELECT centroid_set, cluster, center FROM read_parquet('{tables_dir}/start_centroids.parquet')").fetchall():
        out.setdefault(s, {})[k] = tuple(c)
    return out


@pytest.mark.parametrize("metric", ["manhattan", "sqeuclidean"])
def test_centroid_set_costs_match_brute_force(spark, odd_dir, metric):
    x = _valid_matrix(odd_dir)
    sets = _seed_sets(odd_dir)
    got = {
        r.centroid_set: r
        for r in P.kmeans_centroid_set_costs(spark, odd_dir).where(f"metric = '{metric}'").collect()
    }
    assert set(got) == set(sets)
    for name, seeds in sets.items():
        centers, t, conv, _ = brute_kmeans(x, seeds, metric)
        r = got[name]
        assert r.iterations == t and r.converged == conv and r.clusters == len(centers)
        c = np.stack([centers[k] for k in sorted(centers)])
        diff = x[:, None, :] - c[None, :, :]
        d = np.abs(diff).sum(axis=2) if metric == "manhattan" else (diff * diff).sum(axis=2)
        assert r.cost == pytest.approx(float(d.min(axis=1).sum()), rel=1e-9)


def test_named_seed_sets_lose_the_documented_clusters(spark, odd_dir):
    rows = P.kmeans_manhattan_job(spark, odd_dir).collect()
    by_set: dict = {}
    for r in rows:
        by_set.setdefault(r.centroid_set, set()).add(r.cluster)
    assert 4 not in by_set["far"]
    assert 2 not in by_set["twin"]


def test_history_matches_brute_force(spark, odd_dir):
    x = _valid_matrix(odd_dir)
    sets = _seed_sets(odd_dir)
    hist = P.kmeans_history(spark, odd_dir).collect()
    for metric in ("manhattan", "sqeuclidean"):
        for name in ("k4", "twin"):
            _, t, _, history = brute_kmeans(x, sets[name], metric)
            mine = [r for r in hist if r.metric == metric and r.centroid_set == name]
            assert max(r.iteration for r in mine) == t
            for it, centers, delta, moved, cost in history:
                rows = {r.cluster: r for r in mine if r.iteration == it}
                assert set(rows) == set(centers)
                for k, c in centers.items():
                    assert np.allclose(rows[k].center, c, rtol=1e-9, atol=1e-9)
                    assert rows[k].moved == moved
                    assert rows[k].cost == pytest.approx(cost, rel=1e-9)
                    assert rows[k].delta == pytest.approx(delta, rel=1e-6, abs=1e-9)


# --- the nine-point sample and edge cases ---------------------------------------------

NINE = [(0, [1.0, 2.0]), (1, [16.0, 3.0]), (2, [3.0, 3.0]), (3, [2.0, 2.0]), (4, [2.0, 3.0]),
        (5, [25.0, 1.0]), (6, [7.0, 6.0]), (7, [6.0, 5.0]), (8, [-1.0, -23.0])]
SEEDS = {0: (1.0, 1.0), 1: (5.0, 5.0)}


@pytest.fixture()
def nine(spark):
    return spark.createDataFrame(NINE, "id long, features array<double>")


def test_nine_points_manhattan_history(spark, nine):
    res = K.kmeans(nine, SEEDS, "manhattan")
    assert res.iterations == 3 and res.converged
    assert [h.cost for h in res.history] == pytest.approx([77, 93.666666666667, 81.4])
    assert [h.moved for h in res.history] == [2, 2, 0]
    assert res.history[0].centers[0] == pytest.approx((16 / 3, -2))
    assert res.history[0].delta == pytest.approx(49.666666666667)
    assert res.centers[0] == pytest.approx((1.4, -2.6)) and res.centers[1] == pytest.approx((13.5, 3.75))


def test_nine_points_sqeuclidean_history(spark, nine):
    res = K.kmeans(nine, SEEDS, "sqeuclidean")
    assert res.iterations == 2 and res.converged
    assert [h.cost for h in res.history] == pytest.approx([1143, 782.15])
    assert res.history[0].delta == pytest.approx(86.9325)
    assert res.n_points == {0: 5, 1: 4}


def test_round_cap_reports_not_converged(spark, nine):
    res = K.kmeans(nine, SEEDS, "manhattan", max_iter=1)
    assert res.iterations == 1 and not res.converged
    assert res.centers[0] == pytest.approx((16 / 3, -2))


def test_empty_cluster_is_dropped_or_raises(spark):
    pts = spark.createDataFrame([(0, [0.0, 0.0]), (1, [2.0, 0.0])], "id long, features array<double>")
    res = K.kmeans(pts, {0: (1.0, 1.0), 1: (100.0, 100.0)}, "sqeuclidean")
    assert res.centers == {0: (1.0, 0.0)}
    with pytest.raises(ValueError):
        K.kmeans(pts, {0: (1.0, 1.0), 1: (100.0, 100.0)}, "sqeuclidean", on_empty="error")


def test_metrics_disagree(spark):
    pts = spark.createDataFrame([(0, [0.0, 0.0])], "id long, features array<double>")
    centers = {0: (3.0, 3.0), 1: (5.0, 0.0)}
    assert K.assign(pts, centers, "manhattan").first().cluster == 1
    assert K.assign(pts, centers, "sqeuclidean").first().cluster == 0


def test_partitioning_does_not_change_the_result(spark, nine):
    one = K.kmeans(nine.coalesce(1), SEEDS, "sqeuclidean").centers
    four = K.kmeans(nine.repartition(4), SEEDS, "sqeuclidean").centers
    for k in one:
        assert one[k] == pytest.approx(four[k], abs=1e-12)


def test_bad_vectors_are_quarantined(spark):
    from tessera.sources.points import to_points

    df = spark.createDataFrame(
        [(0, None), (1, [1.0]), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, [1.0, float("inf")]), (5, [1.0, 2.0])],
        "id long, features array<double>",
    )
    ps = to_points(df, "id", "features", 2)
    assert [r.id for r in ps.points.collect()] == [5]
    assert {r.id: r.reason for r in ps.rejected.collect()} == {
        0: "null_vector", 1: "wrong_length", 2: "null_element", 3: "not_finite", 4: "not_finite"
    }


@pytest.mark.parametrize("metric", ["manhattan", "sqeuclidean"])
def test_centre_blocks_do_not_change_the_nearest_centre(metric):
    rng = np.random.default_rng(3)
    x, centers = rng.integers(0, 4, (50, 3)).astype(float), rng.integers(0, 4, (40, 3)).astype(float)  # many ties
    whole, blocks = (K._kernels(cells)[2](x, centers, metric) for cells in (1 << 20, 350))
    assert (whole[0] == blocks[0]).all() and (whole[1] == blocks[1]).all()


def test_very_many_centres_are_accepted(spark, nine):
    from tessera.sources.points import centers_frame, collect_centers

    centers = {k: (float(k), 0.0) for k in range(600_000)}
    assert collect_centers(centers_frame(spark, centers)) == centers
    got = {r.id: r.cluster for r in K.assign(nine.coalesce(1), centers, "manhattan").collect()}
    assert got == {i: max(0, int(v[0])) for i, v in NINE}


def test_each_manhattan_round_stores_points_beside_their_new_centre(spark, odd_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(P, "work_dir", lambda spark, name: f"{tmp_path}/{name}")
    P.kmeans_manhattan_job(spark, odd_dir)
    x, seeds = _valid_matrix(odd_dir), _seed_sets(odd_dir)["k4"]
    first = brute_kmeans(x, seeds, "manhattan", max_iter=1)[0]
    rows = spark.read.parquet(f"{tmp_path}/kmeans-manhattan/points/iter001").where("centroid_set = 'k4'").collect()
    assert len(rows) == len(x)
    for r in rows:
        assert np.allclose(r.center, first[r.cluster], rtol=1e-9)


def test_rows_of_a_point_follow_one_another_for_all_seed_sets(nine):
    sets = {"a": SEEDS, "b": {7: (0.0, 0.0)}}
    rows = K.assign_sets(nine.coalesce(1), sets, "manhattan").collect()
    assert [(r.id, r.centroid_set) for r in rows] == [(i, s) for i, _ in NINE for s in "ab"]
    assert [(r.id, r.cluster) for r in rows if r.centroid_set == "a"] == [(r.id, r.cluster) for r in K.assign(nine.coalesce(1), SEEDS, "manhattan").collect()]
    assert all(r.cluster == 7 and r.distance == sum(map(abs, r.features)) for r in rows if r.centroid_set == "b")
    assert K.assign_sets(nine, {}, "manhattan").collect() == []


def test_outliers_equal_a_direct_count(spark, odd_dir):
    rows = duck_rows(odd_dir, f"SELECT point_id, features FROM ({P._VALID})")
    x = np.array([r[1] for r in rows], dtype=float)
    centers = brute_kmeans(x, _seed_sets(odd_dir)["k10"], "sqeuclidean")[0]
    ids = sorted(centers)
    d = ((x[:, None, :] - np.stack([centers[k] for k in ids])[None]) ** 2).sum(axis=2)
    best, near = d.argmin(axis=1), d.min(axis=1)
    limit = np.array([9 * near[best == j].mean() if (best == j).any() else 0.0 for j in range(len(ids))])
    want = [(rows[i][0], ids[best[i]], near[i], limit[best[i]]) for i in np.flatnonzero(near > limit[best])]
    assert want
    assert_same_rows(P.cluster_outliers_job(spark, odd_dir).collect(), want, rel=1e-7)


def test_embedding_clusters_with_bad_seeds_or_none(spark):
    folder = tempfile.mkdtemp(prefix="tessera-embeddings-")
    # made up for the test
    rows = [(0, None), (1, [0.0, None]), (2, [0.0, 1.0]), (3, [8.0, 9.0]), (4, [8.0, 8.0]), (5, [0.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for name, own in (("some", table), ("none", table.limit(0))):
        own.write.parquet(f"{folder}/{name}/embeddings.parquet")
    found = {r.cluster: (r.center, r.n_points) for r in P.embeddings_kmeans(spark, f"{folder}/some").collect()}
    assert found == {2: ([0.0, 1.5], 2), 3: ([8.0, 8.5], 2)}
    assert P.embeddings_kmeans_manhattan(spark, f"{folder}/none").collect() == []
