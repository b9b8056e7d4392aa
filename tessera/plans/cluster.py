"""Point-clustering jobs over the ``points`` and ``start_centroids`` tables.

A valid point is a ``points`` row whose ``features`` is non-null with exactly 8 elements,
all non-null and finite; every valid row is a point (re-delivered rows included).  Seed sets
come from ``start_centroids`` (``centroid_set, cluster, center``).

The ``*_SQL`` constants state single-round results in DuckDB SQL; the iterative jobs are
checked in the tests against a direct NumPy implementation of the same rules.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kmeans as K
from tessera.session import work_dir
from tessera.sources.points import (
    centers_frame,
    collect_centers,
    load_centroids,
    read_points,
    save_centroids,
    to_points,
    write_points,
)
from tessera.sources.tables import read_table

DIM = 8
SPLIT_TIME = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


def observations(spark: SparkSession, tables_dir: str):
    """Checked points with their reporting unit and time; invalid rows set aside."""
    return to_points(read_table(spark, tables_dir, "points"), "point_id", "features", DIM, keep=["source", "observed_at"])


def valid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations(spark, tables_dir).points


def seed_sets(spark: SparkSession, tables_dir: str) -> dict[str, K.Centers]:
    """Every seed set as ``{centroid_set: {cluster: center}}`` (a fixed, small table)."""
    return collect_centers(read_table(spark, tables_dir, "start_centroids"), ["centroid_set"])


def _runs(sets: dict[str, K.Centers], metric: str, **kw) -> list[K.KMeansRun]:
    return [K.KMeansRun(name, centers, metric, **kw) for name, centers in sorted(sets.items())]


# --- DuckDB fragments -----------------------------------------------------------------

_VALID = """SELECT row_number() OVER () AS rid, point_id, features, source, observed_at FROM points
  WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8
    AND NOT list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x)))"""


def _dist_sql(f: str, c: str, metric: str) -> str:
    terms = [
        f"abs({f}[{i}] - {c}[{i}])" if metric == "manhattan" else f"({f}[{i}] - {c}[{i}]) * ({f}[{i}] - {c}[{i}])"
        for i in range(1, DIM + 1)
    ]
    return " + ".join(terms)


def _assign_sql(metric: str, where: str = "TRUE") -> str:
    """CTEs ``v`` (valid rows) and ``a`` (nearest seed per row and set)."""
    return f"""
WITH v AS ({_VALID}),
d AS (SELECT v.rid, v.point_id, v.features, v.source, s.centroid_set, s.cluster, s.center,
             {_dist_sql('v.features', 's.center', metric)} AS distance
      FROM v JOIN start_centroids s ON {where}),
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rid, centroid_set ORDER BY distance, cluster) AS rn FROM d)
      WHERE rn = 1)
"""


def _mean_sql() -> str:
    return "[" + ", ".join(f"avg(features[{i}])" for i in range(1, DIM + 1)) + "]"


# --- point sets -----------------------------------------------------------------------


def points_source(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Valid observations as points ``(id, features)``; the others go to the folder ``rejects`` with a reason."""
    checked = observations(spark, tables_dir)
    checked.rejected.write.parquet(rejects or work_dir(spark, "rejected-points"))
    return checked.points.select("id", "features")


POINTS_SOURCE_SQL = f"SELECT point_id AS id, features FROM ({_VALID})"


def points_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations that cannot be clustered, with the reason."""
    return observations(spark, tables_dir).rejected.select(F.col("id").alias("point_id"), "source", "reason")


POINTS_QUARANTINE_SQL = """
SELECT point_id, source, CASE
  WHEN features IS NULL THEN 'null_vector'
  WHEN len(features) <> 8 THEN 'wrong_length'
  WHEN list_count(features) <> 8 THEN 'null_element'
  ELSE 'not_finite' END AS reason
FROM points
WHERE features IS NULL OR len(features) <> 8 OR list_count(features) <> 8
   OR list_bool_or(list_transform(features, lambda x: isnan(x) OR isinf(x)))
"""


def point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid points and rejected rows, counted in one pass."""
    from tessera.functions.vectors import vector_problem

    raw = read_table(spark, tables_dir, "points")
    bad = vector_problem(F.col("features"), DIM).isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~bad).alias("n_valid"),
        F.count_if(bad).alias("n_invalid"),
    )


POINT_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM points) AS n_rows, (SELECT count(*) FROM ({_VALID})) AS n_valid,
       (SELECT count(*) FROM points) - (SELECT count(*) FROM ({_VALID})) AS n_invalid
"""

# --- single-round steps ---------------------------------------------------------------


def _assign_all(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    sets = seed_sets(spark, tables_dir)
    return K.assign_sets(valid_points(spark, tables_dir).select("id", "features", "source"), sets, metric)


def assign_manhattan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seed of every set under L1 distance, for every valid row."""
    return _assign_all(spark, tables_dir, "manhattan").select(
        "centroid_set", F.col("id").alias("point_id"), "cluster", "distance"
    )


ASSIGN_MANHATTAN_SQL = _assign_sql("manhattan", "TRUE") + "SELECT centroid_set, point_id, cluster, distance FROM a"


def assign_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seed of every set under squared Euclidean distance, for every valid row."""
    return _assign_all(spark, tables_dir, "sqeuclidean").select(
        "centroid_set", F.col("id").alias("point_id"), "cluster", "distance"
    )


ASSIGN_EUCLIDEAN_SQL = _assign_sql("sqeuclidean", "TRUE") + "SELECT centroid_set, point_id, cluster, distance FROM a"


def _k4_distances(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    centers = seed_sets(spark, tables_dir)["k4"]
    pts = valid_points(spark, tables_dir).select("id", "features")
    return K.distances(pts, centers, metric).select(F.col("id").alias("point_id"), "cluster", "distance")


def distances_manhattan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 distance from every valid row to every seed of set k4."""
    return _k4_distances(spark, tables_dir, "manhattan")


DISTANCES_MANHATTAN_SQL = f"""
WITH v AS ({_VALID})
SELECT v.point_id, s.cluster, {_dist_sql('v.features', 's.center', 'manhattan')} AS distance
FROM v JOIN start_centroids s ON s.centroid_set = 'k4'
"""


def distances_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared Euclidean distance from every valid row to every seed of set k4."""
    return _k4_distances(spark, tables_dir, "sqeuclidean")


DISTANCES_EUCLIDEAN_SQL = f"""
WITH v AS ({_VALID})
SELECT v.point_id, s.cluster, {_dist_sql('v.features', 's.center', 'sqeuclidean')} AS distance
FROM v JOIN start_centroids s ON s.centroid_set = 'k4'
"""


def centroid_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New centres after one squared-Euclidean round from every seed set."""
    assigned = _assign_all(spark, tables_dir, "sqeuclidean")
    return K.update_centroids(assigned, DIM, keys=["centroid_set"])


CENTROID_UPDATE_SQL = (
    _assign_sql("sqeuclidean")
    + f"SELECT centroid_set, cluster, {_mean_sql()} AS center, count(*) AS n_points FROM a GROUP BY centroid_set, cluster"
)


def _one_round(spark: SparkSession, tables_dir: str, metric: str) -> tuple[DataFrame, DataFrame]:
    """Seeds and the centres after one round from every seed set."""
    new = K.update_centroids(_assign_all(spark, tables_dir, metric), DIM, keys=["centroid_set"])
    seeds = read_table(spark, tables_dir, "start_centroids").select("centroid_set", "cluster", "center")
    return seeds, new


def centroid_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total squared centre movement of one squared-Euclidean round, per seed set."""
    seeds, new = _one_round(spark, tables_dir, "sqeuclidean")
    return K.centroid_shift(seeds, new, DIM, keys=["centroid_set"])


CENTROID_SHIFT_SQL = (
    _assign_sql("sqeuclidean")
    + f""", n AS (SELECT centroid_set, cluster, any_value(center) AS old, {_mean_sql()} AS new FROM a GROUP BY centroid_set, cluster)
SELECT centroid_set, sum({_dist_sql('new', 'old', 'sqeuclidean')}) AS delta, count(*) AS survivors FROM n GROUP BY centroid_set"""
)


def centroids_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds that move in one L1 round, and seeds with points, per seed set."""
    seeds, new = _one_round(spark, tables_dir, "manhattan")
    return K.count_moved(seeds, new, DIM, keys=["centroid_set"])


CENTROIDS_MOVED_SQL = (
    _assign_sql("manhattan")
    + f""", n AS (SELECT centroid_set, cluster, any_value(center) AS old, {_mean_sql()} AS new FROM a GROUP BY centroid_set, cluster)
SELECT centroid_set,
       count(*) FILTER (WHERE list_bool_or(list_transform(range(1, 9), lambda i: abs(new[i] - old[i]) > 1e-12 * greatest(1.0, abs(old[i]))))) AS moved,
       count(*) AS survivors
FROM n GROUP BY centroid_set"""
)


def points_with_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid row beside the new mean of its cluster after one L1 round from k10."""
    centers = seed_sets(spark, tables_dir)["k10"]
    assigned = K.assign(valid_points(spark, tables_dir).select("id", "features"), centers, "manhattan")
    new = collect_centers(K.update_centroids(assigned, DIM))
    return K.with_centroid(assigned, centers_frame(spark, new)).select(F.col("id").alias("point_id"), "features", "cluster", "center")


POINTS_WITH_CENTROID_SQL = (
    _assign_sql("manhattan", "s.centroid_set = 'k10'")
    + f""", n AS (SELECT cluster, {_mean_sql()} AS center FROM a GROUP BY cluster)
SELECT a.point_id, a.features, a.cluster, n.center FROM a JOIN n USING (cluster)"""
)


def kmeans_metric_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows whose nearest k10 seed differs between L1 and squared Euclidean distance."""
    centers = seed_sets(spark, tables_dir)["k10"]
    pts = valid_points(spark, tables_dir).select("id", "features")
    first = K.assign(pts, centers, "manhattan").select("id", "features", F.col("cluster").alias("cluster_l1"))
    both = K.assign(first, centers, "sqeuclidean").select(
        F.col("id").alias("point_id"), "cluster_l1", F.col("cluster").alias("cluster_l2")
    )
    return both.where(F.col("cluster_l1") != F.col("cluster_l2"))


KMEANS_METRIC_DISAGREEMENT_SQL = f"""
WITH l1 AS ({_assign_sql('manhattan', "s.centroid_set = 'k10'")} SELECT rid, point_id, cluster FROM a),
l2 AS ({_assign_sql('sqeuclidean', "s.centroid_set = 'k10'")} SELECT rid, cluster FROM a)
SELECT l1.point_id, l1.cluster AS cluster_l1, l2.cluster AS cluster_l2 FROM l1 JOIN l2 USING (rid)
WHERE l1.cluster <> l2.cluster
"""


def points_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points with their nearest k10 seed (squared Euclidean), stored and read back."""
    centers = seed_sets(spark, tables_dir)["k10"]
    assigned = K.assign(valid_points(spark, tables_dir).select("id", "features"), centers, "sqeuclidean")
    path = work_dir(spark, "points-store")
    write_points(assigned.select(F.col("id").alias("point_id"), "features", "cluster"), path)
    return read_points(spark, path).select("point_id", "features", "cluster")


POINTS_STORE_SQL = _assign_sql("sqeuclidean", "s.centroid_set = 'k10'") + "SELECT point_id, features, cluster FROM a"


def centroids_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store set k4, replace it with set k10 at the same place, and load what is stored."""
    seeds = read_table(spark, tables_dir, "start_centroids")
    path = work_dir(spark, "centroids-store")
    save_centroids(seeds.where(F.col("centroid_set") == "k4").select("cluster", "center"), path)
    save_centroids(seeds.where(F.col("centroid_set") == "k10").select("cluster", "center"), path)
    return load_centroids(spark, path).select("cluster", "center")


CENTROIDS_STORE_SQL = "SELECT cluster, center FROM start_centroids WHERE centroid_set = 'k10'"

# --- iterative clustering -------------------------------------------------------------


def _fit_sets(spark: SparkSession, tables_dir: str, metric: str, names=None, **kw) -> list[K.KMeansResult]:
    sets = seed_sets(spark, tables_dir)
    if names is not None:
        sets = {n: sets[n] for n in names}
    return K.fit(valid_points(spark, tables_dir).select("id", "features"), _runs(sets, metric, **kw))


def _results(spark: SparkSession, results: list[K.KMeansResult]) -> DataFrame:
    return K.results_frame(spark, results)


def kmeans_euclidean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-Euclidean clustering from every seed set until the centre shift is <= 1e-6.

    Invalid rows are written to a quarantine folder and the members of every final cluster
    (each set's points with their final cluster) to a members folder.
    """
    root = work_dir(spark, "kmeans-euclidean")
    obs = observations(spark, tables_dir)
    obs.rejected.write.mode("errorifexists").parquet(f"{root}/quarantine")
    pts = obs.points.select("id", "features")
    results = K.fit(pts, _runs(seed_sets(spark, tables_dir), "sqeuclidean"))
    finals = {r.key: r.centers for r in results}
    K.assign_sets(pts, finals, "sqeuclidean").write.mode("errorifexists").partitionBy("centroid_set").parquet(
        f"{root}/members"
    )
    return _results(spark, results).select(
        F.col("key").alias("centroid_set"), "cluster", "center", "n_points", "iterations", "converged"
    )


def kmeans_manhattan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 assignment with mean updates from every seed set until no centre moves.

    Invalid rows go to a quarantine folder.  The seeds are stored first, the stored centres
    are replaced after every round, and every round's points are written with their
    cluster's new centre.
    """
    root = work_dir(spark, "kmeans-manhattan")
    obs = observations(spark, tables_dir)
    obs.rejected.write.mode("errorifexists").parquet(f"{root}/quarantine")
    pts = obs.points.select("id", "features").persist()
    sets = seed_sets(spark, tables_dir)

    def store(centers: dict[str, K.Centers], path: str) -> None:
        rows = [(s, k, list(c)) for s, cs in sorted(centers.items()) for k, c in sorted(cs.items())]
        spark.createDataFrame(rows, "centroid_set string, cluster int, center array<double>").write.mode(
            "overwrite"
        ).parquet(path)

    current = {s: dict(c) for s, c in sets.items()}
    store(current, f"{root}/centroids")

    def after_round(t: int, updates) -> None:
        for run, _old, new in updates:
            current[run.key] = new
        store(current, f"{root}/centroids")
        labelled = K.assign_sets(pts, {run.key: old for run, old, new in updates if new}, "manhattan")
        K.with_centroid(labelled, load_centroids(spark, f"{root}/centroids"), ["centroid_set"]).write.mode(
            "errorifexists"
        ).option("compression", "zstd").parquet(f"{root}/points/iter{t:03d}")

    try:
        results = K.fit(pts, _runs(sets, "manhattan"), on_round=after_round)
    finally:
        pts.unpersist()
    return _results(spark, results).select(
        F.col("key").alias("centroid_set"), "cluster", "center", "n_points", "iterations", "converged"
    )


def kmeans_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-round centres, movement and cost of both clustering variants for every seed set."""
    sets = seed_sets(spark, tables_dir)
    runs = [K.KMeansRun(("manhattan", s), c, "manhattan") for s, c in sorted(sets.items())]
    runs += [K.KMeansRun(("sqeuclidean", s), c, "sqeuclidean") for s, c in sorted(sets.items())]
    results = K.fit(valid_points(spark, tables_dir).select("id", "features"), runs)
    rows = [
        (key[0], key[1], it, k, center, delta, moved, cost)
        for key, _metric, it, k, center, delta, moved, cost in K.history_rows(results)
    ]
    return spark.createDataFrame(
        rows,
        "metric string, centroid_set string, iteration int, cluster int, center array<double>, "
        "delta double, moved bigint, cost double",
    )


def kmeans_centroid_set_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cost, surviving clusters and rounds of both variants for every seed set."""
    sets = seed_sets(spark, tables_dir)
    runs = [K.KMeansRun((m, s), c, m) for m in ("manhattan", "sqeuclidean") for s, c in sorted(sets.items())]
    results = K.fit(valid_points(spark, tables_dir).select("id", "features"), runs)
    rows = [(r.key[0], r.key[1], len(r.centers), r.iterations, r.converged, r.cost) for r in results]
    return spark.createDataFrame(
        rows, "metric string, centroid_set string, clusters int, iterations int, converged boolean, cost double"
    )


def _final_assignment(spark: SparkSession, tables_dir: str, set_name: str, metric: str) -> DataFrame:
    res = _fit_sets(spark, tables_dir, metric, names=[set_name])[0]
    return K.assign(valid_points(spark, tables_dir).select("id", "features", "source"), res.centers, metric)


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows nearest to final cluster 0 of squared-Euclidean clustering from k4."""
    assigned = _final_assignment(spark, tables_dir, "k4", "sqeuclidean")
    return K.members(assigned, 0).select(F.col("id").alias("point_id"), "features")


def cluster_source_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per final squared-Euclidean cluster (from k10) and reporting unit."""
    assigned = _final_assignment(spark, tables_dir, "k10", "sqeuclidean")
    return assigned.groupBy("cluster", "source").agg(F.count(F.lit(1)).alias("n"))


def cluster_outliers_job(spark: SparkSession, tables_dir: str, times: float = 9.0) -> DataFrame:
    """Observations unusually far from the centre of their final squared-Euclidean cluster from k10.

    Unusual is a squared distance above ``times`` the cluster's mean.  Returns a row per such
    observation, repeated ones repeated: ``(point_id, cluster, distance, limit)``.
    """
    path = work_dir(spark, "labelled-points")
    assigned = _final_assignment(spark, tables_dir, "k10", "sqeuclidean")
    assigned.select(F.col("id").alias("point_id"), "cluster", "distance").write.parquet(path)
    return K.outliers(spark.read.parquet(path), times).select("point_id", "cluster", "distance", "limit")


def kmeans_score_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on observations before the split time from k10, store the centres, label the rest."""
    pts = valid_points(spark, tables_dir)
    train = pts.where(F.col("observed_at") < F.lit(SPLIT_TIME)).select("id", "features")
    later = pts.where(F.col("observed_at") >= F.lit(SPLIT_TIME)).select("id", "features")
    res = K.fit(train, _runs({"k10": seed_sets(spark, tables_dir)["k10"]}, "sqeuclidean"))[0]
    path = work_dir(spark, "fitted-centroids")
    save_centroids(centers_frame(spark, res.centers), path)
    fitted = collect_centers(load_centroids(spark, path))
    return K.assign(later, fitted, "sqeuclidean").select(F.col("id").alias("point_id"), "cluster", "distance")


def kmeans_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two L1 rounds from k10, store centres and round count, then resume to the end."""
    pts = valid_points(spark, tables_dir).select("id", "features")
    seeds = seed_sets(spark, tables_dir)["k10"]
    root = work_dir(spark, "kmeans-resume")
    first = K.fit(pts, [K.KMeansRun("k10", seeds, "manhattan", max_iter=2)])[0]
    save_centroids(centers_frame(spark, first.centers), f"{root}/centroids")
    spark.createDataFrame([(first.iterations, first.converged)], "iterations int, converged boolean").write.parquet(
        f"{root}/progress"
    )
    progress = spark.read.parquet(f"{root}/progress").first()
    done, finished = int(progress["iterations"]), bool(progress["converged"])
    stored = collect_centers(load_centroids(spark, f"{root}/centroids"))
    if finished:
        n_points, cost = K.evaluate(pts, stored, "manhattan")
        final = K.KMeansResult("k10", "manhattan", stored, done, True, [], n_points, cost)
    else:
        final = K.fit(pts, [K.KMeansRun("k10", stored, "manhattan", max_iter=100 - done)])[0]
        final.iterations += done
    return _results(spark, [final]).select("cluster", "center", "n_points", "iterations", "converged")


def kmeans_random_init(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 7) -> DataFrame:
    """Squared-Euclidean clustering from ``k`` valid points drawn at random as seeds.

    The draw keeps the ``k`` rows with the smallest seeded random key: a per-task top-k and
    one small merge, with no full sort.
    """
    pts = valid_points(spark, tables_dir).select("id", "features")
    drawn = pts.withColumn("_r", F.rand(seed)).orderBy("_r").limit(k).collect()
    seeds = {i: tuple(float(v) for v in row["features"]) for i, row in enumerate(drawn)}
    res = K.fit(pts, [K.KMeansRun("random", seeds, "sqeuclidean")])[0]
    return _results(spark, [res]).select("cluster", "center", "n_points", "iterations", "converged")


# --- the shared embedding vectors -----------------------------------------------------


def _embeddings(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    """Seed vectors that are null or not finite are left out; without any there are no clusters."""
    raw = read_table(spark, tables_dir, "embeddings")
    first = raw.where(F.col("vec_id").isin(0, 1, 2, 3)).select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    seeds = {int(r["vec_id"]): tuple(r["v"]) for r in first.collect() if r["v"] and all(x is not None and math.isfinite(x) for x in r["v"])}
    if not seeds:
        return _results(spark, []).select("cluster", "center", "n_points", "iterations")
    dim = len(next(iter(seeds.values())))
    seeds = {k: v for k, v in seeds.items() if len(v) == dim}
    pts = to_points(raw, "vec_id", "embedding", dim).points
    res = K.fit(pts, [K.KMeansRun("embeddings", seeds, metric)])[0]
    return _results(spark, [res]).select("cluster", "center", "n_points", "iterations")


def embeddings_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared-Euclidean clustering of the embedding vectors, seeded with ids 0 to 3."""
    return _embeddings(spark, tables_dir, "sqeuclidean")


def embeddings_kmeans_manhattan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L1 clustering with mean updates of the embedding vectors, seeded with ids 0 to 3."""
    return _embeddings(spark, tables_dir, "manhattan")


STREAMING_POINT_ASSIGNMENT_SQL = _assign_sql("sqeuclidean", "s.centroid_set = 'k10'") + "SELECT point_id, cluster FROM a"
STREAMING_CLUSTER_COUNTS_SQL = (
    _assign_sql("sqeuclidean", "s.centroid_set = 'k10'") + "SELECT cluster, count(*) AS n FROM a GROUP BY cluster"
)
