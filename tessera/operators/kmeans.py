"""Lloyd-style clustering with a choice of distance and stop rule, plus its single steps.

A round assigns every point to its nearest centre (ties: lowest cluster id) and moves each
centre to the element-wise mean of its points; a centre that receives no point is dropped.

* ``metric="manhattan"``, ``stop="unchanged"``: stop after the first round in which no
  centre moved, where a move is a coordinate change above ``1e-12 * max(1, |old|)``.  The
  update is still the mean, so this is not k-medians and the cost may rise between rounds.
* ``metric="sqeuclidean"``, ``stop="shift"``: stop after the first round whose total squared
  centre movement is at most ``tol``.

Every run has a round cap and reports whether its stop rule fired.

Execution: points are cached once.  Any number of runs (for example every seed set and both
metrics) advance together, so a round is one pass over the points.  Inside each task,
NumPy over Arrow batches finds every point's nearest centre for every active run and
reduces the task's rows to one partial-sum row per run and cluster; a grouped sum merges
those partials.  The centres change every round, so they travel with the task instead of
being compiled into the plan.  Only the new centres (bounded by the seed sizes) reach the
driver.  The single-step operators below (``assign``, ``distances``...) use the same
comparison, which takes centres in blocks and so works alike for any number of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vectors import check_metric, point_distance

STOPS = ("unchanged", "shift")
MOVE_TOLERANCE = 1e-12

Centers = dict[int, tuple[float, ...]]


@dataclass
class KMeansRun:
    """One clustering to run: its seeds, metric and stop rule."""

    key: object
    centers: Centers
    metric: str = "sqeuclidean"
    stop: str | None = None
    tol: float = 1e-6
    max_iter: int = 100

    def __post_init__(self) -> None:
        check_metric(self.metric)
        if self.stop is None:
            self.stop = "unchanged" if self.metric == "manhattan" else "shift"
        if self.stop not in STOPS:
            raise ValueError(f"stop must be one of {STOPS}, got {self.stop!r}")


@dataclass
class RoundRecord:
    iteration: int
    centers: Centers  # after the round
    delta: float
    moved: int
    cost: float  # distance of each point to its nearest centre at the start of the round
    sizes: dict[int, int]


@dataclass
class KMeansResult:
    key: object
    metric: str
    centers: Centers
    iterations: int
    converged: bool
    history: list[RoundRecord] = field(default_factory=list)
    n_points: dict[int, int] = field(default_factory=dict)
    cost: float = 0.0


def moved(old: Sequence[float], new: Sequence[float], tol: float = MOVE_TOLERANCE) -> bool:
    """True when some coordinate changed by more than ``tol * max(1, |old|)``."""
    return any(abs(n - o) > tol * max(1.0, abs(o)) for o, n in zip(old, new))


def _center_arrays(centers: Centers) -> tuple[np.ndarray, np.ndarray]:
    """Cluster ids in ascending order and their centres as a matrix."""
    ids = np.array(sorted(centers), dtype=np.int32)
    return ids, np.array([centers[int(k)] for k in ids], dtype=float)


def _dim(points: DataFrame, runs: Sequence[KMeansRun]) -> int:
    for r in runs:
        for c in r.centers.values():
            return len(c)
    raise ValueError("no centres given")


def _kernels(cells: int = 1 << 20):
    """Build the NumPy functions that compare rows with centres inside tasks.

    They are nested functions, so they (and every task body that closes over them) are
    shipped to the executors by value and need nothing from this package there.  Centres are
    taken in id order, in blocks of at most ``cells`` row-centre pairs, so memory does not
    grow with the number of centres.  Coordinates are summed left to right, like the SQL
    form of the distance, so distances and ties agree with it bit for bit.
    """

    def matrix(column, dim):
        return column.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(-1, dim)

    def blocks(x, centers, metric):
        step = max(1, cells // max(1, len(x)))
        for first in range(0, len(centers), step):
            part = centers[first : first + step]
            total = np.zeros((len(x), len(part)))
            for i in range(part.shape[1]):
                diff = x[:, i, None] - part[None, :, i]
                total += np.abs(diff) if metric == "manhattan" else diff * diff
            yield first, total

    def nearest(x, centers, metric):
        best, dist = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.inf)
        for first, d in blocks(x, centers, metric):
            b = d.argmin(axis=1)
            least = d[np.arange(len(x)), b]
            closer = least < dist  # a tie stays with the earlier block, so with the lower id
            best[closer], dist[closer] = first + b[closer], least[closer]
        return best, dist

    return matrix, blocks, nearest


def _partial_sums(payload, dim: int, with_means: bool):
    """``mapInArrow`` body: one row of partial sums per task, run and cluster."""
    matrix, _, nearest = _kernels()

    def run(batches):
        totals = [np.zeros((len(ids), dim + 2)) for _, _, ids, _ in payload]
        for batch in batches:
            x = matrix(batch.column("features"), dim)
            for total, (_, metric, ids, centers) in zip(totals, payload):
                best, d = nearest(x, centers, metric)
                sums = [None, d, *(x.T if with_means else ())]
                for i, weights in enumerate(sums):
                    total[:, i] += np.bincount(best, weights=weights, minlength=len(ids))
        names = ["run", "cluster", "n", "cost", *(f"s{i}" for i in range(dim))]
        for total, (idx, _, ids, _) in zip(totals, payload):
            hit = np.nonzero(total[:, 0])[0]
            first = [np.full(len(hit), idx, np.int32), ids[hit], total[hit, 0].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*first, *total[hit, 1:].T)], names)

    return run


def assignment_pass(
    points: DataFrame, runs: Sequence[tuple[int, KMeansRun, Centers]], dim: int, with_means: bool
) -> dict[int, dict[int, tuple[int, float, tuple[float, ...] | None]]]:
    """One pass over the points: per run and cluster, ``(count, summed distance, mean)``.

    ``runs`` holds ``(run index, run, centres to assign to)``.  Each task reduces its rows to
    one partial-sum row per run and cluster (NumPy over Arrow batches; the centres travel
    with the task, so nothing is recompiled between rounds), and a grouped sum merges the
    partials.  Only ``runs x k`` rows reach the driver.
    """
    payload = []
    for idx, run, centers in runs:
        ids = np.array(sorted(centers), dtype=np.int32)
        mat = np.array([centers[int(k)] for k in ids], dtype=float).reshape(len(ids), dim)
        payload.append((idx, run.metric, ids, mat))
    schema = "run int, cluster int, n long, cost double, " + ", ".join(f"s{i} double" for i in range(dim))
    partial = points.select("features").mapInArrow(_partial_sums(payload, dim, with_means), schema)
    merged = partial.groupBy("run", "cluster").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(dim)]
    )
    out: dict[int, dict[int, tuple[int, float, tuple[float, ...] | None]]] = {}
    for row in merged.collect():
        n = int(row["n"])
        mean = tuple(float(row[f"s{i}"]) / n for i in range(dim)) if with_means else None
        out.setdefault(int(row["run"]), {})[int(row["cluster"])] = (n, float(row["cost"]), mean)
    return out


def fit(
    points: DataFrame,
    runs: Sequence[KMeansRun],
    on_empty: str = "drop",
    on_round: Callable[[int, list[tuple[KMeansRun, Centers, Centers]]], None] | None = None,
    persist: bool = True,
) -> list[KMeansResult]:
    """Run every clustering in ``runs`` over ``points (id, features)`` to its stop rule.

    ``on_round(t, updates)`` is called after each round with ``(run, old_centres,
    new_centres)`` for every run that took part (e.g. to store the centres).  With ``on_empty="error"`` a centre that receives no point
    raises instead of being dropped.
    """
    if on_empty not in ("drop", "error"):
        raise ValueError("on_empty must be 'drop' or 'error'")
    dim = _dim(points, runs)
    data = points.select("features")
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    results = [KMeansResult(r.key, r.metric, dict(r.centers), 0, False) for r in runs]
    active = list(range(len(runs)))
    try:
        t = 0
        while active:
            t += 1
            batch = [(i, runs[i], results[i].centers) for i in active]
            stats = assignment_pass(data, batch, dim, with_means=True)
            still = []
            updates = []
            for i in active:
                run, res = runs[i], results[i]
                per = stats.get(i, {})
                if on_empty == "error" and len(per) < len(res.centers):
                    empty = sorted(set(res.centers) - set(per))
                    raise ValueError(f"run {run.key!r}: clusters {empty} received no point in round {t}")
                old = res.centers
                new = {k: v[2] for k, v in sorted(per.items())}
                delta = 0.0
                for k in sorted(new):
                    delta += point_distance(old[k], new[k], "sqeuclidean")
                n_moved = sum(1 for k in new if moved(old[k], new[k]))
                cost = 0.0
                for k in sorted(per):
                    cost += per[k][1]
                res.history.append(RoundRecord(t, new, delta, n_moved, cost, {k: v[0] for k, v in per.items()}))
                res.centers = new
                res.iterations = t
                updates.append((run, old, new))
                stop = (n_moved == 0) if run.stop == "unchanged" else (delta <= run.tol)
                if stop:
                    res.converged = True
                elif t < run.max_iter and new:
                    still.append(i)
            if on_round is not None:
                on_round(t, updates)
            active = still
        final = assignment_pass(data, [(i, runs[i], results[i].centers) for i in range(len(runs)) if results[i].centers], dim, with_means=False)
        for i, res in enumerate(results):
            per = final.get(i, {})
            res.n_points = {k: per.get(k, (0, 0.0, None))[0] for k in res.centers}
            total = 0.0
            for k in sorted(per):
                total += per[k][1]
            res.cost = total
    finally:
        if persist:
            data.unpersist()
    return results


def evaluate(points: DataFrame, centers: Centers, metric: str) -> tuple[dict[int, int], float]:
    """Points nearest to each centre and the total distance to the nearest centre."""
    run = KMeansRun("eval", dict(centers), metric)
    per = assignment_pass(points.select("features"), [(0, run, run.centers)], len(next(iter(centers.values()))), False).get(0, {})
    total = 0.0
    for k in sorted(per):
        total += per[k][1]
    return {k: per.get(k, (0, 0.0, None))[0] for k in centers}, total


def kmeans(
    points: DataFrame,
    seeds: Centers,
    metric: str = "sqeuclidean",
    stop: str | None = None,
    tol: float = 1e-6,
    max_iter: int = 100,
    on_empty: str = "drop",
) -> KMeansResult:
    """Cluster ``points (id, features)`` from one set of seeds."""
    return fit(points, [KMeansRun("k", dict(seeds), metric, stop, tol, max_iter)], on_empty=on_empty)[0]


# --- single steps, as DataFrame operators ---------------------------------------------


def _label(points: DataFrame, sets: dict[object, Centers], metric: str) -> DataFrame:
    """Points with ``_set``, ``cluster`` and ``distance``, once for every centre set.

    The rows of a point follow one another, so that files hold what they share nearly once.
    """
    payload = [(str(key), *_center_arrays(centers)) for key, centers in sorted(sets.items())]
    matrix, _, nearest = _kernels()

    def run(batches):
        step = max(1, 10_000 // max(1, len(payload)))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows if payload else 0, step)):
            rows, found = batch.num_rows, []
            for _, ids, centers in payload:
                best, dist = nearest(matrix(batch.column("features"), centers.shape[1]), centers, metric)
                found.append((ids[best], dist))
            clusters, dists = (np.stack(x, axis=1).ravel() for x in zip(*found))
            own = pa.DictionaryArray.from_arrays(np.tile(np.arange(len(payload)), rows), [key for key, _, _ in payload]).dictionary_decode()
            columns = batch.take(pa.array(np.repeat(np.arange(rows), len(payload)))).columns
            yield pa.RecordBatch.from_arrays([*columns, own, pa.array(clusters), pa.array(dists)], [*batch.schema.names, "_set", "cluster", "distance"])

    added = [T.StructField("_set", T.StringType()), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())]
    return points.mapInArrow(run, T.StructType([*points.schema.fields, *added]))


def assign(points: DataFrame, centers: Centers, metric: str) -> DataFrame:
    """Points with their nearest centre: adds ``cluster int`` and ``distance double``."""
    check_metric(metric)
    return _label(points, {"_": centers}, metric).drop("_set")


def assign_sets(points: DataFrame, sets: dict[object, Centers], metric: str, key: str = "centroid_set") -> DataFrame:
    """Nearest centre for every centre set at once: one output row per point and set.

    All sets are labelled in one pass over each Arrow batch.
    """
    keep = [c for c in points.columns if c != "features"]
    labelled = _label(points, sets, metric)
    return labelled.select(
        F.col("_set").alias(key), *keep, "features", "cluster", "distance"
    )


def distances(points: DataFrame, centers: Centers, metric: str) -> DataFrame:
    """``(id, cluster, distance)`` for every point and centre (the result is all pairs)."""
    check_metric(metric)
    ids, values = _center_arrays(centers)
    matrix, blocks, _ = _kernels()

    def run(batches):
        for batch in batches:
            for first, d in blocks(matrix(batch.column("features"), values.shape[1]), values, metric):
                rows, k = d.shape
                columns = [batch.column("id").take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(ids[first : first + k], rows)), pa.array(d.ravel())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    added = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.DoubleType())]
    return points.select("id", "features").mapInArrow(run, T.StructType([points.schema["id"], *added]))


def update_centroids(assigned: DataFrame, dim: int, keys: Sequence[str] = ()) -> DataFrame:
    """Element-wise mean per cluster: ``(*keys, cluster, center, n_points)``.

    Clusters without points have no row.  The means come from per-coordinate ``avg`` in one
    grouped aggregation, so the result does not depend on partitioning beyond the last bits
    of floating-point addition.
    """
    g = assigned.groupBy(*keys, "cluster").agg(
        F.count(F.lit(1)).alias("n_points"),
        *[F.avg(F.get(F.col("features"), i)).alias(f"m{i}") for i in range(dim)],
    )
    return g.select(*keys, "cluster", F.array(*[F.col(f"m{i}") for i in range(dim)]).alias("center"), "n_points")


def centroid_moves(old: DataFrame, new: DataFrame, dim: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per surviving cluster: squared old-to-new distance ``sq`` and whether it ``moved``.

    ``old`` and ``new`` are centroid tables ``(*keys, cluster, center)``; clusters missing
    from ``new`` (no points) are left out.  A move is a coordinate change above
    ``1e-12 * max(1, |old|)``.
    """
    both = new.select(*keys, "cluster", "center").join(
        old.select(*keys, "cluster", F.col("center").alias("old")), [*keys, "cluster"]
    )
    sq = None
    any_move = None
    for i in range(dim):
        o, n = F.get(F.col("old"), i), F.get(F.col("center"), i)
        term = (n - o) * (n - o)
        sq = term if sq is None else sq + term
        m = F.abs(n - o) > F.lit(MOVE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(o))
        any_move = m if any_move is None else (any_move | m)
    return both.select(*keys, "cluster", sq.alias("sq"), any_move.alias("moved"))


def centroid_shift(old: DataFrame, new: DataFrame, dim: int, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, delta, survivors)``: total squared centre movement over surviving clusters."""
    return centroid_moves(old, new, dim, keys).groupBy(*keys).agg(
        F.sum("sq").alias("delta"), F.count(F.lit(1)).alias("survivors")
    )


def count_moved(old: DataFrame, new: DataFrame, dim: int, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, moved, survivors)``: surviving clusters whose centre changed."""
    return centroid_moves(old, new, dim, keys).groupBy(*keys).agg(
        F.count_if("moved").alias("moved"), F.count(F.lit(1)).alias("survivors")
    )


def with_centroid(assigned: DataFrame, centroids: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every assigned point beside its cluster's centre from ``centroids (*keys, cluster, center)``.

    A plain join: Spark broadcasts the centroids while they are below its size threshold.
    """
    on = [*keys, "cluster"]
    return assigned.join(centroids.select(*on, "center"), on, "left").select(*assigned.columns, "center")


def members(assigned: DataFrame, cluster: int) -> DataFrame:
    """Points assigned to ``cluster``."""
    return assigned.where(F.col("cluster") == F.lit(cluster))


def outliers(assigned: DataFrame, times: float) -> DataFrame:
    """Points farther from their centre than ``times`` the mean distance in their cluster.

    ``assigned`` has the columns of :func:`assign` and is read twice, so store it before.  Adds
    ``limit``, the largest distance that is not unusual.  There is one limit per cluster, so the
    limits are sent to all tasks and the points stay where they are.
    """
    limits = assigned.groupBy("cluster").agg((F.avg("distance") * times).alias("limit"))
    return assigned.join(F.broadcast(limits), "cluster").where(F.col("distance") > F.col("limit"))


def history_rows(results: Sequence[KMeansResult]) -> list[tuple]:
    """``(key, iteration, cluster, center, delta, moved, cost)`` for every round and survivor."""
    rows = []
    for res in results:
        for rec in res.history:
            for k, c in sorted(rec.centers.items()):
                rows.append((res.key, res.metric, rec.iteration, k, list(c), rec.delta, rec.moved, rec.cost))
    return rows


def result_rows(results: Sequence[KMeansResult]) -> list[tuple]:
    """``(key, metric, cluster, center, n_points, iterations, converged)`` per surviving centre."""
    rows = []
    for res in results:
        for k, c in sorted(res.centers.items()):
            rows.append((res.key, res.metric, k, list(c), res.n_points.get(k, 0), res.iterations, res.converged))
    return rows


def results_frame(spark: SparkSession, results: Sequence[KMeansResult]) -> DataFrame:
    return spark.createDataFrame(
        result_rows(results),
        "key string, metric string, cluster int, center array<double>, n_points bigint, iterations int, converged boolean",
    )
