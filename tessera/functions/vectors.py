"""Vector checks and distances for clustering.

Metrics: ``"manhattan"`` is the sum of absolute differences; ``"sqeuclidean"`` the sum of
squared differences, without a square root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("manhattan", "sqeuclidean")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_problem(features: Column | str, dim: int) -> Column:
    """Why a vector cannot be clustered, or null when it can.

    ``'null_vector'``, ``'wrong_length'`` (not exactly ``dim`` elements), ``'null_element'``
    or ``'not_finite'`` (NaN or an infinity), checked in that order.
    """
    f = _col(features)
    inf = F.lit(float("inf"))
    return (
        F.when(f.isNull(), F.lit("null_vector"))
        .when(F.size(f) != F.lit(dim), F.lit("wrong_length"))
        .when(F.exists(f, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(f, lambda x: F.isnan(x) | (F.abs(x) == inf)), F.lit("not_finite"))
    )


def check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")


def point_distance(a: Sequence[float], b: Sequence[float], metric: str) -> float:
    """The same metric on the driver, for the handful of centre-to-centre comparisons."""
    check_metric(metric)
    total = 0.0
    for x, y in zip(a, b):
        total += abs(x - y) if metric == "manhattan" else (x - y) * (x - y)
    return total
