"""Comparing query results with DuckDB statements."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with one view per Parquet table in ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, float(f"{v:.6g}") if math.isfinite(v) else v)
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        if isinstance(v, bool):
            return (3, v)
        if isinstance(v, (int,)):
            return (1, v)
        return (4, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Multiset equality of two row lists, with a tolerance on floating-point values."""
    got = sorted((_norm(tuple(r)) for r in spark_rows), key=_sort_key)
    want = sorted((_norm(tuple(r)) for r in duck), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_), f"{g!r} != {w!r}"
