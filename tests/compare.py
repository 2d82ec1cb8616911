"""Order-insensitive comparison of a Spark result with reference SQL run in
DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from storelens.sources.schemas import EXPORTS

REL_TOL = 1e-9


def duckdb_over(export_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in EXPORTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{export_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dt.datetime):
        return ("t", v)
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, "", ""))
        elif kind == "f":
            out.append((1, kind, f"{v:.6e}"))
        else:
            out.append((1, kind, str(v)))
    return out


def _equal(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "f" or kb == "f":
        fa, fb = float(va), float(vb)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=REL_TOL, abs_tol=1e-12)
    return va == vb


def compare_rows(actual: list[tuple], expected: list[tuple]) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    problems = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != expected {len(expected)}")
    a = sorted(([_norm(v) for v in r] for r in actual), key=_sort_key)
    e = sorted(([_norm(v) for v in r] for r in expected), key=_sort_key)
    for ra, re in zip(a, e):
        if len(ra) != len(re) or not all(_equal(x, y) for x, y in zip(ra, re)):
            problems.append(f"row {[v for _, v in ra]} != expected {[v for _, v in re]}")
            if len(problems) > 5:
                break
    return problems
