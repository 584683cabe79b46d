"""Order-insensitive comparison of query results with results of SQL run in DuckDB.

Rows are normalized (timestamps to UTC, maps to sorted pairs, -0.0 to 0.0),
sorted by a coarse key and compared pairwise with a small float tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("uploads", "order_records", "csv_bodies", "log_events", "run_log", "activity_feed", "object_listing",
          "report_files", "lineitem", "orders", "part", "events", "documents")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dict):
        return tuple(sorted(((str(k), norm(x)) for k, x in v.items()), key=lambda kv: kv[0]))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.5g}")) if math.isfinite(v) else ("f", v)
    if isinstance(v, tuple):
        return ("t", tuple(coarse(x) for x in v))
    if v is None:
        return ("", "")
    return (type(v).__name__, v)


def close(a, b, tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(got: list, want: list, tol: float = 1e-6, show: int = 5) -> list[str]:
    """Differences between two row lists, as messages; empty when they match."""
    g = sorted((norm(tuple(r)) for r in got), key=lambda r: repr(coarse(r)))
    w = sorted((norm(tuple(r)) for r in want), key=lambda r: repr(coarse(r)))
    out = []
    if len(g) != len(w):
        out.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if not close(a, b, tol):
            out.append(f"got  {a!r}\nwant {b!r}")
            if len(out) >= show:
                break
    return out


def check(spark_df, con, sql: str, tol: float = 1e-6) -> list[str]:
    got = spark_df.collect()
    want = con.sql(sql).fetchall()
    return diff_rows(got, want, tol)
