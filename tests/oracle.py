"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = (
    "materials", "suppliers", "supplier_quotes", "prod_orders", "order_boms",
    "line_uploads", "status_logs", "external_status", "stock_counts", "po_lines",
    "supplier_feedback", "issuance", "order_uploads", "requisitions", "purchase_decisions", "po_intake",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, str) and v.startswith("[{"):
        # Engines print the numbers of a JSON text differently.
        v = tuple(tuple(item.items()) for item in json.loads(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_equal(spark_rows, duck_rows):
    """Multiset equality of two row lists, doubles compared with a tolerance.

    Returns (ok, message).
    """
    a = sorted((_norm(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((_norm(tuple(r)) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} (spark) != {len(b)} (sql)"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y):
            return False, f"row {i}: spark {x} != sql {y}"
    return True, f"{len(a)} rows equal"


def compare(df, sql: str, base: str):
    con = duck(base)
    sql_rows = con.execute(sql).fetchall()
    return rows_equal(df.collect(), sql_rows)
