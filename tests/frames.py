"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "raw_orders",
    "silver_orders",
    "dead_letter",
    "landing_objects",
    "file_events",
    "load_ledger",
    "product_costs",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(str(_norm(x)) for x in v) + "]"
    return str(v)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, root: str, sql: str, float_tol: float = 1e-6):
    """The Spark result equals the DuckDB query's rows, as multisets, columns by name; only floats may be close."""
    cols, expected = duckdb_rows(root, sql)
    actual_cols = spark_df.columns
    assert actual_cols == cols, f"columns differ: {actual_cols} vs {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} vs expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=float_tol, abs_tol=float_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
