"""Comparing a Spark result with an SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from campaignlake.sources import SOURCE_TABLES

REL_TOL = 1e-9
ABS_TOL = 1e-6


def data_dir(sf: str) -> str:
    """Folder of one scale factor under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per source table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x) if not isinstance(x, float) else f"{x:.4f}") for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    """Multiset equality with float tolerance; returns (ok, first difference)."""
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: _key([_norm(x) for x in r]))
    right = sorted((tuple(r) for r in duck_rows), key=lambda r: _key([_norm(x) for x in r]))
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"spark {a}\nduckdb {b}\ncolumns {columns}"
    return True, ""


def compare(df, sql: str, con) -> tuple[bool, str]:
    """Compare a Spark DataFrame with ``sql`` evaluated by ``con``."""
    rel = con.sql(sql)
    duck_cols = rel.columns
    if list(duck_cols) != list(df.columns):
        return False, f"columns differ: spark {df.columns} duckdb {duck_cols}"
    return rows_match([tuple(r) for r in df.collect()], rel.fetchall(), df.columns)
