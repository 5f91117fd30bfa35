"""Run a job on Spark and its SQL statement on DuckDB over the same tables; compare results."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("scan_train", "scan_test", "trip_scores", "department_codes")


def data_dir(sf: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, base: str, sql: str, tol: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    s_cols = spark_df.columns
    s_rows = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_key)
    d_cols, d_rows = duckdb_rows(base, sql)
    d_rows = sorted((_norm(tuple(r)) for r in d_rows), key=_key)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not close(a, b, tol)]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}")
    return problems
