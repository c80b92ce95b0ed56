"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["trip_records", "taxi_zones", "landing_trips", "landing_trips_legacy", "landing_listing"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (3, f)
    if isinstance(v, dt.datetime):
        return (4, v.isoformat(sep=" "))
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    """Return a list of differences (empty when the results agree)."""
    cols, drows = duckdb_rows(tables_dir, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    problems = []
    if list(spark_df.columns) != list(cols):
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    a = [tuple(_norm(v) for v in r) for r in srows]
    b = [tuple(_norm(v) for v in r) for r in drows]
    if not ordered:
        a.sort()
        b.sort()
    bad = 0
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            if bad < 5:
                problems.append(f"row differs: spark {ra} vs sql {rb}")
            bad += 1
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
