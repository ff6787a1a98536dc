"""Compare a Spark job's result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("billing_lines", "price_rules", "employees_roster", "export_payloads", "requested_codes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v != 0 else decimal.Decimal(0))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[0] in ("d", "f") and b[0] in ("d", "f"):
        if a[0] == "d" and b[0] == "d":
            return a[1] == b[1]
        if a[1] == "nan" or b[1] == "nan":
            return a[1] == b[1]
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, tuple) and len(v) == 2 and v[0] in ("d", "f"):
            return (1, f"{float(v[1]) if v[1] != 'nan' else 0:.6f}")
        return (2, repr(v))
    return tuple(k(v) for v in row)


def compare_rows(spark_rows, duck_rows, columns) -> list[str]:
    """Differences between two row multisets (empty when equal)."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} reference={len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y):
            diffs = [f"{c}: {p!r} != {q!r}" for c, p, q in zip(columns, x, y) if not _close(p, q)]
            problems.append(f"row {i}: " + "; ".join(diffs))
            if len(problems) > 8:
                break
    return problems


def check_job(spark, job, sql: str, folder: str) -> list[str]:
    df = job(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    con = duck(folder)
    res = con.sql(sql)
    cols = res.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns spark={df.columns} reference={cols}")
    problems += compare_rows(rows, res.fetchall(), df.columns)
    return problems
