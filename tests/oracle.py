"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["projects", "project_subjects", "areas", "population", "sources", "probes",
          "source_state", "web_pages", "archives", "earlier_subjects", "page_sources"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", None)
    return (type(v).__name__, v)


def _close(a, b):
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else v) for k, v in row)


def diff_rows(spark_rows, duck_rows, limit=5):
    """Return a list of mismatch descriptions (empty when the multisets agree)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: repr(_key(r)))
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x}\n   sql {y}")
            if len(problems) >= limit:
                break
    return problems


def compare(df, sql: str, folder: str):
    rows = [tuple(r) for r in df.collect()]
    con = duck(folder)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    problems = []
    if cols != df.columns:
        problems.append(f"columns {df.columns} != {cols}")
    return problems + diff_rows(rows, expected)
