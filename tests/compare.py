"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("aqi_raw", "county_features", "aqi_csv_lines")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_rows(spark_rows: list[tuple], duck: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both hold the same rows (floats within ``rel``), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"column counts differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return f"null mismatch {x} vs {y}"
                elif not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=1e-9):
                    return f"value mismatch {x} vs {y}"
            elif u != w:
                return f"value mismatch {x} vs {y}"
    return None
