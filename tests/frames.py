"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("buildings", "vendor_matches", "landlords", "deals", "applications", "claims", "colleges", "hospitals",
          "police_stations", "schools", "zip_facts", "metro_stats")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two sorted row lists (empty when equal)."""
    out = []
    if len(got) != len(want):
        out.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(same_value(x, y) for x, y in zip(g, w)):
            out.append(f"got {g}\n   want {w}")
            if len(out) >= limit:
                break
    return out
