"""Compare a Spark result with a DuckDB statement as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("status_rows", "created_rows", "day_overrides", "status_classes", "issue_index", "search_pages")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same(df, con, sql: str) -> tuple[bool, list, list]:
    got = rows(df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert cols == df.columns, (cols, df.columns)
    want = rows(res.fetchall())
    return got == want, got, want
