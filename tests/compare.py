"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["search_pages", "feed_fetches", "feed_sources", "raw_events", "messages", "sentiment",
          "daily_metrics", "lexicon", "modifiers", "lang_samples"]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 9)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(ref_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} ref={len(b)}\nonly spark: {only_a}\nonly ref: {only_b}"
