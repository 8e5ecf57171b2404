"""Order-insensitive comparison of Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "corpus_lines", "partial_counts", "movie_lines", "ratings", "posts_raw",
    "post_messages", "sentence_classes", "lexicon",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = rows(spark_rows), rows(duck_rows)
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"


def same(df, sql: str, tables_dir: str) -> tuple[bool, str]:
    got = df.collect()
    con = duck(tables_dir)
    want = con.sql(sql).fetchall()
    ok = rows(got) == rows(want)
    return ok, "" if ok else diff(got, want)
