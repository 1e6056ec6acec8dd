"""Order-insensitive comparison of Spark results with DuckDB statements
evaluated over the same raw dump tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("title_basics", "title_ratings", "name_basics", "title_crew",
              "title_principals", "title_episode", "title_akas")


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.6g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    try:
        return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same(df, source_dir: str, sql: str, columns=None):
    got = spark_rows(df.select(*columns) if columns else df)
    want = duck_rows(source_dir, sql)
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert g == w, (f"{len(got)} rows vs {len(want)} expected; "
                    f"missing {missing}; unexpected {extra}")
