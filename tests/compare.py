"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("car_listings", "listing_reviews", "make_dictionary", "shopper_searches", "review_votes")


def duck(source_dir: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, source_dir: str, sql: str, digits: int = 6):
    cols, expected = duck(source_dir, sql)
    got = rows_of(spark_df)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    e = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    g = Counter(tuple(_norm(v, digits) for v in r) for r in got)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    )
    return len(got)
