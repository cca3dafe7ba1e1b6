"""Comparing a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("closure_records", "business_pages", "compensation_policies")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, base: str, sql: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(base, sql)
    got = spark_df.select(*cols).collect()
    got_n = normalise([tuple(r) for r in got], digits)
    exp_n = normalise(expected, digits)
    missing = exp_n - got_n
    extra = got_n - exp_n
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
