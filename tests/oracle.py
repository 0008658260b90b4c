"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df, source_dir: str, sql: str, max_show: int = 8) -> int:
    got = normalize(tuple(r) for r in df.collect())
    want = normalize(duck(source_dir).execute(sql).fetchall())
    only_got = got - want
    only_want = want - got
    assert not only_got and not only_want, (
        f"spark-only {sum(only_got.values())}: {list(only_got.items())[:max_show]}\n"
        f"duckdb-only {sum(only_want.values())}: {list(only_want.items())[:max_show]}")
    return sum(got.values())
