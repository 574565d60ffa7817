"""Row normalisation and comparison between Spark results and the results of SQL statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from lendspark.sources.schemas import TABLE_NAMES


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in TABLE_NAMES:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    return con


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows(cur.fetchall())


def assert_same(spark_df, sql_cols, sql_rows, ordered: bool = False):
    assert spark_df.columns == sql_cols, (spark_df.columns, sql_cols)
    got = rows(spark_df.collect())
    if not ordered:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        got, sql_rows = sorted(got, key=key), sorted(sql_rows, key=key)
    assert len(got) == len(sql_rows), (len(got), len(sql_rows))
    diffs = [(a, b) for a, b in zip(got, sql_rows) if a != b]
    assert not diffs, diffs[:5]
