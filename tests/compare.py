"""Compare a Spark result with rows from DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["hits", "hit_xml", "ip_blocks", "cities", "countries", "users", "user_updates",
          "posts", "follows", "activity_log", "access_log", "visit_hits"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)


def rows_of_sql(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=key)


def assert_same(df, con, sql, name=""):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(want)} expected\n"
                             f"unexpected: {extra}\nmissing: {missing}")
