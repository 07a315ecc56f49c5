"""Result comparison of a Spark DataFrame with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["user_visit_action", "user_info", "product_info", "analysis_task", "ad_click_log"]


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def assert_same(df, base_dir: str, sql: str, columns=None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    if columns is not None:
        assert s_cols == columns, (s_cols, columns)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = left - right
    only_sql = right - left
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}")
    return len(s_rows)
