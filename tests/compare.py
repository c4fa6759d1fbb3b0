"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("title_feed", "person_feed", "credit_feed", "rating_feed", "crew_feed", "episode_feed", "akas_feed",
          "link_snapshot", "load_requests")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if os.path.isdir(path) else f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    columns = rel.columns
    rows = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    con.close()
    return columns, rows


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    return df.columns, rows


def assert_same_rows(df, tables_dir: str, sql: str, name: str = "") -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"{name}: columns differ: {s_cols} vs {d_cols}"
    only_spark = s_rows - d_rows
    only_sql = d_rows - s_rows
    assert not only_spark and not only_sql, (
        f"{name}: {sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}")
