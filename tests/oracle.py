"""Run expected-result SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "nation", "region", "customer", "orders", "events", "persons", "visits", "activity",
    "typed_rows", "templates", "column_tags", "visits_later",
]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalize(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, sql: str, base_dir: str, float_tol: float | None = None) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    assert s_cols == list(d_cols), f"columns differ: {s_cols} vs {d_cols}"
    left = Counter(tuple(normalize(x) for x in r) for r in s_rows)
    right = Counter(tuple(normalize(x) for x in r) for r in d_rows)
    only_spark = left - right
    only_duck = right - left
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB; "
        f"e.g. {list(only_spark)[:2]} / {list(only_duck)[:2]}"
    )
