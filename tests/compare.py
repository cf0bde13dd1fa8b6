"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

CATALOGUE_TABLES = ("title_basics", "title_ratings", "title_principals", "name_basics", "dump_lines")


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def spark_rows(df: DataFrame, digits: int = 9) -> Counter:
    return Counter(_norm(tuple(row), digits) for row in df.collect())


def duckdb_rows(sql: str, folder: Path, digits: int = 9) -> Counter:
    con = duckdb.connect()
    for table in CATALOGUE_TABLES:
        path = folder / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(_norm(tuple(row), digits) for row in rows)


def assert_same_rows(df: DataFrame, sql: str, folder: Path, digits: int = 9) -> None:
    got, want = spark_rows(df, digits), duckdb_rows(sql, folder, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
