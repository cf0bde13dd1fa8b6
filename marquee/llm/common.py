"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import fresh_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This fixes its content and cuts its lineage: a lost executor costs the
    tasks it was running, never the jobs that made the table.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores put before them until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add anew."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, also those with a dot in their name."""
    return [F.col(f"`{c}`") for c in df.columns]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; NULL counts as empty.

    Text made of ASCII alone takes the fast built-in path.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def few_at_a_time(values: pa.Array, n: int = 256) -> Iterator:
    """The values of an Arrow batch as Python objects, of which few exist at once."""
    for lo in range(0, len(values), n):
        yield from values.slice(lo, n).to_pylist()
