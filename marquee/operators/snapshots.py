"""What a new delivery would change in a loaded catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.relational import union_all
from marquee.schemas import SCHEMAS

LOADED, DELIVERED = 1, 2


def table_changes(loaded: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """(id, change) for every ``key`` whose set of rows differs between two tables.

    ``change`` is ``added``, ``removed`` or ``changed``.  Rows are equal if all their
    columns are, NULL included; repeated rows count once and rows without a key not
    at all.  Rows travel as digests of their content, whatever their width.
    """
    # NULL fields and items are written out, so they differ from missing ones.
    digest = F.md5(F.to_json(F.struct(*[F.col(c) for c in loaded.columns]), {"ignoreNullFields": "false"}))

    def rows(table: DataFrame, side: int) -> DataFrame:
        return table.where(F.col(key).isNotNull()).select(
            F.col(key).alias("id"), digest.alias("row"), F.lit(side).alias("side"))

    both = rows(loaded, LOADED).union(rows(delivered, DELIVERED))
    sides = both.groupBy("id", "row").agg(F.bit_or("side").alias("sides"))
    ids = sides.groupBy("id").agg(
        F.bit_or("sides").alias("seen"), F.min("sides").alias("least"))
    change = F.when(F.col("seen") == DELIVERED, "added").when(F.col("seen") == LOADED, "removed")
    return ids.where(F.col("least") != LOADED | DELIVERED).select(
        "id", change.otherwise("changed").alias("change"))


def snapshot_changes(loaded: dict[str, DataFrame], delivered: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, change) over all tables of a catalogue, by their first columns."""
    return union_all(
        table_changes(loaded[name], delivered[name], schema.fieldNames()[0])
        .select(F.lit(name).alias("table_name"), "id", "change")
        for name, schema in SCHEMAS.items() if name in loaded
    )
