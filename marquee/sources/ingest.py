"""The load job: raw dump folders to typed columnar tables.

Each dump folder is registered as a view over its files, parsed with its
declared schema, written as a Parquet table that replaces any earlier
content, then checked: column types, row count and a ten-row preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.quality import curated_row_counts
from marquee.sources.dumps import DUMP_TABLES, read_dump_table
from marquee.sources.tables import convert_to_parquet, register_external, show_tables


def load_dump_folders(
    spark: SparkSession,
    dump_root: str,
    warehouse: str,
    glob: str | None = None,
    spread: int | None = None,
    show: bool = True,
) -> DataFrame:
    """Load ``<dump_root>/<folder>`` for the four dump folders into ``warehouse``.

    ``glob`` restricts the files read (``*.gz`` for compressed deliveries).
    ``spread`` repartitions rows over that many tasks before writing; use it
    when files cannot be split, as with gzip, so one huge file is not
    written by one task.  Returns the rows stored per table.
    """
    stored: dict[str, DataFrame] = {}
    for folder, table in DUMP_TABLES.items():
        parsed = read_dump_table(spark, f"{dump_root.rstrip('/')}/{folder}", table, glob)
        register_external(parsed, f"{table}_text")
        if spread:
            parsed = parsed.repartition(spread)
        target = f"{warehouse.rstrip('/')}/{table}"
        convert_to_parquet(parsed, target)
        stored[table] = spark.read.parquet(target)
    if show:
        show_tables(stored)
    return curated_row_counts(stored)


def ingest_dumps(spark: SparkSession, dump_root: str, warehouse: str) -> DataFrame:
    """Load plain-text dump folders; rows stored per table."""
    return load_dump_folders(spark, dump_root, warehouse)


def ingest_gzip_dumps(
    spark: SparkSession, dump_root: str, warehouse: str, spread: int | None = None
) -> DataFrame:
    """Load gzip-compressed dump folders; rows stored per table.

    Gzip files cannot be split, so each is decompressed by one task; rows
    are then spread over ``spread`` tasks (default: the session's shuffle
    partitions) before writing.
    """
    tasks = spread or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return load_dump_folders(spark, dump_root, warehouse, glob="*.gz", spread=tasks)


def stored_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Scan one table written by the load job."""
    return spark.read.parquet(f"{warehouse.rstrip('/')}/{table}")
