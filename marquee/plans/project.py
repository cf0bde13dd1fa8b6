"""The whole project in one job: from raw dump lines to performer profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalogue, read_table
from marquee.functions.years import AS_OF_YEAR
from marquee.plans.profiles import actor_profiles, write_profiles
from marquee.plans.reports import catalogue_reports, print_reports
from marquee.schemas import SCHEMAS
from marquee.sources.dumps import DUMP_TABLES, parse_lines
from marquee.sources.tables import convert_to_parquet

# Tables with one row for each id; a title's credits are many.
ONE_ROW_PER_ID = ("title_basics", "title_ratings", "name_basics")
POSITION = ("file_no", "line_no")
REPAIRED_RATINGS = "title_ratings_fixed"


def parsed_tables(dump_lines: DataFrame, keep: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The typed rows of each table, with the columns ``keep`` of their lines.

    ``dump_lines`` has (dump, file_no, line_no, line).  Headers, which are the lines
    numbered 0, and empty lines are left out.
    """
    data = dump_lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    return {
        table: parse_lines(data.where(F.col("dump") == dump), table, keep)
        for dump, table in DUMP_TABLES.items()
    }


def last_rows(rows: DataFrame, key: str) -> DataFrame:
    """Of the rows of one ``key``, that of the last line; rows without a key are dropped."""
    content = [c for c in rows.columns if c not in (key, *POSITION)]
    last = F.max_by(F.struct(*content), F.struct(*POSITION))
    return (
        rows.where(F.col(key).isNotNull()).groupBy(key).agg(last.alias("last"))
        .select(key, *[F.col(f"last.{c}").alias(c) for c in content])
    )


def load_repaired(spark: SparkSession, dump_lines: DataFrame, warehouse: str) -> Catalogue:
    """Replace the four tables under ``warehouse`` by those of ``dump_lines``.

    Where a title or person comes in several lines, the last one counts.  Ratings are
    stored as delivered and, with one row for each title, as a table of their own,
    which the returned catalogue reads.
    """
    def write(df: DataFrame, name: str) -> None:
        convert_to_parquet(df, f"{warehouse.rstrip('/')}/{name}.parquet")

    for table, rows in parsed_tables(dump_lines, POSITION).items():
        columns = SCHEMAS[table].fieldNames()
        repaired = last_rows(rows, columns[0]) if table in ONE_ROW_PER_ID else rows.select(*columns)
        if table == "title_ratings":
            write(rows.select(*columns), table)
            write(repaired, REPAIRED_RATINGS)
        else:
            write(repaired, table)
    ratings = spark.read.schema(SCHEMAS["title_ratings"]).parquet(
        f"{warehouse.rstrip('/')}/{REPAIRED_RATINGS}.parquet")
    return Catalogue(
        basics=read_table(spark, warehouse, "title_basics"), ratings=ratings,
        principals=read_table(spark, warehouse, "title_principals"),
        names=read_table(spark, warehouse, "name_basics"),
    )


def dumps_to_profiles(
    spark: SparkSession, dump_lines: DataFrame, warehouse: str, output: str,
    as_of_year: int = AS_OF_YEAR, k: int = 10,
) -> DataFrame:
    """Load the tables, print the catalogue reports and write the performer profiles.

    The profiles go to the new folder ``output``: as a table in ``profiles`` and as one
    text line each in ``lines``.  Both jobs read the repaired ratings.  Returns the
    stored profiles.
    """
    cat = load_repaired(spark, dump_lines, warehouse)
    print_reports(catalogue_reports(cat.basics, cat.ratings, cat.principals))
    table = f"{output.rstrip('/')}/profiles"
    actor_profiles(cat, as_of_year, k).write.mode("errorifexists").parquet(table)
    profiles = spark.read.parquet(table)
    write_profiles(profiles, f"{output.rstrip('/')}/lines")
    return profiles
