"""The catalogue report job: three reports printed in one run.

The reports are the top genre of each decade, the best-rated title of each
year and the ten most-credited performers.  Each result is small by
construction (one row per decade or year, or ten rows), so numbering and
printing them on the driver is cheap; the work that produces them runs on
the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.people import top_actors_order, acting_credits, actor_title_count
from marquee.operators.people import top_actors as top_actor_rows
from marquee.operators.relational import union_all
from marquee.operators.titles import best_title_per_year, top_genre_per_decade

REPORT_ORDER = ("top_genre_per_decade", "best_title_per_year", "top_actors")


def _numbered(df: DataFrame, report: str, order, group_key, label, n_titles, rating):
    window = Window.partitionBy("report").orderBy(*order)
    return (
        df.withColumn("report", F.lit(report))
        .withColumn("position", F.row_number().over(window))
        .select(
            "report",
            "position",
            group_key.cast("int").alias("group_key"),
            label.cast("string").alias("label"),
            n_titles.cast("bigint").alias("n_titles"),
            rating.cast("decimal(10,1)").alias("rating"),
        )
    )


def catalogue_reports(basics: DataFrame, ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """All three reports as (report, position, group_key, label, n_titles, rating)."""
    none = F.lit(None)
    genres = _numbered(
        top_genre_per_decade(basics), REPORT_ORDER[0], [F.col("decade").desc()],
        F.col("decade"), F.col("genre"), F.col("n_titles"), none,
    )
    best = _numbered(
        best_title_per_year(basics, ratings), REPORT_ORDER[1], [F.col("year").desc()],
        F.col("year"), F.col("title"), none, F.col("rating"),
    )
    top = _numbered(
        top_actor_rows(actor_title_count(acting_credits(principals))), REPORT_ORDER[2],
        top_actors_order(), none, F.col("nconst"), F.col("n_titles"), none,
    )
    return union_all([genres, best, top])


def print_reports(reports: DataFrame) -> None:
    """Print each report on the driver, in report order, lines in position order."""
    for report in REPORT_ORDER:
        print(f"== {report}")
        rows = reports.where(F.col("report") == report).orderBy("position")
        for row in rows.toLocalIterator():
            print(row["group_key"], row["label"], row["n_titles"], row["rating"], sep="\t")


def main() -> None:
    """Run and print the three reports over the tables in ``spark.marquee.tables``."""
    from pyspark.sql import SparkSession

    from marquee.catalog import load_catalogue
    from marquee.session import TABLES_KEY, job_folder

    spark = SparkSession.builder.appName("catalogue-reports").getOrCreate()
    cat = load_catalogue(spark, job_folder(spark, TABLES_KEY))
    print_reports(catalogue_reports(cat.basics, cat.ratings, cat.principals))


if __name__ == "__main__":
    main()
