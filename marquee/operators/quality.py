"""Data-quality checks over the catalogue tables.

The report jobs are written to survive dirty data; these checks count what
they survive, so a load can be judged before the reports are trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.people import is_acting
from marquee.operators.relational import union_all


def credit_category_counts(principals: DataFrame) -> DataFrame:
    """Credits per raw category value, flagging the acting ones."""
    return principals.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_credits")
    ).select("category", "n_credits", is_acting(F.col("category")).alias("is_acting"))


def _check(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("check"), "n_rows"
    )


def _credits_of_unknown(principals: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """How many credits name a ``key`` that ``known`` lacks.

    Credits are counted per key first, so that a much-credited one is one row
    of the join.
    """
    counts = principals.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    unknown = counts.join(known.select(key), key, "left_anti")
    return unknown.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))


def integrity_checks(
    basics: DataFrame, ratings: DataFrame, principals: DataFrame, names: DataFrame
) -> DataFrame:
    """One row per check with the number of offending rows; all ten always present."""
    credit_nulls = principals.agg(
        F.count_if(F.col("nconst").isNull()).alias("credit_null_nconst"),
        F.count_if(F.col("category").isNull()).alias("credit_null_category"),
    )
    credit_nulls = credit_nulls.select(
        F.explode(
            F.array(
                F.struct(F.lit("credit_null_nconst").alias("check"),
                         F.col("credit_null_nconst").alias("n_rows")),
                F.struct(F.lit("credit_null_category").alias("check"),
                         F.col("credit_null_category").alias("n_rows")),
            )
        ).alias("c")
    ).select("c.check", "c.n_rows")
    title_ids = basics.select("tconst")
    # groupBy treats NULLs as equal, so identical rows with NULLs form one group.
    repeated = principals.groupBy(*principals.columns).agg(F.count(F.lit(1)).alias("n"))
    repeated = repeated.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n_rows")).select(
        F.lit("credit_repeated_row").alias("check"), F.col("n_rows").cast("bigint")
    )
    checks = [
        credit_nulls,
        _credits_of_unknown(principals, basics, "tconst").select(
            F.lit("credit_unknown_title").alias("check"), "n_rows"
        ),
        _credits_of_unknown(principals, names, "nconst").select(
            F.lit("credit_unknown_person").alias("check"), "n_rows"
        ),
        repeated,
        _check("rating_null", ratings.where(F.col("averageRating").isNull())),
        _check("rating_unknown_title", ratings.join(title_ids, "tconst", "left_anti")),
        _check("title_null_start_year", basics.where(F.col("startYear").isNull())),
        _check(
            "title_end_before_start",
            basics.where(F.col("endYear") < F.col("startYear")),
        ),
        _check("person_null_birth_year", names.where(F.col("birthYear").isNull())),
    ]
    return union_all(checks)


def person_conditions(
    names: DataFrame, credits: DataFrame, basics: DataFrame, ratings: DataFrame
) -> DataFrame:
    """For every candidate nconst, which profile conditions it meets.

    Candidates are everyone with a name row or an acting credit.  All
    title-side facts (known title, rated title, cast with another person)
    are joined to the credits on tconst in one pass, then folded per person.
    """
    known = basics.select("tconst").withColumn("dated", F.lit(True))
    rated_ids = (
        ratings.where(F.col("averageRating").isNotNull())
        .select("tconst")
        .withColumn("rated", F.lit(True))
    )
    shared = credits.groupBy("tconst").agg(
        (F.min("nconst") != F.max("nconst")).alias("shared")
    )
    per_credit = (
        credits.join(known, "tconst", "left")
        .join(rated_ids, "tconst", "left")
        .join(shared, "tconst", "left")
    )
    per_person = per_credit.groupBy("nconst").agg(
        F.bool_or(F.coalesce(F.col("dated"), F.lit(False))).alias("has_dated_title"),
        F.bool_or(F.coalesce(F.col("rated"), F.lit(False))).alias("has_rated_title"),
        F.bool_or(F.coalesce(F.col("shared"), F.lit(False))).alias("has_co_star"),
    ).withColumn("has_acting_credit", F.lit(True))
    people = names.select("nconst").withColumn("has_name_row", F.lit(True))
    both = people.join(per_person, "nconst", "full_outer")
    flags = ["has_name_row", "has_acting_credit", "has_dated_title", "has_rated_title",
             "has_co_star"]
    return both.select(
        "nconst", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags]
    )


# Profile conditions in the order they are tested, with the reason reported
# for the first one that fails.
DROPOUT_REASONS = (
    ("has_name_row", "no_name_row"),
    ("has_acting_credit", "no_acting_credit"),
    ("has_dated_title", "no_dated_title"),
    ("has_rated_title", "no_rated_title"),
    ("has_co_star", "no_co_star"),
)


def profile_dropouts(conditions: DataFrame) -> DataFrame:
    """Every candidate without a profile, with the first condition it fails."""
    reason = F.lit(None).cast("string")
    for flag, why in reversed(DROPOUT_REASONS):
        reason = F.when(~F.col(flag), F.lit(why)).otherwise(reason)
    return conditions.select("nconst", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def curated_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows included."""
    return union_all(
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in tables.items()
    )


def describe_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns and lower-case SQL types of each table, in stored order."""
    rows = [
        (name, position, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for position, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
