"""Performer statistics built from the acting credits.

An acting credit is a credit row whose category is exactly ``actor``,
``actress`` or ``self`` (case and spaces matter) with both ids set.  Credits
are never deduplicated: two credits on one title count twice, weigh twice in
a mean and appear twice in a ranked list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import AS_OF_YEAR, age, birth_decade, decade, year_or
from marquee.functions.text import generation_text, hits_text
from marquee.operators.relational import (
    count_by,
    exact_mean,
    ranked_list,
    span_by,
    top_k,
    top_k_per_group,
    top_one_per_group,
    with_small,
)
from marquee.operators.titles import rated

# Credit categories that count as acting, compared exactly.
ACTING_CATEGORIES = ("actor", "actress", "self")


def is_acting(category: Column) -> Column:
    """True exactly for the acting categories; false for NULL."""
    return F.coalesce(category.isin(*ACTING_CATEGORIES), F.lit(False))


def acting_credits(
    principals: DataFrame, categories: Sequence[str] = ACTING_CATEGORIES
) -> DataFrame:
    """(tconst, nconst) of every acting credit, as a multiset.

    The predicate is a plain ``IN`` plus two ``IS NOT NULL`` tests, which the
    Parquet scan evaluates itself.
    """
    keep = (
        F.col("category").isin(*categories)
        & F.col("tconst").isNotNull()
        & F.col("nconst").isNotNull()
    )
    return principals.where(keep).select("tconst", "nconst")


def actor_title_count(credits: DataFrame) -> DataFrame:
    """Acting credits per person, for everyone with at least one."""
    return count_by(credits, ["nconst"], "n_titles")


def top_actors_order() -> list[Column]:
    """Most credits first, ties to the smaller nconst."""
    return [F.col("n_titles").desc(), F.col("nconst").asc()]


def top_actors(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` people with most acting credits, ties to the smaller id."""
    return top_k(counts, top_actors_order(), k)


def named(top: DataFrame, names: DataFrame) -> DataFrame:
    """Attach ``primaryName`` as ``name`` to a short list of nconst.

    The people table is cut down by a broadcast semi-join against the list,
    so it is never shuffled; NULL when a person has no row.
    """
    wanted = F.broadcast(top.select("nconst"))
    found = names.join(wanted, "nconst", "left_semi").select(
        "nconst", F.col("primaryName").alias("name")
    )
    return top.join(F.broadcast(found), "nconst", "left")


def top_actors_with_names(counts: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The top-``k`` performers with their names."""
    return named(top_actors(counts, k), names).select("nconst", "name", "n_titles").orderBy(
        *top_actors_order()
    )


def actor_age(names: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Name and age of every person, actor or not."""
    return names.select(
        "nconst",
        F.col("primaryName").alias("name"),
        age(F.col("birthYear"), F.col("deathYear"), as_of_year).alias("age"),
    )


def credits_with_years(
    credits: DataFrame, basics: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Each acting credit on a known title with its year span.

    A NULL start or end becomes ``as_of_year``, each independently.
    """
    years = basics.select("tconst", "startYear", "endYear")
    return credits.join(years, "tconst", "inner").select(
        "tconst",
        "nconst",
        year_or(F.col("startYear"), as_of_year).alias("start_year"),
        year_or(F.col("endYear"), as_of_year).alias("end_year"),
    )


def actor_active_years(
    credits: DataFrame, basics: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Earliest start and latest end over each performer's known titles."""
    spans = credits_with_years(credits, basics, as_of_year)
    return span_by(spans, ["nconst"], "start_year", "end_year", "first_year", "last_year")


def credits_with_ratings(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each acting credit on a rated title with its rating."""
    return credits.join(rated(ratings), "tconst", "inner").select("tconst", "nconst", "rating")


def actor_mean_rating(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Unweighted mean rating over each performer's rated credits."""
    return (
        credits_with_ratings(credits, ratings)
        .groupBy("nconst")
        .agg(exact_mean(F.col("rating")).alias("mean_rating"))
    )


def hits_order() -> list[Column]:
    """Best rating first, ties to the smaller tconst."""
    return [F.col("rating").desc(), F.col("tconst").asc()]


def best_rated_credits(rated_credits: DataFrame, k: int = 10) -> DataFrame:
    """Each performer's ``k`` best (tconst, rating) credits, best first."""
    top = top_k_per_group(rated_credits, ["nconst"], hits_order(), k)
    return ranked_list(top, ["nconst"], ["tconst", "rating"], "hits")


def actor_top_titles(credits: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each performer's ``k`` best-rated acting credits as (tconst, rating)."""
    return best_rated_credits(credits_with_ratings(credits, ratings), k)


def actor_top_titles_text(credits: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ranked hits rendered as text."""
    return actor_top_titles(credits, ratings, k).select(
        "nconst", hits_text(F.col("hits")).alias("hits_text")
    )


def with_birth_decade(names: DataFrame) -> DataFrame:
    """(nconst, name, birth_decade) of every person."""
    return names.select(
        "nconst",
        F.col("primaryName").alias("name"),
        birth_decade(F.col("birthYear")).alias("birth_decade"),
    )


def people_with_credit_counts(names: DataFrame, counts: DataFrame) -> DataFrame:
    """People with a name row and an acting credit, with decade and count."""
    return with_birth_decade(names).join(counts, "nconst", "inner")


def generation_top_actors(people: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-credited performers of each birth decade, by name.

    People sharing a name stay separate items.  The unknown-birth bucket is
    by far the largest group; the partial group limit trims it to ``k`` rows
    per map task before the shuffle.
    """
    top = top_k_per_group(people, ["birth_decade"], top_actors_order(), k)
    return ranked_list(top, ["birth_decade"], ["name", "n_titles"], "generation")


def generation_top_actors_text(people: DataFrame, k: int = 10) -> DataFrame:
    """The generation lists rendered as text."""
    return generation_top_actors(people, k).select(
        "birth_decade", generation_text(F.col("generation")).alias("generation_text")
    )


def distinct_birth_decades(names: DataFrame) -> int:
    """How many birth decades the people fall in: a bound on generation rows.

    A one-column scan and a tiny aggregate, much cheaper than building the
    generation lists themselves.
    """
    return names.select(birth_decade(F.col("birthYear")).alias("d")).distinct().count()


def with_generation(people: DataFrame, names: DataFrame, generation: DataFrame) -> DataFrame:
    """Attach the generation list of each row's ``birth_decade``.

    The generation table has one row per birth decade, a handful for any
    catalogue size; its size is bounded by the distinct decades of the
    people table and it is broadcast within that bound, which keeps the
    huge unknown-birth bucket from landing in one shuffle partition.
    """
    return with_small(people, generation, "birth_decade", row_bound=distinct_birth_decades(names))


def actor_generation(names: DataFrame, generation: DataFrame) -> DataFrame:
    """Every person with the generation list of their birth decade."""
    people = names.select("nconst", birth_decade(F.col("birthYear")).alias("birth_decade"))
    return with_generation(people, names, generation).select("nconst", "generation")


def generation_sizes(names: DataFrame, credits: DataFrame) -> DataFrame:
    """People and credited performers per birth decade."""
    actors = credits.select("nconst").distinct().withColumn("acts", F.lit(1))
    people = names.select("nconst", birth_decade(F.col("birthYear")).alias("birth_decade"))
    return (
        people.join(actors, "nconst", "left")
        .groupBy("birth_decade")
        .agg(F.count(F.lit(1)).alias("n_people"), F.count("acts").alias("n_actors"))
    )


def actor_genre_counts(credits: DataFrame, basics: DataFrame) -> DataFrame:
    """Acting credits of each performer per genre of the credited titles."""
    genres = basics.select("tconst", "genres")
    items = credits.join(genres, "tconst", "inner").select(
        "nconst", F.explode("genres").alias("genre")
    )
    return count_by(items, ["nconst", "genre"], "n_credits")


def actor_top_genre(genre_counts: DataFrame) -> DataFrame:
    """Each performer's most credited genre; ties to the smallest, NULL last."""
    order = [F.col("n_credits").desc(), F.col("genre").asc_nulls_last()]
    return top_one_per_group(genre_counts, ["nconst"], order).select(
        "nconst", "genre", "n_credits"
    )


def actor_decade_activity(credits: DataFrame, basics: DataFrame) -> DataFrame:
    """Acting credits of each performer per release decade of the titles.

    Only credits on titles with a known start year count; repeats count.
    """
    decades = basics.where(F.col("startYear").isNotNull()).select(
        "tconst", decade(F.col("startYear")).alias("decade")
    )
    joined = credits.join(decades, "tconst", "inner")
    return count_by(joined, ["nconst", "decade"], "n_credits")


def with_names(credits: DataFrame, names: DataFrame) -> DataFrame:
    """Credits of any kind with ``primaryName``, NULL for an unknown id.

    ``person`` numbers the rows of ``names``, so that credits can be combined
    afterwards without merging people who are listed twice.  Names are looked up while
    credits are still rows, where adaptive execution can split a person with very many.
    """
    people = names.where(F.col("nconst").isNotNull()).select(
        "nconst", "primaryName", F.monotonically_increasing_id().alias("person")
    )
    return credits.join(people, "nconst", "left")


def person_filmographies(
    principals: DataFrame, names: DataFrame, basics: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Each title a person worked on, cast or crew, with their categories and roles.

    One row per person and title however many credits there are.  Ids that the
    other tables lack keep their row, with NULLs.  Credits cross the network twice:
    to their person's name, then to their title, where they are combined.
    """
    credits = with_names(
        principals.where(F.col("nconst").isNotNull())
        .select("nconst", "tconst", "category", "characters"),
        names,
    )
    worked_on = credits.repartition("tconst").groupBy("tconst", "nconst", "person").agg(
        F.first("primaryName").alias("primaryName"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.array_sort(F.collect_set("characters")).alias("roles"),
    )
    return (
        worked_on
        .join(basics.select("tconst", "primaryTitle", "titleType", "startYear"), "tconst", "left")
        .join(ratings.select("tconst", "averageRating"), "tconst", "left")
        .select(
            "nconst", "tconst",
            F.col("primaryName").alias("name"),
            F.col("primaryTitle").alias("title"),
            F.col("titleType").alias("title_type"),
            F.col("startYear").alias("start_year"),
            F.col("averageRating").alias("rating"),
            "categories", "roles",
        )
    )


# A JSON list that holds texts only.
_SPACE = r"[ \t\n\r]*+"
_TEXT = r'"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+"'
TEXT_LIST = rf"\A{_SPACE}\[{_SPACE}(?:{_TEXT}{_SPACE}(?:,{_SPACE}{_TEXT}{_SPACE})*+)?\]{_SPACE}\z"


def character_portrayals(principals: DataFrame) -> DataFrame:
    """How many performers have played each character, and in how many titles.

    Names are the items of the credits' role lists, exactly as written; a value
    that is not a JSON list of texts gives none.
    """
    acting = principals.where(
        is_acting(F.col("category")) & F.col("tconst").isNotNull() & F.col("nconst").isNotNull()
    )
    listed = F.when(
        F.col("characters").rlike(TEXT_LIST), F.from_json("characters", "array<string>")
    )
    return (
        acting.select("nconst", "tconst", F.explode(listed).alias("character"))
        .groupBy("character")
        .agg(
            F.count_distinct("nconst").alias("n_performers"),
            F.count_distinct("tconst").alias("n_titles"),
        )
    )
