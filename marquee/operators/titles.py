"""Title-level reports: genres by decade, best-rated titles, cast sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import decade
from marquee.operators.relational import (
    RANK,
    count_by,
    exact_mean,
    require_not_null,
    top_k,
    top_k_per_group,
    top_one_per_group,
    with_small,
)


def rated(ratings: DataFrame) -> DataFrame:
    """(tconst, rating) of the ratings that carry a value."""
    return ratings.where(F.col("averageRating").isNotNull()).select(
        "tconst", F.col("averageRating").alias("rating")
    )


def fixed_ratings(ratings: DataFrame) -> DataFrame:
    """A repaired ratings table, for jobs that need one rating per title.

    Rows without an id or a rating carry nothing a report can use and are
    dropped; if an id is rated twice, the row with most votes (then the
    higher rating) is kept, so the table has one row per title.  Values are
    otherwise kept as stored.
    """
    valid = ratings.where(F.col("tconst").isNotNull() & F.col("averageRating").isNotNull())
    best = F.max_by(
        F.struct("averageRating", "numVotes"),
        F.struct(F.coalesce(F.col("numVotes"), F.lit(-1)), F.col("averageRating")),
    )
    return valid.groupBy("tconst").agg(best.alias("r")).select(
        "tconst", "r.averageRating", "r.numVotes"
    )


def rated_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Titles joined one-to-one to their ratings; unmatched rows drop out."""
    return basics.select("tconst", "titleType", "primaryTitle", "startYear").join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst", "inner"
    )


def genre_title_rows(basics: DataFrame) -> DataFrame:
    """One row per genre item of every dated title, with its decade.

    NULL and empty lists give no rows, a repeated item gives one row each,
    and items are kept exactly as stored (NULL items included).
    """
    dated = basics.where(F.col("startYear").isNotNull())
    return dated.select(
        "tconst",
        decade(F.col("startYear")).alias("decade"),
        F.explode("genres").alias("genre"),
    )


def genre_decade_counts(basics: DataFrame) -> DataFrame:
    """Occurrences of every (decade, genre); NULL genre is a group of its own."""
    return count_by(genre_title_rows(basics), ["decade", "genre"], "n_titles")


def top_genre_per_decade(basics: DataFrame) -> DataFrame:
    """The most frequent genre of each decade, newest decade first.

    Ties go to the smallest genre in text order, with NULL after every text.
    """
    counts = genre_decade_counts(basics)
    order = [F.col("n_titles").desc(), F.col("genre").asc_nulls_last()]
    return top_one_per_group(counts, ["decade"], order).select(
        "decade", "genre", "n_titles"
    ).orderBy(F.col("decade").desc())


def _rated_named_titles(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    titles = require_not_null(
        basics.select("tconst", "startYear", "primaryTitle"), ["primaryTitle", "startYear"]
    )
    return titles.join(rated(ratings), "tconst", "inner")


def _best_by(df: DataFrame, key: str) -> DataFrame:
    """Highest rating per ``key``, ties to the smallest tconst.

    ``min_by`` over (-rating, tconst) is an ordinary aggregate, so each map
    task keeps one candidate per key before the shuffle.
    """
    best = F.min_by(
        F.struct("tconst", "primaryTitle", "rating"),
        F.struct(-F.col("rating"), F.col("tconst")),
    )
    return df.groupBy(key).agg(best.alias("best"))


def best_title_per_year(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """The highest-rated title of each release year, newest year first."""
    best = _best_by(_rated_named_titles(basics, ratings), "startYear")
    return best.select(
        F.col("startYear").alias("year"),
        F.col("best.primaryTitle").alias("title"),
        F.col("best.rating").alias("rating"),
    ).orderBy(F.col("year").desc())


def best_title_per_decade(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """The highest-rated title of each release decade, newest decade first."""
    titles = _rated_named_titles(basics, ratings).withColumn(
        "decade", decade(F.col("startYear"))
    )
    best = _best_by(titles, "decade")
    return best.select(
        "decade",
        F.col("best.tconst").alias("tconst"),
        F.col("best.primaryTitle").alias("title"),
        F.col("best.rating").alias("rating"),
    ).orderBy(F.col("decade").desc())


def decade_rating_summary(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per release decade: rated titles, their unweighted mean and best rating."""
    titles = basics.where(F.col("startYear").isNotNull()).select(
        "tconst", decade(F.col("startYear")).alias("decade")
    )
    joined = titles.join(rated(ratings), "tconst", "inner")
    return joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n_titles"),
        exact_mean(F.col("rating")).alias("mean_rating"),
        F.max("rating").alias("max_rating"),
    )


def title_cast_size(credits: DataFrame) -> DataFrame:
    """Acting credits per title, repeats included."""
    return count_by(credits, ["tconst"], "n_credits")


def titles_named(top: DataFrame, basics: DataFrame) -> DataFrame:
    """Attach ``primaryTitle`` as ``title`` to a short list of tconst.

    The titles table is first cut down by a broadcast semi-join against the
    list, so it is never shuffled; NULL when a title has no row.
    """
    wanted = F.broadcast(top.select("tconst"))
    names = basics.join(wanted, "tconst", "left_semi").select(
        "tconst", F.col("primaryTitle").alias("title")
    )
    return top.join(F.broadcast(names), "tconst", "left")


def largest_casts(credits: DataFrame, basics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with most acting credits, ties to the smaller tconst."""
    order = [F.col("n_credits").desc(), F.col("tconst").asc()]
    top = top_k(title_cast_size(credits), order, k)
    return titles_named(top, basics).select("tconst", "title", "n_credits").orderBy(*order)


def title_type_summary(basics: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type and release decade: titles, rated titles, mean rating.

    Titles need a start year; a NULL type is a group of its own.  The mean
    is unweighted over the rated titles, NULL when none is rated.
    """
    titles = basics.where(F.col("startYear").isNotNull()).select(
        "tconst", "titleType", decade(F.col("startYear")).alias("decade")
    )
    joined = titles.join(rated(ratings), "tconst", "left")
    return joined.groupBy("titleType", "decade").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count("rating").alias("n_rated"),
        exact_mean(F.col("rating")).alias("mean_rating"),
    )


def weighted_title_charts(
    basics: DataFrame, ratings: DataFrame, k: int = 250, weight: int = 25_000
) -> DataFrame:
    """The ``k`` best titles of each type by vote-weighted rating.

    Every title counts as having ``weight`` more votes at the mean rating of its
    type, so a few votes cannot put it on top.  Scores are computed in whole
    numbers and rounded half up to six decimals, which makes ties exact; ties go
    to the smaller id.  Titles without a type form a group of their own.
    """
    rated = (
        rated_titles(basics, ratings)
        .where(F.col("averageRating").isNotNull() & (F.col("numVotes") >= 0))
        .withColumn("tenths", (F.col("averageRating") * 10).cast("decimal(12,0)"))
        # A prefix sets the missing type apart from an empty one.
        .withColumn("type", F.coalesce(F.concat(F.lit("="), "titleType"), F.lit("")))
    )
    means = rated.groupBy("type").agg(
        F.count("*").cast("decimal(12,0)").alias("n"),
        F.sum("tenths").cast("decimal(18,0)").alias("total"),
    )
    votes = "(numVotes + {0}BD)".format(weight)
    millionths = (
        f"(200000BD * (numVotes * tenths * n + {weight}BD * total) + n * {votes})"
        f" div (2BD * n * {votes})"
    )
    # Most titles share a few types, so the few means go to the titles.
    scored = with_small(rated, means, "type").withColumn("millionths", F.expr(millionths))
    chart = top_k_per_group(scored, ["titleType"], [F.desc("millionths"), F.asc("tconst")], k)
    return chart.select(
        F.col("titleType").alias("title_type"),
        F.col(RANK).alias("position"),
        "tconst",
        F.col("primaryTitle").alias("title"),
        F.col("averageRating").alias("rating"),
        F.col("numVotes").alias("votes"),
        (F.col("millionths") / 1e6).alias("score"),
    )
