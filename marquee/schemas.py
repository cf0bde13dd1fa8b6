"""Declared schemas of the four catalogue tables.

Column order is part of the format: the dumps are positional, so a table's
columns are always kept in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATING = T.DecimalType(10, 1)
STRING_LIST = T.ArrayType(T.StringType())

TITLE_BASICS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("titleType", T.StringType()),
        T.StructField("primaryTitle", T.StringType()),
        T.StructField("originalTitle", T.StringType()),
        T.StructField("isAdult", T.BooleanType()),
        T.StructField("startYear", T.IntegerType()),
        T.StructField("endYear", T.IntegerType()),
        T.StructField("runtimeMinutes", T.IntegerType()),
        T.StructField("genres", STRING_LIST),
    ]
)

TITLE_RATINGS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("averageRating", RATING),
        T.StructField("numVotes", T.IntegerType()),
    ]
)

TITLE_PRINCIPALS = T.StructType(
    [
        T.StructField("tconst", T.StringType()),
        T.StructField("ordering", T.IntegerType()),
        T.StructField("nconst", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("characters", T.StringType()),
    ]
)

NAME_BASICS = T.StructType(
    [
        T.StructField("nconst", T.StringType()),
        T.StructField("primaryName", T.StringType()),
        T.StructField("birthYear", T.IntegerType()),
        T.StructField("deathYear", T.IntegerType()),
        T.StructField("primaryProfession", STRING_LIST),
        T.StructField("knownForTitles", STRING_LIST),
    ]
)

# The catalogue tables in load order.
SCHEMAS: dict[str, T.StructType] = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "name_basics": NAME_BASICS,
}

HITS = T.ArrayType(
    T.StructType([T.StructField("tconst", T.StringType()), T.StructField("rating", RATING)])
)
GENERATION = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("n_titles", T.LongType())])
)
