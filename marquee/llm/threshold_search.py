"""Exact nearest neighbours by inner product, in three phases with one threshold.

Vectors are cut into parts of their dimensions, and each part scores on its own:
a row's score is the sum of its part scores.

1. Every part reports its best rows for each query.  These rows are scored in
   full, and the k-th best score is a cutoff that the true neighbours reach.
2. A sum that reaches the cutoff has a part score of at least the cutoff over the
   number of parts.  Every part reports all rows that reach this threshold.
3. Rows whose known and missing part scores can still reach the cutoff are
   scored in full.

Equal vectors are searched once, however many rows share them.  Queries meet rows
in tiles of bounded size, and a tile passes on row numbers, never a full list.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marquee.llm.common import stored
from marquee.operators.relational import top_k_per_group

# Most vectors on one side of a tile, and fewest rows worth a tile of their own.
TILE = 65_536
SMALLEST_TILE = 4_096
# Part scores that a task holds at once.
HELD = 1 << 22


def whole_numbers(vector: Column, scale: float) -> Column:
    """floor(scale * x) for every component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    flat = table.column(name).combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which the inner products of a and b are exact."""
    largest = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    return np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64


def _tile(choose):
    """A tile's answer: ``choose(part scores, queries)`` gives the pairs to report."""

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        # A group that one side lacks comes as a table without columns.
        if queries.num_rows and rows.num_rows:
            asked, row = queries.column("query").to_numpy(), rows.column("row").to_numpy()
            a, b = _matrix(queries, "vector"), _matrix(rows, "vector")
            kind = _exact_type(a, b)
            a, b = a.astype(kind), b.astype(kind).T
            step = max(1, HELD // len(row))
            for lo in range(0, len(asked), step):
                scores = a[lo : lo + step] @ b
                i, j = choose(scores, queries.slice(lo, step))
                found.append((asked[lo + i], row[j], scores[i, j].astype(np.int64)))
        query, row, score = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query": query, "row": row, "partial": score})

    return search


def _best(k: int):
    def choose(scores: np.ndarray, _: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        n = min(k, scores.shape[1])
        best = np.argpartition(scores, -n, axis=1)[:, -n:]
        return np.repeat(np.arange(len(scores)), n), best.ravel()

    return choose


def _reaching(scores: np.ndarray, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(scores >= queries.column("threshold").to_numpy()[:, None])


@F.arrow_udf(LongType())
def inner_product(a: pa.Array, b: pa.Array) -> pa.Array:
    """Inner products of whole-number vectors, in 64-bit integers."""
    x, y = (v.flatten().to_numpy().reshape(len(v), -1) for v in (a, b))
    return pa.array(np.einsum("ij,ij->i", x, y), pa.int64())


class _Search:
    """The distinct vectors of one search, and how they are dealt into tiles."""

    def __init__(self, points: DataFrame, dimensions: int, parts: int):
        self.points = points
        counts = points.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked")).first()
        slots = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n = counts["rows"]
        self.across = max(1, math.ceil(n / TILE), min(slots, math.ceil(n / SMALLEST_TILE)))
        self.down = max(1, math.ceil(counts["asked"] / TILE))
        self.width = math.ceil(dimensions / parts)
        self.parts = math.ceil(dimensions / self.width)

    def tiles(self, queries: DataFrame, choose) -> DataFrame:
        """(query, row, part, partial): what every part reports for the queries."""
        part = F.explode(F.sequence(F.lit(0), F.lit(self.parts - 1)))
        piece = F.expr(f"slice(vector, part * {self.width} + 1, {self.width})")

        def dealt(name: str, n: int) -> Column:
            return F.pmod(F.xxhash64(F.lit(name), "row"), F.lit(n)).cast("int").alias(name)

        def every(name: str, n: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

        asked = queries.select("*", part.alias("part")).select(
            F.col("row").alias("query"), "threshold", "part", piece.alias("vector"),
            dealt("down", self.down), every("across", self.across))
        rows = self.points.select("*", part.alias("part")).select(
            "row", "part", piece.alias("vector"), dealt("across", self.across),
            every("down", self.down))
        keys = ["part", "down", "across"]
        return asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(
            _tile(choose), "query long, row long, partial long")

    def scored(self, pairs: DataFrame) -> DataFrame:
        """(query, row, first, score) with the full score of each pair."""
        asked = self.points.where("asked").select(
            F.col("row").alias("query"), F.col("vector").alias("asked_vector"))
        return pairs.join(asked, "query").join(self.points, "row").select(
            "query", "row", "first", inner_product("asked_vector", "vector").alias("score"))

    def nearest(self, k: int) -> DataFrame:
        """The ``k`` best rows of each query vector, ties to the smaller ``first``."""
        queries = self.points.where("asked")
        order = [F.desc("score"), F.col("first")]
        # A first look: the best rows of each part set the cutoff.
        first = self.tiles(queries.withColumn("threshold", F.lit(0).cast("long")), _best(k))
        seen = self.scored(first.select("query", "row").distinct())
        cutoffs = (
            top_k_per_group(seen, ["query"], order, k).groupBy("query")
            .agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
            # With fewer rows than that, there are no others.
            .select(F.col("query").alias("row"),
                    F.when(F.col("n") >= k, F.col("cutoff")).otherwise(-(1 << 62)).alias("cutoff"))
        )
        # The smallest whole number that is at least cutoff / parts.
        least = F.expr(f"(cutoff + pmod(-cutoff, {self.parts})) div {self.parts}")
        queries = stored(queries.join(cutoffs, "row").withColumn("threshold", least), "cutoffs")
        limits = queries.select(F.col("row").alias("query"), "cutoff", "threshold")
        known = (
            self.tiles(queries.drop("cutoff"), _reaching)
            .groupBy("query", "row")
            .agg(F.sum("partial").alias("known"), F.count("*").alias("parts"))
            .join(limits, "query")
            .where(F.expr(f"known + ({self.parts} - parts) * (threshold - 1) >= cutoff"))
        )
        return top_k_per_group(self.scored(known.select("query", "row")), ["query"], order, k)


def top_matches(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
    k: int = 5, scale: float = 256, parts: int = 2,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products, exactly.

    Components count as floor(``scale`` * x).  Queries are the rows where
    ``is_query`` holds; candidates are all rows without the query's key.  Ties go
    to the smaller key.  Rows without a key and vectors that are NULL, empty, of
    an unusual size, or hold a NULL or non-finite component take no part, nor do
    those with components so large that a score might not fit 64 bits.  Without
    usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    usual = (
        vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
        .orderBy(F.desc("count"), "size").first()
    )
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    size = usual["size"]
    largest = math.isqrt((1 << 60) // size) / scale
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    points = stored(
        vectors.where(F.col(key).isNotNull() & (F.size(vector) == size) & fine).select(
            F.col(key).cast("long").alias("key"), F.coalesce(is_query, F.lit(False)).alias("asked"),
            whole_numbers(F.col(vector), scale).alias("vector")),
        "vectors",
    )
    distinct = stored(
        points.groupBy("vector").agg(F.bool_or("asked").alias("asked"), F.min("key").alias("first"))
        .withColumn("row", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    # A query's own row may take one place, so one more of everything is kept.
    best = _Search(distinct, size, min(parts, size)).nearest(k + 1).select("query", "row", "score")
    members = points.join(distinct.select("vector", "row"), "vector").select("row", "key", "asked")
    smallest = top_k_per_group(members.select("row", "key"), ["row"], [F.col("key")], k + 1)
    answers = (
        top_k_per_group(best.join(smallest.select("row", "key"), "row"), ["query"],
                        [F.desc("score"), F.col("key")], k + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("cost"), "key")))
             .alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["key"] != F.col("query_id")), 1, k)
    return (
        members.where("asked").select(F.col("row").alias("query"), F.col("key").alias("query_id"))
        .join(answers, "query")
        .select("query_id", F.posexplode(others).alias("place", "match"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("match.key").alias("vec_id"),
                (-F.col("match.cost")).alias("score"))
    )
