"""Nearest neighbours by inner product from randomly rotated one-bit codes.

Every vector is turned at random and stored as the signs of its coordinates,
with two scalars: its length and how well the signs agree with it.  From these
an inner product is estimated together with an error bound.

1. Each query's rows with the best estimates are scored with the original
   vectors, in double precision.  Their k-th best score is a cutoff.
2. Rows whose estimate reaches the cutoff within its error bound are scored
   too; all others are passed over.

Queries meet codes, not vectors, in a grid of tiles of bounded size; vectors are
fetched for the chosen rows alone.  Equal vectors are searched once, however many
rows share them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marquee.llm.common import stored
from marquee.operators.relational import top_k_per_group

# Signs kept of a vector, at least; short vectors are turned in several ways.
CODE_BITS = 512
# A query's coordinates are rounded to numbers of this many bits.
LEVEL_BITS = 4
# Width of the error bound in standard deviations.
CONFIDENCE = 2.2
# Best estimates that set the cutoff, as a multiple of the neighbours wanted.
FIRST_LOOK = 4

ROWS_PER_TILE = 65_536
QUERIES_PER_TILE = 16_384
# Fewest rows worth a tile of their own.
SMALLEST_TILE = 4_096

CODED = "row long, code array<long>, norm double, agreement double"


def turning(dimensions: int, bits: int = CODE_BITS, seed: int = 0) -> np.ndarray:
    """Random rotations below each other, with ``bits`` rows or more in all.

    They are scaled so that turned vectors keep their lengths and inner products.
    """
    random = np.random.default_rng(seed)
    turns = []
    for _ in range(math.ceil(bits / dimensions)):
        q, r = np.linalg.qr(random.normal(size=(dimensions, dimensions)))
        turns.append(q * np.sign(np.diag(r)))
    return np.concatenate(turns) / math.sqrt(len(turns))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, filled up with zeros."""
    found = np.packbits(bits, axis=1)
    return np.pad(found, ((0, 0), (0, -found.shape[1] % 8))).view(np.uint64)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _encode(turn: np.ndarray):
    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("vector")).astype(np.float64)
            norm = np.linalg.norm(vectors, axis=1)
            turned = (vectors / norm[:, None]) @ turn.T
            codes = packed(turned > 0).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"),
                "code": pa.array(list(codes), pa.list_(pa.int64())),
                "norm": norm,
                "agreement": np.abs(turned).sum(1) / math.sqrt(len(turn)),
            })

    return encode


class Codes:
    """The codes of some rows, ready for estimates."""

    def __init__(self, code: np.ndarray, norm: np.ndarray, agreement: np.ndarray, turn: np.ndarray):
        self.turn = turn
        self.words = np.ascontiguousarray(code.view(np.uint64).T)
        self.ones = np.bitwise_count(self.words).sum(0, dtype=np.int32)
        self.scale = norm / agreement
        # A row's signs differ from it in a random direction of the space around it.
        free = len(turn) * max(1, turn.shape[1] - 1) / turn.shape[1]
        self.spread = np.sqrt(np.maximum(0, 1 - agreement**2) / free)

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inner products of ``query`` with all rows, and the standard deviations of their errors."""
        turned = self.turn @ query
        low = turned.min()
        step = (turned.max() - low) / (2**LEVEL_BITS - 1) or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        # The sum of the query's coordinates where a row's sign is positive, bit by bit.
        above = np.zeros(len(self.scale))
        for bit in range(LEVEL_BITS):
            word = packed((levels >> bit & 1)[None].astype(bool))[0]
            above += np.bitwise_count(self.words & word[:, None]).sum(0, dtype=np.int32) << bit
        positive = low * self.ones + step * above
        found = (2 * positive - turned.sum()) / math.sqrt(len(turned)) * self.scale
        rounding = step / math.sqrt(12)
        return found, self.scale * (self.spread * np.linalg.norm(query) + rounding)


def _best(n: int):
    """Choose the ``n`` best estimates."""

    def choose(found: np.ndarray, error: np.ndarray, cutoff: float) -> np.ndarray:
        return np.argpartition(found, -n)[-n:] if len(found) > n else np.arange(len(found))

    return choose


def _reaching(found: np.ndarray, error: np.ndarray, cutoff: float) -> np.ndarray:
    """Choose all rows that may reach the cutoff."""
    return np.flatnonzero(found + CONFIDENCE * error >= cutoff)


def _tile(turn: np.ndarray, choose):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 2]
        # A group that one side lacks comes as a table without columns.
        if queries.num_rows and rows.num_rows:
            codes = Codes(_matrix(rows.column("code")), rows.column("norm").to_numpy(),
                          rows.column("agreement").to_numpy(), turn)
            row = rows.column("row").to_numpy()
            vectors, cutoffs = _matrix(queries.column("vector")), queries.column("cutoff").to_numpy()
            for query, vector, cutoff in zip(queries.column("query").to_numpy(), vectors, cutoffs):
                estimate, error = codes.estimate(vector.astype(np.float64))
                chosen = choose(estimate, error, cutoff)
                found.append((np.full(len(chosen), query), row[chosen]))
        query, row = (np.concatenate(x) for x in zip(*found))
        return pa.table({"query": query, "row": row})

    return search


@F.arrow_udf(DoubleType())
def inner_product(a: pa.Array, b: pa.Array) -> pa.Array:
    """Inner products in double precision."""
    return pa.array((_matrix(a).astype(np.float64) * _matrix(b)).sum(1), pa.float64())


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector takes part: of the right size, finite, without NULL, not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(
        (F.size(vector) == dimensions) & fine & F.exists(vector, lambda x: x != 0), F.lit(False)
    )


def _grid(points: DataFrame) -> tuple[int, int]:
    """How many parts the rows and the queries are dealt into."""
    counts = points.agg(F.count("*").alias("rows"), F.count_if("asked").alias("asked")).first()
    slots = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = counts["rows"]
    across = max(1, math.ceil(n / ROWS_PER_TILE), min(slots, math.ceil(n / SMALLEST_TILE)))
    return across, max(1, math.ceil(counts["asked"] / QUERIES_PER_TILE))


def _chosen(codes: DataFrame, queries: DataFrame, grid: tuple[int, int], turn: np.ndarray, choose):
    """(query, row): what the tiles choose for (query, vector, cutoff)."""
    across, down = grid

    def dealt(key: str, name: str, tiles: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(name), key), F.lit(tiles)).cast("int").alias(name)

    def every(name: str, tiles: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias(name)

    asked = queries.select("*", dealt("query", "down", down), every("across", across))
    rows = codes.select("*", dealt("row", "across", across), every("down", down))
    return asked.groupBy("down", "across").cogroup(rows.groupBy("down", "across")).applyInArrow(
        _tile(turn, choose), "query long, row long")


def candidates(points: DataFrame, dimensions: int, k: int, seed: int = 0) -> DataFrame:
    """(query, row, first, score) of all rows that may be among a query's ``k`` nearest.

    ``points`` are distinct vectors as (row, vector, asked, first).
    """
    turn = turning(dimensions, seed=seed)
    codes = stored(points.select("row", "vector").mapInArrow(_encode(turn), CODED), "codes")
    asked = points.where("asked").select(F.col("row").alias("query"), "vector")

    def scored(pairs: DataFrame) -> DataFrame:
        vectors = asked.withColumnRenamed("vector", "asked_vector")
        return pairs.join(points, "row").join(vectors, "query").select(
            "query", "row", "first", inner_product("asked_vector", "vector").alias("score"))

    # Any k rows give a safe cutoff, so each part of the rows names its share of the best.
    grid = _grid(points)
    share = math.ceil(FIRST_LOOK * k / grid[0])
    seen = scored(
        _chosen(codes, asked.withColumn("cutoff", F.lit(0.0)), grid, turn, _best(share)))
    cutoffs = (
        top_k_per_group(seen, ["query"], [F.desc("score"), F.col("first")], k).groupBy("query")
        .agg(F.min("score").alias("least"), F.count("*").alias("n"))
        # With fewer rows than that, all of them are neighbours.
        .select("query", F.when(F.col("n") >= k, F.col("least")).otherwise(float("-inf")).alias("cutoff"))
    )
    limits = stored(asked.join(cutoffs, "query"), "cutoffs")
    return scored(_chosen(codes, limits, grid, turn, _reaching))


def nearest(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
    k: int = 20, seed: int = 0,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner products.

    Queries are the rows of ``vectors`` where ``is_query`` holds; candidates are
    all rows without the query's key.  Ties go to the smaller key.  Rows without a
    key and vectors that are NULL, zero, of an unusual size, or hold a NULL or
    non-finite value take no part.  Without usable vectors the result is empty.
    """
    usual = (
        vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
        .orderBy(F.desc("count"), "size").first()
    )
    if usual is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    size = usual["size"]
    members = vectors.where(F.col(key).isNotNull() & usable(F.col(vector), size)).select(
        F.col(key).cast("long").alias("key"), F.coalesce(is_query, F.lit(False)).alias("asked"),
        F.col(vector).alias("vector"))
    points = stored(
        members.groupBy("vector").agg(F.bool_or("asked").alias("asked"), F.min("key").alias("first"))
        .withColumn("row", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    # A query's own row may take one place, so one more of everything is kept.
    best = top_k_per_group(candidates(points, size, k + 1, seed), ["query"],
                           [F.desc("score"), F.col("first")], k + 1).select("query", "row", "score")
    numbered = members.join(points.select("vector", "row"), "vector").select("row", "key", "asked")
    smallest = top_k_per_group(numbered.select("row", "key"), ["row"], [F.col("key")], k + 1)
    nearest_first = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("cost"), "key")))
    answers = (
        top_k_per_group(best.join(smallest.select("row", "key"), "row"), ["query"],
                        [F.desc("score"), F.col("key")], k + 1)
        .groupBy("query").agg(nearest_first.alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["key"] != F.col("query_id")), 1, k)
    return (
        numbered.where("asked").select(F.col("row").alias("query"), F.col("key").alias("query_id"))
        .join(answers, "query")
        .select("query_id", F.posexplode(others).alias("place", "match"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("match.key").alias("vec_id"),
                (-F.col("match.cost")).alias("score"))
    )
