"""Table-agnostic relational building blocks.

Each operator returns a lazy DataFrame made of built-in expressions, so the
optimizer can push filters and prune columns through it.  Rankings use
``row_number`` with a total order (score, then a unique tie-break), which
makes every result deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"

# Upper bound on the rows of a side that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000

# Whether the shuffle files of a query are removed when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column of ``cols`` is set."""
    return df.dropna(subset=list(cols))


def exclude_self_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pairs with different values on the two sides."""
    return df.where(F.col(a) != F.col(b))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; repeated rows each count.  Aggregated map-side first."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def span_by(df: DataFrame, keys: Sequence[str], start: str, end: str,
            first: str = "first", last: str = "last") -> DataFrame:
    """Smallest ``start`` and largest ``end`` per key, in one aggregate."""
    return df.groupBy(*keys).agg(F.min(start).alias(first), F.max(end).alias(last))


def exact_mean(value: Column) -> Column:
    """Unweighted mean as a double, from the exact decimal sum over the count."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Up to ``k`` rows per group, with their 1-based rank in column ``_rank``.

    Filtering ``row_number() <= k`` lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``k`` rows per map task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(RANK, F.row_number().over(window)).where(F.col(RANK) <= k)


def top_one_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order``."""
    return top_k_per_group(df, keys, order, 1).drop(RANK)


def ranked_list(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str
) -> DataFrame:
    """Gather ranked rows into one ordered ``array<struct<fields>>`` per group.

    ``collect_list`` does not keep order, so the rank travels with each item,
    the array is sorted on it, and the rank is then dropped.
    """
    items = F.array_sort(F.collect_list(F.struct(F.col(RANK), *[F.col(f) for f in fields])))
    ordered = F.transform(items, lambda item: F.struct(*[item[f].alias(f) for f in fields]))
    return df.groupBy(*keys).agg(ordered.alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Global top-k: planned as a per-task top-k followed by a final merge."""
    return df.orderBy(*order).limit(k)


def join_all(frames: Iterable[DataFrame], key: str) -> DataFrame:
    """Inner-join frames on one key; a key must be present in every frame."""
    return reduce(lambda left, right: left.join(right, key, "inner"), frames)


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Cuts the lineage, so a lost executor recomputes from the written copy
    rather than from the start of an iterative job.  The rows are held in
    memory (spilling to disk) just while they are written, so the plan runs
    once instead of once for materialising and once more for writing.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and continue from the written copy.

    For the rounds of an iterative job: the shuffle files behind a round go as soon as it
    is written, where they would otherwise stay on the local disks until the driver
    happens to collect its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    row_bound: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it is small.

    ``row_bound`` is an upper bound on the rows of ``small`` that the caller
    computed cheaply (for example, the number of distinct join keys).
    Without one, ``small`` is checkpointed to the shared folder, which fixes
    its content and cuts its lineage, and is then counted.  Within
    ``max_rows`` it is broadcast; beyond it the join falls back to a shuffle
    join, which adaptive execution may still split when a key is skewed.
    """
    if row_bound is None:
        small = checkpointed(small)
        row_bound = small.count()
    if row_bound <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
