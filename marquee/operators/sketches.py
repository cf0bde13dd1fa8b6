"""Bounded-memory estimates of heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items each frequent-items sketch tracks.  The count error of a sketch is
# at most a few times (rows seen / items tracked), so this keeps the error
# of the heaviest performers' counts well under one percent.
TOP_K_TRACKED = 200_000
# Tasks that merge the scan's sketches before the last one merges theirs.
MERGING_TASKS = 100


def approx_top_actors(credits: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Estimated ``k`` most-credited performers from one pass of frequent-items sketches.

    Each task builds a fixed-size sketch of the ids it reads; sketches are
    merged in two steps, never the rows, so memory does not grow with the data
    and no task merges the sketches of all others.
    """
    merged = credits.groupBy((F.spark_partition_id() % MERGING_TASKS).alias("task")).agg(
        F.expr(f"approx_top_k_accumulate(nconst, {int(tracked)})").alias("sketch")
    )
    top = merged.agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {int(tracked)}), {int(k)})")
        .alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("nconst"), F.col("t.count").cast("double").alias("n_titles_est")
    )
