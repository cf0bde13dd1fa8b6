"""Mixing sources by temperature.

A source's weight is its share of all bytes raised to an exponent between 0
(all sources alike) and 1 (as they come).  The exponent is found by bisection:
the lowest one at which no source is repeated more often than allowed and, if
asked for, the entropy of the weights is no higher than a target.  The weights
are then realised in blocks: every source is dealt into blocks by a hash of the
document key, each pass over it takes the blocks in an order of its own, and
the last pass ends when the source's byte budget is spent.

Documents are never sorted or gathered by source: windows run over the block
table, at most ``BLOCKS`` rows for a source and pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored, unused, without
from marquee.operators.relational import with_small

BLOCKS = 4096


def text_bytes(text: Column) -> Column:
    """Size of a text in UTF-8, a measure that needs no spaces between words."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def choose_exponent(
    sizes: np.ndarray,
    counts: np.ndarray,
    max_repeats: float,
    budget: float | None = None,
    max_entropy: float | None = None,
) -> float:
    """The lowest exponent in [0, 1] within the limits (1 if none is).

    ``counts[i]`` sources have ``sizes[i]`` bytes each.  Without a budget every
    document is to appear at least once.
    """
    shares = sizes / (sizes * counts).sum()

    def allowed(exponent: float) -> bool:
        weights = shares**exponent
        weights = weights / (weights * counts).sum()
        passes = weights / sizes
        passes = passes / passes.min() if budget is None else passes * budget
        entropy = -(counts * weights * np.log(weights)).sum()
        return passes.max() <= max_repeats and (max_entropy is None or entropy <= max_entropy)

    low, high = 0.0, 1.0
    if allowed(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if allowed(middle) else (middle, high)
    return high


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    max_repeats: float = 2.0,
    budget: float | None = None,
    max_entropy: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mixture: rows of ``docs``, repeated as their source's weight asks.

    Adds ``epoch`` (which pass over the source, from 0) and ``position`` (0 to 1):
    read in order of position, all sources run dry together.  ``budget`` is in
    bytes; without one, the source with the fewest passes is read once in
    full, so no document is left out.  NULL is a source of its own.  A source
    without any text is passed through once.
    """
    docs = without(docs, "epoch", "position")
    name, block = unused(docs, "_source", "_block")
    # A prefix sets the missing source apart from one that is named so.
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    dealt = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS)).cast("int")
    volumes = stored(
        docs.groupBy(named.alias("name"), dealt.alias("block"))
        .agg(F.sum(text_bytes(F.col(text))).alias("bytes")),
        "blocks",
    )
    sizes = stored(volumes.groupBy("name").agg(F.sum("bytes").cast("double").alias("size")), "sizes")
    # Sources of about one size count together, so few rows reach the driver.
    bins = (
        sizes.where("size > 0")
        .groupBy(F.round(F.log2("size") * 256).alias("bin"))
        .agg(F.avg("size").alias("size"), F.count("*").alias("n"))
        .toPandas()
    )
    exponent = (
        choose_exponent(
            bins["size"].to_numpy(), bins["n"].to_numpy(), max_repeats, budget, max_entropy
        )
        if len(bins)
        else 1.0
    )
    raised = F.pow("size", F.lit(exponent))
    total = sizes.where("size > 0").agg(
        F.sum(raised).alias("weight"), F.max(F.col("size") / raised).alias("whole"),
        F.count("*").alias("sources"),
    ).first()
    # bytes to draw from a source = scale * size ** exponent
    scale = budget / total["weight"] if budget is not None and total["weight"] else total["whole"]
    passes = F.when(F.col("size") > 0, raised * F.lit(scale or 1.0) / F.col("size")).otherwise(1.0)

    in_pass = Window.partitionBy("name", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "block"), "block"
    )
    before = F.sum("bytes").over(in_pass) - F.col("bytes")
    plan = (
        # A rounding error must not begin another pass.
        volumes.join(sizes.withColumn("passes", F.round(passes, 9)), "name")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("read", F.col("epoch") + F.when(F.col("size") > 0, before / F.col("size"))
                    .otherwise(0.0))
        # A block is taken if at least half of it lies within the budget.
        .withColumn("half", F.when(F.col("size") > 0, F.col("bytes") / F.col("size") / 2)
                    .otherwise(0.0))
        .where((F.col("read") + F.col("half") <= F.col("passes")))
        .select(F.col("name").alias(name), F.col("block").alias(block), "epoch",
                (F.col("read") / F.col("passes")).alias("position"))
    )
    most = math.ceil(max_repeats) + 1
    return with_small(
        docs.withColumns({name: named, block: dealt}),
        plan,
        [name, block],
        row_bound=(total["sources"] + 1) * BLOCKS * most,
    ).drop(name, block)
