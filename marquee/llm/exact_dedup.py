"""Exact deduplication that shuffles only rows which may have a copy.

Two passes over the texts.  The first counts, for two hash functions, how
many rows fall on each position of a Bloom filter, and keeps the positions
that two or more rows share.  The second tests every row against that filter:
a row with a position of its own has no copy and passes straight through;
only the others are grouped by the SHA-256 of their text.  A chance hit in the
filter costs one shuffled row and never changes the result.

Everything is built-in column expressions.  The filter is broadcast: it holds
at most ``2 * filter_bits / 64`` words, whatever the size of the corpus.  Some
16 bits a row keep chance hits rare; with fewer, more rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import ascii_lower, columns_of, unused, without

FILTER_BITS = 1 << 27
# Copies of one text are dealt over so many keys before they are gathered.
SALTS = 1024


def _positions(text: Column, filter_bits: int) -> list[Column]:
    """A row's position under each hash function; equal texts share both."""
    # lower() maps texts that differ only in A-Z to one string, which is all
    # the filter needs, and is cheaper than the exact normal form.
    folded = F.lower(F.coalesce(text, F.lit("")))
    return [F.pmod(F.xxhash64(F.lit(seed), folded), F.lit(filter_bits)) for seed in (0, 1)]


def repeated_positions(docs: DataFrame, text: str, filter_bits: int) -> DataFrame:
    """The filter: (which hash function, word, bits) of positions that two rows share."""
    first, second = _positions(F.col(text), filter_bits)
    return (
        docs.select(F.posexplode(F.array(first, second)).alias("which", "position"))
        .groupBy("which", "position")
        .count()
        .where("count > 1")
        .groupBy("which", F.shiftright("position", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(position & 63 as int)))").alias("bits"))
    )


def mark_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when identical after lower-casing A-Z; NULL counts as
    empty.  Adds ``keep_id`` (the largest key of the group), ``group_size``,
    ``kept`` (true for exactly one row of each group, also where a key is
    repeated) and ``text_sha256``.  A NULL key is less than any other.
    Columns of these names in ``docs`` are replaced; an empty table gives an
    empty result.
    """
    docs = without(docs, "keep_id", "group_size", "kept", "text_sha256")
    row, salt, top, size = unused(docs, "_row", "_salt", "_top", "_size")
    bits = unused(docs, "_bits0", "_bits1")
    (word,) = unused(docs, "_word")
    columns = columns_of(docs)
    shared = repeated_positions(docs, text, filter_bits)
    first, second = _positions(F.col(text), filter_bits)
    rows = docs.withColumns({row: F.monotonically_increasing_id(), salt: first, top: second})
    for which, position in enumerate((salt, top)):
        words = shared.where(F.col("which") == which).select(
            F.col("word").alias(word), F.col("bits").alias(bits[which])
        )
        rows = rows.join(
            F.broadcast(words), F.shiftright(F.col(position), 6) == F.col(word), "left"
        ).drop(word)
    hit = [
        F.expr(f"coalesce(`{b}` & shiftleft(1L, cast(`{p}` & 63 as int)), 0L) != 0")
        for b, p in zip(bits, (salt, top))
    ]
    digest = F.sha2(ascii_lower(F.col(text)), 256).alias("text_sha256")
    alone = rows.where(~(hit[0] & hit[1])).select(
        *columns,
        F.col(key).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        digest,
    )
    maybe = rows.where(hit[0] & hit[1]).select(
        *columns, row, F.pmod(F.xxhash64(row), F.lit(SALTS)).alias(salt), digest
    )
    best = F.struct(F.col(key).alias("key"), F.col(row).alias("row"))
    whole_group = Window.partitionBy("text_sha256")
    groups = (
        maybe.groupBy("text_sha256", salt)
        .agg(F.count("*").alias(size), F.max(best).alias(top))
        .select(
            "text_sha256",
            salt,
            F.sum(size).over(whole_group).alias(size),
            F.max(top).over(whole_group).alias(top),
        )
    )
    together = maybe.join(groups, ["text_sha256", salt]).select(
        *columns,
        F.col(top)["key"].alias("keep_id"),
        F.col(size).alias("group_size"),
        (F.col(row) == F.col(top)["row"]).alias("kept"),
        "text_sha256",
    )
    return alone.unionByName(together)
