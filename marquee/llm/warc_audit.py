"""Fixity audit of web archives: finding damaged records by Merkle trees.

A replica's archive is hashed as a tree: records by their bytes, then ranges
of offsets by the hashes within them, each level's ranges ``FANOUT`` times as
wide, up to one root for an archive.  Two replicas are compared from the
roots down.  Only ranges whose hashes differ are descended into, so comparing
replicas costs next to nothing where they agree.

The hashes of the records are kept (they are small); the texts are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored

LEAF_BYTES = 1 << 16
FANOUT = 16


def warc_record(uri: Column, date: Column, payload: Column, kind: str = "resource") -> Column:
    """A WARC/1.1 record as bytes; the payload is text, NULL counts as empty."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
        F.lit("\r\nWARC-Date: "), F.coalesce(date, F.lit("")),
        F.lit("\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(body, 256),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of every archive's tree, from the records up to the roots.

    ``records`` has (archive, offset, record).  A level has (archive, range,
    hash); at level 0 the range is the record's offset.  Records that share an
    offset are hashed together, in the order of their hashes.
    """
    leaves = stored(
        records.groupBy("archive", F.col("offset").cast("long").alias("range"))
        .agg(F.sort_array(F.collect_list(F.sha2(F.coalesce("record", F.lit(b"")), 256)))
             .alias("hashes"))
        .select("archive", "range", F.array_join("hashes", "").alias("hash")),
        "record-hashes",
    )
    levels = [leaves]
    last = leaves.agg(F.max("range")).first()[0] or 0
    width = LEAF_BYTES
    while True:
        below = levels[-1]
        step = LEAF_BYTES if len(levels) == 1 else FANOUT
        levels.append(stored(
            below.groupBy("archive", F.expr(f"`range` div {step}").alias("above"))
            .agg(F.array_sort(F.collect_list(F.struct("range", "hash"))).alias("parts"))
            .select("archive", F.col("above").alias("range"),
                    # The ranges count too: a record that moved is a difference.
                    F.sha2(F.to_json("parts"), 256).alias("hash")),
            "range-hashes",
        ))
        if last < width:
            return levels
        width *= FANOUT


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """(archive, range, hash, other_hash) where two levels differ; NULL where one has nothing."""
    other = other.withColumnRenamed("hash", "other_hash")
    return one.join(other, ["archive", "range"], "full").where(
        ~F.col("hash").eqNullSafe(F.col("other_hash"))
    )


def audit(replica: DataFrame, master: DataFrame) -> DataFrame:
    """The records in which two replicas differ.

    Both have (archive, offset, record).  Returns (archive, offset, problem,
    hash, master_hash); ``problem`` is ``changed``, ``missing`` (from the
    replica) or ``surplus``.  Archives that one side lacks come out record by
    record.  Equal replicas give an empty result.  A NULL record counts as
    empty; rows with a NULL archive or offset are left out.
    """
    named = "archive IS NOT NULL AND offset IS NOT NULL"
    mine, masters = hash_tree(replica.where(named)), hash_tree(master.where(named))
    while len(mine) != len(masters):  # the shorter tree gets ranges as wide as the other's
        shorter = min(mine, masters, key=len)
        top = shorter[-1]
        shorter.append(
            top.groupBy("archive", F.expr(f"`range` div {FANOUT}").alias("above"))
            .agg(F.array_sort(F.collect_list(F.struct("range", "hash"))).alias("parts"))
            .select("archive", F.col("above").alias("range"),
                    F.sha2(F.to_json("parts"), 256).alias("hash"))
        )
    found = _differing(mine[-1], masters[-1])
    for level in range(len(mine) - 2, -1, -1):
        step = LEAF_BYTES if level == 0 else FANOUT
        suspects = found.select("archive", F.col("range").alias("above"))

        def under(side: DataFrame) -> DataFrame:
            return side.withColumn("above", F.expr(f"`range` div {step}")).join(
                suspects, ["archive", "above"], "left_semi").drop("above")

        found = stored(_differing(under(mine[level]), under(masters[level])), "differences")
    problem = F.when(F.col("hash").isNull(), "missing").when(
        F.col("other_hash").isNull(), "surplus").otherwise("changed")
    return found.select(
        "archive", F.col("range").alias("offset"), problem.alias("problem"), "hash",
        F.col("other_hash").alias("master_hash"),
    )
