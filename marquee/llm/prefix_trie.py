"""The prefix trie of conversations, with totals for every node.

Conversations become sequences of turn ids, and equal sequences are joined.  They
are dealt in order, so that each shard holds a range of them.  A shard sorts its
sequences as padded matrices of turn ids.  Comparing each row with the one before
it marks the columns that changed; accumulated from left to right, the marks show
where the nodes of every depth start, and one reduction per depth adds them up.

A node that reaches beyond a shard is in the path of the shard's neighbours: the
last sequence before it and the first one behind it take part without weight.  So
every node starts once, all totals can be added, and the parts of such boundary
nodes are combined by a digest of their path.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.operators.relational import with_small

# Numbers that stand for a turn: two hashes of role and text, and the text's length.
WIDE = 3
# Turns of a shard, about, and columns of a padded matrix.
SHARD_TURNS = 1_000_000
COLUMNS = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
NONE = np.iinfo(np.int64).max

ENDED = "ids array<long>, n_convs long, first long, ends string"
PARTS = (
    "path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def sequences(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
              role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turns): the ids of each conversation's turns in order.

    Turns without a number come first; turns of one number are in the order of
    role and text.  A NULL role or text counts as empty.  An id is a struct
    (a, b, length).  The ids of one conversation must fit a task's memory; its
    texts need not.
    """
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turn_id = F.struct(
        F.row_number().over(order).alias("place"), F.xxhash64("role", "text").alias("a"),
        F.xxhash64("text", F.lit(1), "role").alias("b"),
        F.char_length("text").cast("long").alias("length"),
    )
    return said.select("conv_id", turn_id.alias("id")).groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("id")),
                    lambda t: F.struct(t["a"], t["b"], t["length"])).alias("turns"))


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins the pieces of equal sequences, which come one after the other."""
    columns = ["ids", "n_convs", "first", "ends"]
    now = digest = None
    n = first = 0
    for batch in batches:
        done = []
        for ids, piece, count, least in zip(batch["ids"], batch["piece"], batch["n"], batch["first"]):
            if now is not None and np.array_equal(now, ids):
                digest.update(b",")
            else:
                if now is not None:
                    done.append((now, n, first, digest.hexdigest()))
                now, n, first, digest = ids, 0, least, hashlib.sha256()
            digest.update(piece.encode())
            n += count
        yield pd.DataFrame(done, columns=columns)
    if now is not None:
        yield pd.DataFrame([(now, n, first, digest.hexdigest())], columns=columns)


def distinct_sequences(found: DataFrame) -> DataFrame:
    """(ids, n_convs, first, ends, shard) from (conv_id, turns), in order of ``ids``.

    ``ends`` is the SHA-256 of the sorted, comma-joined ids of a sequence's
    conversations.  These are joined in pieces of at most 65,536 ids, so a
    sequence that very many conversations share is no long list anywhere.
    """
    flat = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"], t["length"])))
    pieces = stored(
        found.groupBy(flat.alias("ids"), F.shiftright("conv_id", 16).alias("range")).agg(
            F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("piece"),
            F.count("*").alias("n"), F.min("conv_id").alias("first"),
        ),
        "sequences",
    )
    turns = pieces.agg(F.sum(F.size("ids") / WIDE)).first()[0] or 0
    slots = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(slots, math.ceil(turns / SHARD_TURNS))
    return stored(
        pieces.repartitionByRange(shards, "ids").sortWithinPartitions("ids", "range")
        .mapInPandas(_hash_ends, ENDED).withColumn("shard", F.spark_partition_id()),
        "distinct-sequences",
    )


class Rows:
    """Sequences of one shard, of which a padded matrix shows some columns at a time."""

    def __init__(self, ids: pa.Array):
        self.flat = ids.flatten().to_numpy().reshape(-1, WIDE)
        self.length = ids.value_lengths().to_numpy().astype(np.int64) // WIDE
        self.start = np.cumsum(self.length) - self.length
        self.deepest = int(self.length.max(initial=0))

    def padded(self, rows: np.ndarray, lo: int) -> tuple[np.ndarray, np.ndarray]:
        """The turns of ``rows`` from depth ``lo`` on: ids, and which are real."""
        columns = lo + np.arange(COLUMNS)
        real = columns < self.length[rows, None]
        at = np.where(real, self.start[rows, None] + columns, 0)
        return np.where(real[:, :, None], self.flat[at], 0), real

    def order(self) -> np.ndarray:
        """The rows sorted by their turns, shorter ones first: the last columns first."""
        order = np.arange(len(self.length))
        for lo in reversed(range(0, self.deepest, COLUMNS)):
            deep = self.length[order] > lo
            rows = order[deep]
            ids, real = self.padded(rows, lo)
            keys = np.concatenate([real[:, :, None], ids], axis=2).reshape(len(rows), -1)
            order = np.concatenate([order[~deep], rows[np.lexsort(keys.T[::-1])]])
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """For each row in ``order``, how many first turns it shares with the row before."""
        shared = np.zeros(len(order), np.int64)
        same = np.arange(1, len(order))
        for lo in range(0, self.deepest, COLUMNS):
            here, real = self.padded(order[same], lo)
            before, _ = self.padded(order[same - 1], lo)
            both = real & (lo + np.arange(COLUMNS) < self.length[order[same - 1], None])
            changed = np.logical_or.accumulate(~both | (here != before).any(axis=2), axis=1)
            shared[same] += (~changed).sum(axis=1)
            same = same[~changed[:, -1]]
            if not len(same):
                break
        return shared


def _paths(rows: Rows, row: int) -> list[bytes]:
    """Digests of a row's first 0, 1, 2, ... turns."""
    digest = hashlib.blake2b(digest_size=16)
    found = [digest.digest()]
    for turn in rows.flat[rows.start[row] : rows.start[row] + rows.length[row]]:
        digest.update(turn.tobytes())
        found.append(digest.digest())
    return found


def _nodes(own: pa.Table, neighbours: pa.Table) -> pa.Table:
    """Every node of a shard.  Nodes with a neighbour in them have a ``path``."""
    n_own = own.num_rows
    rows = Rows(pa.concat_arrays(
        [c for t in (own, neighbours) if t.num_rows for c in t.column("ids").chunks]))
    order = rows.order()
    shared, length = rows.shared(order), rows.length[order]
    mine = order < n_own
    guests = np.flatnonzero(~mine)
    extra = len(order) - n_own
    weight = np.r_[own.column("n_convs").to_numpy(), np.zeros(extra, np.int64)][order]
    first = np.r_[own.column("first").to_numpy(), np.full(extra, NONE)][order]
    # A sequence is a leaf unless the one behind it goes on from there.
    leaf = mine & (np.r_[shared[1:], -1] < length)
    ends = own.column("ends").to_pylist()
    # Text from a depth on, and in the nodes that a row starts.
    lengths = np.r_[rows.flat[:, -1], 0]
    behind = np.r_[0, np.cumsum(lengths)]
    start, end = rows.start[order], rows.start[order] + length
    begun = np.where(mine, behind[end] - behind[start + np.minimum(shared, length)], 0)
    paths = {int(g): _paths(rows, order[g]) for g in guests}

    parts: list[pa.Table] = []
    node = np.zeros(len(order), np.int64)
    parent_conv = parent_path = None
    for depth in range(rows.deepest + 1):
        here = np.flatnonzero(length >= depth)
        new = shared[here] < depth
        new[0] = True
        cuts = np.flatnonzero(new)
        deeper = behind[end[here]] - behind[start[here] + max(depth - 1, 0)]
        # The row that starts a node starts all its deeper ones too.
        started = np.where(mine[here] & (shared[here] < depth), deeper, begun[here])
        members = np.add.reduceat(weight[here], cuts)
        conv = np.minimum.reduceat(first[here], cuts)
        children = mine[here] & (shared[here] <= depth) & (length[here] > depth)
        path = np.full(len(cuts), None, object)
        group = np.cumsum(new) - 1
        for at in guests[length[guests] >= depth]:
            path[group[np.searchsorted(here, at)]] = paths[int(at)][depth]
        top = here[cuts]
        ending = (length[top] == depth) & mine[top]
        columns = {
            "path": path,
            "parent_path": parent_path[node[top]] if depth else np.full(len(cuts), None, object),
            "conv_id": conv,
            "depth": np.full(len(cuts), depth),
            "parent_conv_id": parent_conv[node[top]] if depth else np.full(len(cuts), NONE),
            "n_convs": members,
            "n_children": np.add.reduceat(children.astype(np.int64), cuts),
            "n_leaves": np.add.reduceat(leaf[here].astype(np.int64), cuts),
            "saved_tokens": np.add.reduceat(weight[here] * deeper - started, cuts),
            "ends_sha256": np.array([ends[order[t]] if e else None for t, e in zip(top, ending)], object),
        }
        kept = members > 0
        arrays = {}
        for name, values in columns.items():
            values = values[kept]
            missing = values == NONE if name == "parent_conv_id" else None
            arrays[name] = pa.array(values, {"path": pa.binary(), "parent_path": pa.binary(),
                                             "ends_sha256": pa.string()}.get(name, pa.int64()), mask=missing)
        parts.append(pa.table(arrays))
        node[here], parent_conv, parent_path = group, conv, path
    return pa.concat_tables(parts)


def prefix_trie(found: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns of ``found`` (conv_id, turns).

    A node is named by ``conv_id``, its smallest member, and ``depth``; the root has
    depth 0 and no parent.  ``n_convs`` counts members, ``n_children`` and
    ``n_leaves`` the nodes below, ``saved_tokens`` the characters that sharing the
    node's subtree saves, and ``ends_sha256`` stands for the members that end at
    the node.  Conversations without turns are members of the root.  Without
    conversations there are no nodes.
    """
    distinct = distinct_sequences(found)
    # One row for each shard, so a single task can put them in order.
    by_shard = Window.orderBy("shard")
    neighbours = (
        distinct.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high"))
        .select("shard", F.array(
            F.lag("high").over(by_shard), F.lead("low").over(by_shard)).alias("ids"))
        .select("shard", F.explode("ids").alias("ids"))
        .where("ids IS NOT NULL")
    )
    parts = stored(
        distinct.groupBy("shard").cogroup(neighbours.groupBy("shard")).applyInArrow(_nodes, PARTS),
        "trie-parts",
    )
    boundary = stored(
        parts.where("path IS NOT NULL").groupBy("path").agg(
            F.first("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.max("ends_sha256").alias("ends_sha256"),
        ),
        "boundary-nodes",
    )
    nodes = parts.where("path IS NULL").unionByName(boundary)
    parents = boundary.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("known"))
    return with_small(nodes, parents, "parent_path", "left", row_bound=boundary.count()).select(
        "conv_id", "depth", F.coalesce("known", "parent_conv_id").alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
