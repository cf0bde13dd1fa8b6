"""Exact join of documents whose word shingles have a high Jaccard similarity.

Jaccard distance (one minus similarity) is a metric.  Pivots therefore cut a
set of documents into Voronoi regions: with documents linked up to distance r,
any partner of a document within r of a pivot lies within 2r of it.  Such
boundary documents are compared with those of the region, documents farther
than r from every pivot with each other.  A task joins a small set of documents
in this way; a large one is dealt in blocks to many tasks.

Nearly all pairs in a corpus are at distance 1, where no pivot can tell them
apart.  So the first regions come from rare shingles: linked documents must
share one of their rarest shingles (as many as a partner may lack, plus one).
Whoever has more shingles of its own than that has no partner at all, which
settles most documents; the others are linked through those shingles, and the
connected parts are the first regions.

Shingles travel packed in binary columns.  A document's links are followed to
components without listing all pairs of a group of copies: pairs already known
to belong together are not compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import columns_of, stored, unused
from marquee.llm.components import connected_components
from marquee.llm.shingles import mixed, overlaps, set_id, shingle_set
from marquee.operators.relational import with_small

PERCENT = 75
# Shingles handled together by one task, and documents of a region joined in one.
TASK_SHINGLES = 4_000_000
REGION_LIMIT = 2_000
PIVOTS = 200
# Sets of at least HALVED shingles are compared on half of the shingle space.
# The chance that such a set has too few shingles there is below 1e-16.  Sets that
# may be linked across that size come in both forms; an odd id marks the half.
HALVED = 300
FILTER_BITS = 1 << 26

PACKED = "part int, nodes binary, counts binary, tokens binary, rarity binary"


def _u64(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64)


def _u32(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def may_lack(size):
    """How many shingles of a set of ``size`` a linked set may be without."""
    return size - (size * PERCENT + 99) // 100


def _packed(part, node, token, rarity=None):
    """Rows of PACKED, one for each part; the inputs hold one entry per token.

    The tokens of a set stand together; ``counts`` says how many (a byte each,
    so a set with more is named again).
    """
    order = np.lexsort((node, part))
    part, node, token = part[order], node[order], token[order].astype(np.uint32)
    rarity = None if rarity is None else rarity[order].astype(np.uint8)
    new_set = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (part[1:] != part[:-1])])
    rank = np.arange(len(node)) - np.repeat(new_set, np.diff(np.append(new_set, len(node))))
    new_part = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    rows = []
    for lo, hi in zip(new_part, [*new_part[1:], len(part)]) if len(part) else ():
        first = lo + np.flatnonzero(rank[lo:hi] % 255 == 0)
        rows.append((
            int(part[lo]), node[first].astype(np.uint64).tobytes(),
            np.diff(np.append(first, hi)).astype(np.uint8).tobytes(), token[lo:hi].tobytes(),
            b"" if rarity is None else rarity[lo:hi].tobytes(),
        ))
    return pd.DataFrame(rows, columns=["part", "nodes", "counts", "tokens", "rarity"])


def _views(shingles: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """(0 or 1, tokens): the whole set, its half, or both, by its size."""
    views = []
    if len(shingles) <= HALVED * 4 // 3 + 1:
        views.append((0, mixed(shingles)))
    if len(shingles) >= HALVED:
        views.append((1, shingles[shingles < 1 << 63] * np.uint64(2)))
    return views


def _spare(shingles: np.ndarray) -> list[int | None]:
    """For each view, how many of its tokens need be shared before a partner is possible."""
    spare: list[int | None] = [None, None]
    for view, tokens in _views(shingles):
        spare[view] = len(tokens) - int(may_lack(len(shingles))) - 1
    return spare


def _members(batches):
    for batch in batches:
        sets = [shingle_set(t) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"].astype("Int64"), "text_id": batch["text_id"],
            "n_shingles": [len(s) for s in sets], "node": [set_id(s) for s in sets],
            "spare": [_spare(s) for s in sets],
        })


def _deal_shingles(parts: int):
    """Every distinct set's shingles, dealt to ``parts`` ranges of the shingle space."""

    def deal(batches):
        seen: set[int] = set()
        for batch in batches:
            nodes, tokens = [], []
            for text in batch["text"]:
                shingles = shingle_set(text)
                node = set_id(shingles)
                if not len(shingles) or node in seen:
                    continue
                seen.add(node)
                for view, own in _views(shingles):
                    nodes.append(node + view)
                    tokens.append(own)
            if not nodes:
                continue
            token = np.concatenate(tokens)
            yield _packed(
                ((token >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32),
                np.repeat(np.array(nodes, np.int64).view(np.uint64), [len(t) for t in tokens]),
                # within its range, a shingle is known by 32 well-mixed bits
                mixed(token) & np.uint64(0xFFFFFFFF),
            )

    return deal


def _unpacked(rows: pd.DataFrame):
    """(distinct nodes, then token and node number of every distinct entry)."""
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8)
    distinct, number = np.unique(_u64(rows["nodes"]), return_inverse=True)
    key = (_u32(rows["tokens"]).astype(np.uint64) << np.uint64(32)) | np.repeat(
        number.astype(np.uint64), counts
    )
    key = np.unique(key)  # a set that several tasks dealt out comes repeatedly
    return (distinct, (key >> np.uint64(32)).astype(np.uint32),
            (key & np.uint64(0xFFFFFFFF)).astype(np.int64))


def _runs(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    return first, np.diff(np.append(first, len(token)))


def _find_shared(parts: int):
    """The shingles of a range that several sets have, dealt out by set."""

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, token, number = _unpacked(rows)
        _, length = _runs(token)
        df = np.repeat(length, length)
        shared = df > 1
        node = nodes[number[shared]]
        # One byte of rarity orders the shingles alike for all sets.
        rarity = np.minimum(255, 8 * np.log2(df[shared]))
        return _packed(
            (node >> np.uint64(1)) % np.uint64(parts), node, token[shared], rarity
        ).assign(origin=int(rows["part"].iloc[0]))

    return find


def _rarest(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The rarest shingles of each set that may have a partner, dealt out by range again.

    A set's own shingles are the rarest of all and lead to nobody, so only as
    many shared ones count as exceed its ``spare``.
    """
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8)
    distinct, number = np.unique(_u64(rows["nodes"]), return_inverse=True)
    entry = np.repeat(number, counts)
    origin = np.repeat(rows["origin"].to_numpy(np.int64), [len(r) for r in rows["rarity"]])
    token, rarity = _u32(rows["tokens"]), np.frombuffer(b"".join(rows["rarity"]), np.uint8)
    known = known.sort_values("node")
    names = known["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    at = order[np.minimum(np.searchsorted(names[order], distinct), len(names) - 1)] if len(
        names) else np.empty(0, int)
    room = np.bincount(entry, minlength=len(distinct)) - known["spare"].to_numpy(np.int64)[at]
    keep = room[entry] > 0
    entry, origin, token, rarity = entry[keep], origin[keep], token[keep], rarity[keep]
    order = np.lexsort((token, origin, rarity, entry))
    entry, origin, token = entry[order], origin[order], token[order]
    start, length = _runs(entry)
    keep = np.arange(len(entry)) - np.repeat(start, length) < room[entry]
    return _packed(origin[keep], distinct[entry[keep]], token[keep])


def _lead(rows: pd.DataFrame) -> pd.DataFrame:
    """Link the sets that share a rare shingle to the smallest of them."""
    nodes, token, number = _unpacked(rows)
    first, length = _runs(token)
    leader = np.repeat(number[first], length)
    pairs = np.unique(np.stack([number, leader], 1)[number != leader], axis=0)
    whole = _signed(nodes) & ~1
    return pd.DataFrame({"a": whole[pairs[:, 0]], "b": whole[pairs[:, 1]]})


def first_regions(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, region) of the sets that may have a partner; partners share a region.

    ``nodes`` has (node, n, spare) for every distinct set.
    """
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shingles = nodes.agg(F.sum("n")).first()[0] or 0
    parts = max(width, math.ceil(n_shingles / TASK_SHINGLES))
    views = nodes.select("node", F.posexplode("spare").alias("view", "spare")).select(
        F.shiftrightunsigned("node", 1).alias("half"), (F.col("node") + F.col("view")).alias("node"),
        "spare",
    ).where("spare IS NOT NULL").select(
        (F.col("half") % parts).cast("int").alias("part"), "node", "spare")
    shared = (
        docs.select("text").mapInPandas(_deal_shingles(parts), PACKED)
        .groupBy("part").applyInPandas(_find_shared(parts), f"{PACKED}, origin int")
    )
    links = (
        shared.groupBy("part").cogroup(views.groupBy("part")).applyInPandas(_rarest, PACKED)
        .groupBy("part").applyInPandas(_lead, "a long, b long")
        .distinct()
    )
    return connected_components(links).withColumnRenamed("component", "region")


def _filter_words(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has every node's bit set."""
    position = F.pmod(F.col("node"), F.lit(FILTER_BITS))
    words = (
        nodes.groupBy(F.shiftright(position, 6).alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(node, {FILTER_BITS}) & 63 as int)))")
             .alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[words["word"]] = words["bits"]
    return bitmap


def region_sets(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """(region, node, shingles) for every node of ``regions``."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_filter_words(regions))

    def wanted(batches):
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                node = set_id(shingles)
                at = node % FILTER_BITS
                if node not in seen and (int(bitmap.value[at >> 6]) >> (at & 63)) & 1:
                    seen.add(node)
                    rows.append((node, shingles.tobytes()))
            yield pd.DataFrame(rows, columns=["node", "shingles"])

    sets = docs.select("text").mapInPandas(wanted, "node long, shingles binary")
    return sets.join(regions, "node").select("region", "node", "shingles")


class Joined:
    """Documents of one region and what is known of their links."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.size = np.array([len(s) for s in sets], np.int64)
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def link(self, a: int, b: int) -> None:
        if self.group[a] != self.group[b]:
            self.links.append((a, b))
            self.group[self.group == self.group[a]] = self.group[b]

    def similarity(self, members: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shared and united shingles of each member with each pivot."""
        shared = overlaps([self.sets[i] for i in members], [self.sets[i] for i in pivots])
        return shared, self.size[members][:, None] + self.size[pivots][None, :] - shared


def join_region(sets: list[np.ndarray], smallest: int = 64) -> list[tuple[int, int]]:
    """Links that connect just the sets which the links of the region connect."""
    known = Joined(sets)
    waiting = [np.arange(len(sets))]
    while waiting:
        members = waiting.pop()
        if len(members) < 2 or (known.group[members] == known.group[members[0]]).all():
            continue
        small = len(members) <= smallest
        pivots = members if small else members[:: max(1, len(members) // math.isqrt(len(members)))]
        shared, united = known.similarity(members, pivots)
        near = 100 * shared >= PERCENT * united
        for i, j in zip(*np.nonzero(near)):
            known.link(members[i], pivots[j])
        if small:
            continue
        # Within 2r of a pivot: similarity of at least 1 - 2r.
        window = 100 * shared >= (2 * PERCENT - 100) * united
        home = np.where(near.any(1), np.argmax(shared / united, 1), -1)
        is_pivot = np.isin(members, pivots)
        regions = [members[(home < 0) & ~is_pivot]]
        for j, pivot in enumerate(pivots):
            visitor = window[:, j] & (known.group[members] != known.group[pivot]) & ~is_pivot
            if visitor.any():
                regions.append(members[visitor | ((home == j) & ~is_pivot)])
        if sum(map(len, regions)) > 2 * len(members):
            # The regions overlap too much to be worth it: compare in blocks.
            rest = members[~is_pivot]
            for lo in range(0, len(rest), smallest):
                block = rest[lo : lo + smallest]
                shared, united = known.similarity(rest[lo:], block)
                for i, j in zip(*np.nonzero(100 * shared >= PERCENT * united)):
                    known.link(rest[lo + i], block[j])
            continue
        waiting += regions
    return known.links


def _join_small(rows: pd.DataFrame) -> pd.DataFrame:
    links = []
    for _, region in rows.drop_duplicates("node").groupby("region"):
        nodes = region["node"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in region["shingles"]]
        links += [(nodes[a], nodes[b]) for a, b in join_region(sets)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _meet_pivots(members: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
    """One share of a large region against its pivots.

    ``homed``: the set is linked to a pivot; ``visits``: it is within twice the
    link's distance of one, as is every partner of a homed set.
    """
    columns = ["node", "linked", "homed", "visits"]
    rows: list[tuple] = []
    if len(members) and len(pivots):
        pivots = pivots.drop_duplicates("node").sort_values("node")
        members = members.drop_duplicates("node")
        names = pivots["node"].to_numpy()
        known = Joined([np.frombuffer(s, np.uint64)
                        for s in [*pivots["shingles"], *members["shingles"]]])
        centre = np.arange(len(pivots))
        shared, united = known.similarity(np.arange(len(known.sets)), centre)
        near = 100 * shared >= PERCENT * united
        window = (100 * shared >= (2 * PERCENT - 100) * united).any(1)
        for i, j in zip(*np.nonzero(near[: len(pivots)])):
            known.link(i, j)
        rows += [(names[a], names[b], True, True) for a, b in known.links]
        for i, node in enumerate(members["node"], len(pivots)):
            linked = np.flatnonzero(near[i])
            # one link into each group of pivots says it all
            _, one = np.unique(known.group[linked], return_index=True)
            rows += [(node, names[j], True, True) for j in linked[one]]
            if not len(linked):
                rows.append((node, node, False, bool(window[i])))
    else:
        rows += [(node, node, False, True) for node in members["node"]]
    return pd.DataFrame(rows, columns=columns).astype(
        {"node": "int64", "linked": "int64", "homed": bool, "visits": bool})


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the ``seeking`` sets of a task and its others, where not yet connected."""
    links = []
    seeking, others = rows[rows["seeking"]], rows[~rows["seeking"]]
    for left, right in (
        (seeking[seeking["visits"]], others[others["homed"]]),
        (seeking[~seeking["homed"]], others[~others["homed"]]),
    ):
        sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in (left, right)]
        size = [np.array([len(s) for s in side], np.int64) for side in sets]
        shared = overlaps(*sets)
        near = 100 * shared >= PERCENT * (size[0][:, None] + size[1][None, :] - shared)
        i, j = np.nonzero(near)
        found = pd.DataFrame({
            "a": left["node"].to_numpy()[i], "b": right["node"].to_numpy()[j],
            "from": left["part"].to_numpy()[i], "to": right["part"].to_numpy()[j],
        })
        # one link between two connected parts says it all
        links.append(found[found["from"] != found["to"]].drop_duplicates(["from", "to"])[["a", "b"]])
    return pd.concat(links).astype("int64")


def _join_large(members: DataFrame, limit: int, n_pivots: int) -> DataFrame:
    """Links of regions that are too large for one task; ``n`` is the size of a row's region.

    Links to pivots connect most of a large region.  What lies outside its
    largest connected part is then compared with all of the region, block by block.
    """
    members = stored(
        members.dropDuplicates(["region", "node"]).withColumn("draw", F.xxhash64("region", "node")),
        "large-regions",
    )
    shares = F.ceil(F.col("n") * 4 / limit).cast("int")
    # Written, the pivots are a table of their own, not the members under the same names.
    pivots = stored(members.where(F.pmod("draw", F.col("n")) < n_pivots), "pivots")
    met = stored(
        members.withColumn("share", F.pmod(F.xxhash64("draw"), shares).cast("int"))
        .groupBy("region", "share")
        .cogroup(
            pivots.withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
            .groupBy("region", "share")
        )
        .applyInPandas(_meet_pivots, "node long, linked long, homed boolean, visits boolean"),
        "met-pivots",
    )
    links = met.where("node != linked").select(F.col("node").alias("a"), F.col("linked").alias("b"))
    parts = connected_components(links).withColumnRenamed("component", "part")
    place = met.groupBy("node").agg(F.max("homed").alias("homed"), F.max("visits").alias("visits"))
    placed = stored(
        members.join(place, "node").join(parts, "node", "left")
        .withColumn("part", F.coalesce("part", "node")),
        "placed",
    )
    largest = (
        placed.where("homed").groupBy("region", "part").count()
        .groupBy("region").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    )
    outside = ~F.col("part").eqNullSafe(F.col("largest"))
    placed = placed.join(largest, "region", "left").withColumn("outside", outside)
    blocks = placed.groupBy("region").agg(
        F.ceil(F.count_if("outside") * 4 / limit).cast("int").alias("blocks"))
    placed = stored(placed.join(blocks, "region").where("blocks > 0"), "outside-parts")
    columns = ["region", "block", "share", "node", "shingles", "part", "homed", "visits", "seeking"]
    every_share = F.explode(F.sequence(F.lit(0), shares - 1))
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    seeking = placed.where("outside").withColumns({
        "block": F.pmod(F.xxhash64("draw"), "blocks").cast("int"), "seeking": F.lit(True),
    }).withColumn("share", every_share)
    others = placed.withColumns({
        "share": F.pmod(F.xxhash64("draw"), shares).cast("int"), "seeking": F.lit(False),
    }).withColumn("block", every_block)
    found = (
        seeking.select(*columns).union(others.select(*columns))
        .groupBy("region", "block", "share").applyInPandas(_compare, "a long, b long")
    )
    return links.union(found)


def join_regions(sets: DataFrame, limit: int = REGION_LIMIT, n_pivots: int = PIVOTS) -> DataFrame:
    """Links (a, b) that connect the sets of each region as its true links do.

    Regions of up to ``limit`` sets are joined in one task each, larger ones in many.
    """
    sets = stored(sets, "region-sets")
    width = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = stored(sets.groupBy("region").agg(F.count("*").alias("n")), "region-sizes")
    large = sizes.where(F.col("n") > limit)
    found = (
        sets.join(large, "region", "left_anti")
        .withColumn("task", F.pmod(F.xxhash64("region"), F.lit(width * 4)))
        .groupBy("task").applyInPandas(_join_small, "a long, b long")
    )
    if large.isEmpty():
        return found
    return found.union(_join_large(sets.join(large, "region"), limit, n_pivots))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_id, n_shingles, component_id), one row for each row of ``docs``.

    Two documents are linked when their sets of distinct five-word shingles
    (A-Z lower-cased; a shorter text is one shingle) have a Jaccard similarity
    of at least 0.75.  ``component_id`` is the smallest key reachable by links,
    the document's own included; ``text_id`` is a hash of the text, which tells
    rows of a repeated key apart.  Texts without words have no shingles and no
    links.  A NULL key counts as larger than any other; an empty table gives an
    empty result.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    members = stored(
        docs.withColumn("text_id", F.xxhash64("text"))
        .mapInPandas(_members, "doc_id long, text_id long, n_shingles long, node long, "
                     "spare array<long>"),
        "members",
    )
    by_node = stored(
        members.where("n_shingles > 0").groupBy("node")
        .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"),
             F.first("spare").alias("spare")),
        "nodes",
    )
    regions = first_regions(docs, by_node)
    components = connected_components(join_regions(region_sets(docs, regions)))
    smallest = stored(
        by_node.join(components, "node").groupBy("component").agg(F.min("first").alias("smallest")),
        "component-ids",
    )
    named = stored(
        by_node.join(components, "node", "left").join(smallest, "component", "left")
        .select("node", F.coalesce("smallest", "first").alias("named")),
        "named-nodes",
    )
    return members.join(named, "node", "left").select(
        "doc_id", "text_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("named")).otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the smallest key stays.

    Rows without words all stay, as do all rows of the text that leads its
    component; NULL keys go if their component has another key.
    """
    found = near_duplicates(docs, key, text)
    names = unused(docs, "_key", "_null", "_text")
    number, missing, content = names
    dropped = (
        found.where(~F.col("component_id").eqNullSafe(F.col("doc_id")))
        .select(F.coalesce("doc_id", F.lit(-1)).alias(number), F.isnull("doc_id").alias(missing),
                F.col("text_id").alias(content))
        .distinct()
    )
    keyed = docs.withColumns({
        number: F.coalesce(F.col(key).cast("long"), F.lit(-1)), missing: F.isnull(F.col(key)),
        content: F.xxhash64(F.col(text)),
    })
    return with_small(keyed, dropped, names, "left_anti").select(*columns_of(docs))
