"""The conversation trie against one built from every prefix.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from marquee.llm.prefix_trie import prefix_trie, sequences

SCHEMA = "conv_id long, turn long, role string, text string, path string, shard int"


def _by_brute_force(rows):
    """Nodes as (conv_id, depth, parent, members, children, leaves, saved, digest)."""
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in said.items()}
    members = defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    found = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        found.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def _nodes(spark, rows):
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie(sequences(turns)).collect()), key=str)


def test_every_node_of_many_shards(spark):
    rng = random.Random(1)
    rows = []
    for conv in range(300):
        # Most open alike, a third are copies, and one is longer than a padded matrix is wide.
        n = 70 if conv == 7 else rng.choice([1, 2, 3, 5, 20])
        texts = ["hello"] + (["same"] * n if conv % 3 else [rng.choice("abc") for _ in range(n)])
        rows += [(conv, i, "user", t * (i + 1)) for i, t in enumerate(texts)]
    assert _nodes(spark, rows) == _by_brute_force(rows)


def test_odd_turns(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", "é漢\U0001f600"), (1, 0, "user", "a"), (2, None, "", ""),
        (2, 0, "user", "a"), (2, 0, "user", "é漢\U0001f600"), (3, 5, "user", ""), (3, 5, "user", ""),
        (None, 1, "user", "no conversation"), (-70000, 1, "user", "x" * 9000), (70000, 1, "user", "x" * 9000),
    ]
    assert _nodes(spark, rows) == _by_brute_force(rows)
    assert _nodes(spark, []) == []


def test_conversations_without_turns_end_at_the_root(spark):
    empty = spark.createDataFrame(
        [(9, []), (10, [])], "conv_id long, turns array<struct<a:long,b:long,length:long>>")
    digest = hashlib.sha256(b"9,10").hexdigest()
    assert [tuple(r) for r in prefix_trie(empty).collect()] == [(9, 0, None, 2, 0, 1, 0, digest)]
