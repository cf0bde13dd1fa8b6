"""Co-star traversals against plain Python breadth-first search and union-find."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from marquee import jobs
from marquee.operators import graph
from marquee.operators.graph import co_star_components, co_star_hops
from marquee.operators.people import acting_credits


def _adjacency(credit_rows):
    cast = defaultdict(set)
    for tconst, nconst in credit_rows:
        cast[tconst].add(nconst)
    adj = defaultdict(set)
    people = set()
    for members in cast.values():
        people |= members
        for a in members:
            adj[a] |= members - {a}
    return adj, people


def _bfs(adj, source):
    dist = {source: 0}
    queue = deque([source])
    while queue:
        a = queue.popleft()
        for b in adj[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                queue.append(b)
    return dist


def _components(adj, people):
    label = {}
    for p in sorted(people):
        if p in label:
            continue
        for q in _bfs(adj, p):
            label[q] = p
    return label


@pytest.fixture(scope="module")
def small_credits(spark):
    # Made-up credits: a chain t1-t2-t3, a separate pair, a loner, a repeat.
    rows = [
        ("t1", 1, "a", "actor"), ("t1", 2, "b", "actress"), ("t1", 3, "b", "self"),
        ("t2", 1, "b", "actor"), ("t2", 2, "c", "actor"),
        ("t3", 1, "c", "self"), ("t3", 2, "d", "actor"), ("t3", 3, "x", "director"),
        ("t4", 1, "e", "actor"), ("t4", 2, "f", "actor"),
        ("t5", 1, "g", "actor"),
    ]
    df = spark.createDataFrame(rows, "tconst string, ordering int, nconst string, category string")
    return acting_credits(df)


def test_hops_on_small_graph(small_credits):
    got = {r.nconst: r.hops for r in co_star_hops(small_credits, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert co_star_hops(small_credits, "nobody").count() == 0


def test_hops_leave_what_they_reached_out_of_later_rounds(spark, small_credits, scratch, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(graph, "fresh_folder", lambda *_: f"{scratch}/hops")
    got = {r.nconst: r.hops for r in co_star_hops(small_credits, "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3}
    (last,) = (scratch / "hops" / "memberships").iterdir()
    left = spark.read.parquet(str(last)).where("reached IS NULL").collect()
    assert {r.tconst for r in left} == {"t4", "t5"}


def test_components_on_small_graph(small_credits):
    got = {r.nconst: r.component for r in co_star_components(small_credits).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}


def test_graph_queries_match_python(spark, data_root):
    folder = str(data_root / "sf0.001")
    credit_rows = [(r.tconst, r.nconst) for r in jobs.acting_credits(spark, folder).collect()]
    adj, people = _adjacency(credit_rows)
    hops = {r.nconst: r.hops for r in jobs.co_star_hops(spark, folder).collect()}
    source = next(n for n, h in hops.items() if h == 0)
    assert hops == _bfs(adj, source)
    comps = {r.nconst: r.component for r in jobs.co_star_components(spark, folder).collect()}
    assert comps == _components(adj, people)


def test_components_on_long_chains(spark):
    # Made-up credits: two chains of 30 people, each link one shared title,
    # with ids chosen so the smallest id sits mid-chain in one and at the
    # far end of the other, plus a title that joins a third chain to both
    # ends of the second.
    rows = []
    chain_a = [f"a{(i * 7) % 30:02d}" for i in range(30)]
    chain_b = [f"b{29 - i:02d}" for i in range(30)]
    chain_c = [f"c{i:02d}" for i in range(10)]
    for name, chain in (("ta", chain_a), ("tb", chain_b), ("tc", chain_c)):
        for i in range(len(chain) - 1):
            rows.append((f"{name}{i:02d}", 1, chain[i], "actor"))
            rows.append((f"{name}{i:02d}", 2, chain[i + 1], "actress"))
    rows += [("tx", 1, "b00", "self"), ("tx", 2, "c09", "actor"), ("tx", 3, "b29", "self")]
    df = spark.createDataFrame(rows, "tconst string, ordering int, nconst string, category string")
    credits = acting_credits(df)
    adj, people = _adjacency([(r.tconst, r.nconst) for r in credits.collect()])
    got = {r.nconst: r.component for r in co_star_components(credits).collect()}
    assert got == _components(adj, people)
    assert set(got.values()) == {"a00", "b00"}


def test_a_round_of_components_leaves_half_of_the_people(spark, monkeypatch, scratch):
    # Made up: a chain of 200 people, each pair of neighbours on a title of their own.
    monkeypatch.setattr(graph, "fresh_folder", lambda spark, label: f"{scratch}/{label}")
    credits = spark.createDataFrame(
        [(f"t{i}", f"n{i + j:03d}") for i in range(199) for j in (0, 1)], "tconst string, nconst string")
    assert {r.component for r in co_star_components(credits).collect()} == {"n000"}
    left = [spark.read.parquet(f"{scratch}/co-star-components/edges/{n}").select("person").distinct().count()
            for n in (0, 1)]
    assert left[0] == 200 and left[1] <= 100
