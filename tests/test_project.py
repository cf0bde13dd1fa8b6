"""The job from dump lines to profiles, comparing deliveries, and influence."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from marquee.catalog import load_catalogue
from marquee.operators.snapshots import snapshot_changes
from marquee.plans.project import dumps_to_profiles, load_repaired, parsed_tables

LINES = "dump string, file_no int, line_no long, line string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def lines(spark):
    """Made-up dumps: ids that come twice, in one file or two, and faulty lines."""
    found = {
        "basics": [
            [r"id", "tt1\tmovie\tFirst\tFirst\t0\t1990\t\\N\t90\tDrama", "",
             "tt2\tmovie\tSecond\tSecond\t0\t2001\t\\N\t90\tDrama,Comedy",
             "tt1\tmovie\tLater\tLater\t0\t1995\t\\N\t90\tDrama"],
            ["id", "tt2\tmovie\tLast\tLast\t0\t2011\t\\N\tabc\tDrama", "\\N\tmovie\tNone", "TT1\tshort"],
        ],
        "ratings": [["id", "tt1\t9.0\t10", "tt2\t5.0\t10"], ["id", "tt1\t7.04\t11", "\\N\t1.0\t1"]],
        "principals": [
            ["id", "tt1\t1\tnm1\tactor\t\\N\t\\N", "tt1\t2\tnm2\tactress\t\\N\t\\N",
             "tt2\t1\tnm1\tself\t\\N\t\\N", "tt2\t2\tnm2\tactor\t\\N\t\\N", "tt2\t3\tnm3\tactor\t\\N\t\\N"],
        ],
        "name": [["id", "nm1\tAda\t1950\t\\N\tactor\ttt1", "nm2\tBo\t1961", "nm1\tAda L.\t1952"],
                 ["id", "nm3\tCy\t1960"]],
    }
    return [(dump, 3 * n, i, line) for dump, files in found.items()
            for n, file in enumerate(files) for i, line in enumerate(file)]


def _run(spark, scratch, name, lines):
    table = spark.createDataFrame(lines, LINES)
    return _rows(dumps_to_profiles(spark, table, f"{scratch}/warehouse", f"{scratch}/{name}"))


def test_last_line_of_an_id_wins(spark, scratch, lines):
    cat = load_repaired(spark, spark.createDataFrame(lines, LINES), str(scratch))
    assert {(r.tconst, r.primaryTitle, r.startYear) for r in cat.basics.collect()} == {
        ("tt1", "Later", 1995), ("tt2", "Last", 2011), ("TT1", None, None)}
    assert {(r.tconst, str(r.averageRating)) for r in cat.ratings.collect()} == {
        ("tt1", "7.0"), ("tt2", "5.0")}
    assert {(r.nconst, r.primaryName) for r in cat.names.collect()} == {
        ("nm1", "Ada L."), ("nm2", "Bo"), ("nm3", "Cy")}
    assert load_catalogue(spark, str(scratch)).ratings.count() == 4


def test_changes_between_deliveries(spark, lines):
    def tables(found):
        return parsed_tables(spark.createDataFrame(found, LINES))

    other = [
        ("basics", 0, 1, "tt1\tmovie\tFirst\tFirst\t0\t1990\t\\N\t90\tDrama"),
        ("basics", 0, 2, "tt2\tmovie\tLast\tLast\t0\t2011\t\\N\tabc\tDrama"),
        ("basics", 0, 3, "tt2\tmovie\tSecond\tSecond\t0\t2001\t\\N\t90\tDrama,Comedy"),
        ("basics", 0, 4, "tt2\tmovie\tSecond\tSecond\t0\t2001\t\\N\t90\tDrama,Comedy"),
        ("basics", 0, 5, "TT1\t\\N\tshort"), ("basics", 0, 6, "tt9"),
        ("ratings", 0, 1, "tt1\t9.0\t10"), ("ratings", 0, 2, "tt1\t7.0\t11"),
    ]
    found = _rows(snapshot_changes(tables(lines), tables(other)))
    assert [r for r in found if r[0] in ("title_basics", "title_ratings")] == [
        ("title_basics", "TT1", "changed"), ("title_basics", "tt1", "changed"),
        ("title_basics", "tt9", "added"), ("title_ratings", "tt2", "removed")]
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert _rows(snapshot_changes(tables(other), tables(lines))) == sorted(
        ((t, i, swap[c]) for t, i, c in found), key=str)
    assert _rows(snapshot_changes(tables(lines), tables(lines))) == []


def test_lists_with_nulls_differ(spark):
    def table(genres):
        return {"name_basics": spark.createDataFrame([("nm1", genres)], "nconst string, items array<string>")}

    lists = [None, [], [None], ["a", None], [None, "a"], ["a"], ["a,b"], ["a", "b"]]
    for i, a in enumerate(lists):
        for b in lists[i:]:
            assert snapshot_changes(table(a), table(b)).count() == (a != b)
