"""Dump text rules: fields, NULLs, numbers, booleans, lists, headers, gzip."""

from __future__ import annotations

import gzip
from decimal import Decimal

from marquee.sources.dumps import read_dump_lines, read_dump_table

HEADER = "tconst\taverageRating\tnumVotes"


def _write(path, lines, compress=False):
    text = "\n".join(lines) + "\n"
    if compress:
        path.write_bytes(gzip.compress(text.encode()))
    else:
        path.write_text(text)


def test_ratings_values(spark, scratch):
    # Made-up rating lines covering each number rule.
    lines = [
        HEADER,
        "a\t7.25\t12",
        "b\t10.05\t 12",
        "c\t-1.0\t12.7",
        "d\tabc\tabc",
        "e\t12345678901.1\t99999999999",
        "f\t\\N\t\\N",
        "g",
        "h\t8.0\t5\tsurplus",
        "",
        "i\t5.5\t+7",
    ]
    _write(scratch / "r.tsv", lines)
    got = {r.tconst: (r.averageRating, r.numVotes)
           for r in read_dump_table(spark, str(scratch), "title_ratings").collect()}
    assert got == {
        "a": (Decimal("7.3"), 12),
        "b": (Decimal("10.1"), 12),
        "c": (Decimal("-1.0"), None),
        "d": (None, None),
        "e": (None, None),
        "f": (None, None),
        "g": (None, None),
        "h": (Decimal("8.0"), 5),
        "i": (Decimal("5.5"), 7),
    }


def test_basics_text_booleans_and_lists(spark, scratch):
    # Made-up title lines: quotes, a trailing carriage return, odd booleans and lists.
    header = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"
    lines = [
        header,
        't1\tmovie\t"Quoted\t Spaced \t0\t1994\t\\N\t90\tDrama,Crime',
        "t2\tmovie\t\tx\t1\t2001\t2003\t30\t",
        "t3\tmovie\tx\tx\tTRUE\t 2001\tabc\t12.7\ta,,b",
        "t4\tmovie\tx\tx\tyes\t2001\t\\N\t\\N\tDrama,\\N",
        "t5\tmovie\tx\tx\tFalse\t2001\t\\N\t\\N\t\\N\r",
        "t6\tmovie\tx\tx\t\t2001\t\\N\t\\N\tDrama\r",
    ]
    _write(scratch / "b.tsv", lines)
    got = {r.tconst: r for r in read_dump_table(spark, str(scratch), "title_basics").collect()}
    assert got["t1"].primaryTitle == '"Quoted' and got["t1"].originalTitle == " Spaced "
    assert got["t1"].isAdult is False and got["t1"].genres == ["Drama", "Crime"]
    assert got["t2"].primaryTitle == "" and got["t2"].isAdult is True and got["t2"].genres == []
    assert got["t3"].isAdult is True and got["t3"].startYear == 2001
    assert got["t3"].endYear is None and got["t3"].runtimeMinutes is None
    assert got["t3"].genres == ["a", "", "b"]
    assert got["t4"].isAdult is None and got["t4"].genres == ["Drama", None]
    assert got["t5"].isAdult is False and got["t5"].genres == ["\\N\r"]
    assert got["t6"].isAdult is None and got["t6"].genres == ["Drama\r"]


def test_header_of_every_file_is_skipped(spark, scratch):
    # Several made-up files, one compressed, each with its own header.
    _write(scratch / "one.tsv", [HEADER, "a\t1.0\t1", "a\t1.0\t1"])
    _write(scratch / "two.tsv", [HEADER, "b\t2.0\t2", "", "c\t3.0\t3"])
    _write(scratch / "three.tsv.gz", [HEADER, "d\t4.0\t4"], compress=True)
    got = sorted(r.line for r in read_dump_lines(spark, str(scratch)).collect())
    assert got == ["a\t1.0\t1", "a\t1.0\t1", "b\t2.0\t2", "c\t3.0\t3", "d\t4.0\t4"]
    only_gz = [r.line for r in read_dump_lines(spark, str(scratch), glob="*.gz").collect()]
    assert only_gz == ["d\t4.0\t4"]


def test_header_found_in_split_files(spark, scratch):
    """A file read by several tasks loses only its first line."""
    lines = [HEADER] + [f"t{i:06d}\t5.0\t{i}" for i in range(20000)]
    _write(scratch / "big.tsv", lines)
    small = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_dump_lines(spark, str(scratch))
        assert df.count() == 20000
        assert df.where("line LIKE 'tconst%'").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", small)


def test_people_lists(spark, scratch):
    # Made-up people lines.
    header = "nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles"
    lines = [header, "n1\tAna\t1950\t\\N\t\t\\N", "n2\tBo \t-5\t99999999999\ta,a\ttt1,\\N"]
    _write(scratch / "n.tsv", lines)
    got = {r.nconst: r for r in read_dump_table(spark, str(scratch), "name_basics").collect()}
    assert got["n1"].primaryProfession == [] and got["n1"].knownForTitles is None
    assert got["n2"].primaryName == "Bo " and got["n2"].birthYear == -5
    assert got["n2"].deathYear is None and got["n2"].primaryProfession == ["a", "a"]
    assert got["n2"].knownForTitles == ["tt1", None]
