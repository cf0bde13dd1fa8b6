"""The hand fixture end to end: dumps -> Parquet tables -> every report.

Expected values follow the rules by hand: current year 2021, k = 10, ties
broken by genre, tconst or nconst ascending.
"""

from __future__ import annotations

import pytest
from fixture import write_dumps

from marquee import jobs
from marquee.sources.ingest import ingest_dumps


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = write_dumps(tmp_path_factory.mktemp("dumps"))
    warehouse = tmp_path_factory.mktemp("warehouse")
    counts = ingest_dumps(spark, str(root), str(warehouse))
    assert {r.table_name: r.n_rows for r in counts.collect()} == {
        "title_basics": 8, "title_ratings": 8, "title_principals": 15, "name_basics": 8,
    }
    folder = tmp_path_factory.mktemp("tables")
    for table in ("title_basics", "title_ratings", "title_principals", "name_basics"):
        spark.read.parquet(str(warehouse / table)).write.parquet(str(folder / f"{table}.parquet"))
    return str(folder)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_top_genre_per_decade(spark, tables):
    got = rows(jobs.top_genre_per_decade(spark, tables), "decade", "genre", "n_titles")
    assert got == [(2010, "Horror", 1), (2000, "Action", 1), (1990, "Drama", 2)]


def test_best_title_per_year(spark, tables):
    got = [(y, t, float(r)) for y, t, r in rows(jobs.best_title_per_year(spark, tables), "year", "title", "rating")]
    assert got == [(2015, "Theta", 4.2), (2001, "Delta", 6.1), (1999, "Gamma", 7.0), (1994, "Alpha", 8.5)]


def test_top_actors_and_counts(spark, tables):
    expected = [("nm01", 4), ("nm02", 3), ("nm03", 2), ("nm04", 2), ("nm05", 1), ("nm07", 1), ("nm09", 1)]
    assert rows(jobs.top_actors(spark, tables), "nconst", "n_titles") == expected
    assert sorted(rows(jobs.actor_title_count(spark, tables), "nconst", "n_titles")) == expected


def test_actor_age(spark, tables):
    got = as_dict(jobs.actor_age(spark, tables), "nconst", "age")
    assert got == {"nm01": 71, "nm02": 55, "nm03": 0, "nm04": 94, "nm05": 63, "nm06": 70,
                   "nm07": 41, "nm08": 51}


def test_actor_active_years(spark, tables):
    got = {r.nconst: (r.first_year, r.last_year) for r in jobs.actor_active_years(spark, tables).collect()}
    assert got == {"nm01": (1994, 2021), "nm02": (1994, 2021), "nm03": (1999, 2004),
                   "nm04": (1999, 2004), "nm05": (2010, 2021), "nm07": (2015, 2021),
                   "nm09": (2001, 2003)}


def test_actor_mean_rating(spark, tables):
    got = {k: round(v, 4) for k, v in as_dict(jobs.actor_mean_rating(spark, tables), "nconst", "mean_rating").items()}
    assert got == {"nm01": 8.5, "nm02": 7.3333, "nm03": 6.55, "nm04": 8.0, "nm07": 4.2, "nm09": 6.1}


def test_actor_top_titles_text(spark, tables):
    got = as_dict(jobs.actor_top_titles_text(spark, tables), "nconst", "hits_text")
    assert got == {
        "nm01": "Top 10 Titles: (tt01,8.5)(tt01,8.5)(tt02,8.5)",
        "nm02": "Top 10 Titles: (tt01,8.5)(tt02,8.5)(tt06,5.0)",
        "nm03": "Top 10 Titles: (tt03,7.0)(tt04,6.1)",
        "nm04": "Top 10 Titles: (tt99,9.0)(tt03,7.0)",
        "nm07": "Top 10 Titles: (tt08,4.2)",
        "nm09": "Top 10 Titles: (tt04,6.1)",
    }


GENERATIONS = {
    190: "Top 10 Decade: (Cy,2)(Di,2)",
    195: "Top 10 Decade: (Ana,4)(Bo,3)(Ana,1)",
    198: "Top 10 Decade: (Gus,1)",
}


def test_generation_top_actors_text(spark, tables):
    got = as_dict(jobs.generation_top_actors_text(spark, tables), "birth_decade", "generation_text")
    assert got == GENERATIONS


def test_actor_co_stars(spark, tables):
    got = {r.nconst: list(r.co_stars) for r in jobs.actor_co_stars(spark, tables).collect()}
    assert got == {"nm01": ["nm02", "nm02", "nm02", "nm05"], "nm02": ["nm01", "nm01", "nm01"],
                   "nm03": ["nm04", "nm09"], "nm04": ["nm03"], "nm05": ["nm01"], "nm09": ["nm03"]}


def test_profiles_keep_exactly_the_complete_people(spark, tables):
    profiles = jobs.actor_profiles(spark, tables)
    assert sorted(r.nconst for r in profiles.collect()) == ["nm01", "nm02", "nm03", "nm04"]
    dropouts = as_dict(jobs.profile_dropouts(spark, tables), "nconst", "reason")
    assert dropouts == {"nm05": "no_rated_title", "nm06": "no_acting_credit",
                        "nm08": "no_acting_credit", "nm07": "no_co_star", "nm09": "no_name_row"}


def test_reload_replaces_tables(spark, scratch):
    root = write_dumps(scratch / "dumps")
    warehouse = str(scratch / "warehouse")
    first = {r.table_name: r.n_rows for r in ingest_dumps(spark, str(root), warehouse).collect()}
    again = {r.table_name: r.n_rows for r in ingest_dumps(spark, str(root), warehouse).collect()}
    assert first == again == {"title_basics": 8, "title_ratings": 8, "title_principals": 15,
                              "name_basics": 8}


def test_gzip_load_equals_plain_load(spark, scratch):
    import gzip
    from collections import Counter

    from marquee.sources.ingest import ingest_gzip_dumps

    plain = write_dumps(scratch / "plain")
    packed = scratch / "packed"
    for folder in ("basics", "ratings", "principals", "name"):
        (packed / folder).mkdir(parents=True)
        lines = (plain / folder / "part-0.tsv").read_text().split("\n")
        header, body = lines[0], [line for line in lines[1:] if line]
        half = len(body) // 2
        for n, chunk in enumerate((body[:half], body[half:])):
            text = "\n".join([header, *chunk]) + "\n"
            (packed / folder / f"part-{n}.tsv.gz").write_bytes(gzip.compress(text.encode()))
    ingest_dumps(spark, str(plain), str(scratch / "w1"))
    ingest_gzip_dumps(spark, str(packed), str(scratch / "w2"), spread=3)
    for table in ("title_basics", "title_ratings", "title_principals", "name_basics"):
        a = Counter(tuple(map(str, r)) for r in spark.read.parquet(str(scratch / "w1" / table)).collect())
        b = Counter(tuple(map(str, r)) for r in spark.read.parquet(str(scratch / "w2" / table)).collect())
        assert a == b
