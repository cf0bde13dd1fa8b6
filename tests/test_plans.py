"""Physical plans: no Python on the row path, no cartesian products,
filters and column pruning reach the scan, group limits before shuffles."""

from __future__ import annotations

import re

import pytest

from marquee import jobs
from marquee.catalog import load_catalogue
from marquee.operators.people import person_filmographies

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")

BATCH_QUERIES = [
    "top_genre_per_decade", "best_title_per_year", "top_actors", "actor_age", "actor_title_count",
    "actor_active_years", "actor_mean_rating", "actor_top_titles", "generation_top_actors",
    "actor_generation", "actor_co_stars", "actor_profiles", "catalogue_reports",
    "co_star_pair_counts", "approx_distinct_co_stars", "approx_top_actors", "profile_dropouts",
    "integrity_checks", "dump_line_problems", "actor_top_genre", "largest_casts",
    "generation_sizes", "decade_rating_summary",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


@pytest.mark.parametrize("name", ["actor_top_titles", "generation_top_actors"])
def test_group_limit_before_shuffle(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_category_filter_and_pruning_reach_the_scan(spark, folder):
    text = plan(jobs.actor_title_count(spark, folder))
    assert "PushedFilters: [In(category, [actor,actress,self])" in text
    assert "ReadSchema: struct<tconst:string,nconst:string,category:string>" in text


def test_profile_credits_shuffled_once(spark, data_root):
    """Stats, hits, generation and co-stars share one exchange of the credits."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.actor_profiles(spark, str(data_root / "sf0.001"))
        df.collect()
        final = plan(df).split("== Initial Plan ==")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = final.split("\n")
    scans = [x for x in lines if "FileScan parquet" in x and "title_principals" in x]
    counted = [x for x in lines if re.search(r"Exchange hashpartitioning\(tconst#\d+, nconst#", x)]
    fresh = [x for x in counted if "ReusedExchange" not in x]
    reused = [x for x in lines if "ReusedExchange" in x]
    assert len(scans) == 1 and len(fresh) == 1 and len(reused) >= 3


def test_pairs_are_dealt_out_before_they_are_counted(spark, folder):
    """The task that joins the casts keeps no table of the pairs it makes."""
    text = plan(jobs.co_star_pair_counts(spark, folder)).split("\n")
    dealt = next(n for n, x in enumerate(text) if re.search(r"Exchange hashpartitioning\(nconst#\d+, co_star#", x))
    counted = [n for n, x in enumerate(text) if "sum(weight" in x]
    assert counted and max(counted) < dealt


@pytest.mark.parametrize("listing", [person_filmographies])
def test_credits_are_shuffled_by_person_and_by_title_only(spark, folder, listing):
    cat = load_catalogue(spark, folder)
    tables = {"principals": cat.principals, "names": cat.names, "basics": cat.basics, "ratings": cat.ratings}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(listing(**tables))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # People, titles and ratings take one exchange each.
    assert len(re.findall(r"Exchange hashpartitioning\(", text)) == 2 + 3


def test_no_join_carries_the_co_star_lists(spark, folder):
    text = plan(jobs.actor_profiles(spark, folder))
    above, found, _ = text.partition("collect_list(_item")
    assert found and "Join" not in above and "Exchange" not in above
