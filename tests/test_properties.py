"""Laws the results obey whatever the input: symmetry, sums, order invariance."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee import jobs
from marquee.catalog import load_catalogue

CATEGORIES = ["actor", "actress", "self", "Actor", " self", "director", None]

credit_rows = st.lists(
    st.tuples(
        st.sampled_from(["t1", "t2", "t3", "t4"]),
        st.sampled_from(["n1", "n2", "n3", "n4", "n5", None]),
        st.sampled_from(CATEGORIES),
    ),
    max_size=40,
)


def test_counts_sum_and_top_is_head(spark, data_root):
    folder = str(data_root / "odd")
    counts = jobs.actor_title_count(spark, folder)
    assert counts.agg(F.sum("n_titles")).first()[0] == jobs.acting_credits(spark, folder).count()
    ordered = [tuple(r) for r in counts.orderBy(F.desc("n_titles"), "nconst").limit(10).collect()]
    assert [tuple(r) for r in jobs.top_actors(spark, folder).collect()] == ordered


def test_dropouts_and_profiles_cover_candidates(spark, data_root):
    folder = str(data_root / "odd")
    profiles = {r.nconst for r in jobs.actor_profiles(spark, folder).select("nconst").collect()}
    dropouts = {r.nconst for r in jobs.profile_dropouts(spark, folder).collect()}
    names = {r.nconst for r in load_catalogue(spark, folder).names.select("nconst").collect()}
    acting = {r.nconst for r in jobs.acting_credits(spark, folder).select("nconst").collect()}
    assert not profiles & dropouts
    assert profiles | dropouts == names | acting
