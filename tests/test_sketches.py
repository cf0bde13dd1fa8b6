"""Estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import pytest

from marquee import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_co_stars(spark, data_root, scale):
    folder = str(data_root / scale)
    exact = {r.nconst: r.n_distinct for r in jobs.co_star_counts(spark, folder).collect()}
    est = {r.nconst: r.n_distinct_est for r in jobs.approx_distinct_co_stars(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_top_actors(spark, data_root, scale):
    folder = str(data_root / scale)
    exact = {r.nconst: r.n_titles for r in jobs.actor_title_count(spark, folder).collect()}
    got = {r.nconst: r.n_titles_est for r in jobs.approx_top_actors(spark, folder).collect()}
    counts = sorted(exact.values(), reverse=True)
    tenth = counts[min(9, len(counts) - 1)]
    assert len(got) == min(10, len(exact))
    for nconst, estimate in got.items():
        assert abs(estimate - exact[nconst]) <= 0.01 * exact[nconst]
        assert exact[nconst] >= 0.99 * tenth
    for nconst, count in exact.items():
        if count > 1.01 * tenth:
            assert nconst in got
