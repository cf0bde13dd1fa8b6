"""Each query with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from marquee import jobs
from marquee.reference_sql import all_reference_sql

QUERIES = sorted(name for name in all_reference_sql() if hasattr(jobs, name))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = data_root / scale
    df = getattr(jobs, name)(spark, str(folder))
    assert_same_rows(df, all_reference_sql()[name], folder)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The copy with NULLs, repeated rows and repeated keys."""
    folder = data_root / "odd"
    df = getattr(jobs, name)(spark, str(folder))
    assert_same_rows(df, all_reference_sql()[name], folder)
