"""Charts and role lists on small tables worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from marquee.operators.people import character_portrayals, person_filmographies
from marquee.operators.titles import weighted_title_charts
from marquee.schemas import NAME_BASICS, TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS


def test_only_lists_of_texts_name_characters(spark):
    # Made-up role lists, most of them malformed.
    roles = [
        ("n1", '["Host", "Nurse #2", "Host"]'), ("n2", ' [ "Host" ]\n'), ("n2", '["Host"]'),
        ("n3", '["a \\"quote\\"", "\\u00e9", ""]'), ("n4", "[]"), ("n4", None), ("n4", "Host"),
        ("n4", '["Host", 1]'), ("n4", '["Host", null]'), ("n4", '["Host"'), ("n4", '["Host"] x'),
        ("n4", "['Host']"), ("n4", '["Host",]'), ("n4", '{"a": "Host"}'), ("n4", '["bad \\x"]'),
        ("n5", '["' + "long" * 50_000 + '"]'),
    ]
    rows = [(f"t{i}", i, n, "actor", None, r) for i, (n, r) in enumerate(roles)]
    rows.append(("t99", 1, "n9", "director", None, '["Host"]'))
    found = character_portrayals(spark.createDataFrame(rows, TITLE_PRINCIPALS)).collect()
    assert {tuple(r) for r in found} == {
        ("Host", 2, 3), ("Nurse #2", 1, 1), ('a "quote"', 1, 1), ("é", 1, 1), ("", 1, 1),
        ("long" * 50_000, 1, 1),
    }


def test_few_votes_do_not_lead_a_chart(spark):
    titles = [(t, k, t.upper(), None, None, None, None, None, None)
              for t, k in [("a", "movie"), ("b", "movie"), ("c", "movie"), ("d", None), ("e", "movie")]]
    ratings = [("a", Decimal("10.0"), 1), ("b", Decimal("8.0"), 100), ("c", Decimal("3.0"), 0),
               ("d", Decimal("5.5"), 7), ("e", None, 9), ("x", Decimal("9.0"), 9)]
    chart = weighted_title_charts(
        spark.createDataFrame(titles, TITLE_BASICS), spark.createDataFrame(ratings, TITLE_RATINGS),
        k=2, weight=100,
    )
    rows = {(r.title_type, r.position): (r.tconst, r.score) for r in chart.collect()}
    # The mean of the three rated films is 7.
    assert rows == {("movie", 1): ("b", 7.5), ("movie", 2): ("a", 7.029703), (None, 1): ("d", 5.5)}


def test_filmography_keeps_credits_of_unknown_ids(spark):
    credits = [("t1", 1, "n1", "actor", None, "[]"), ("t1", 2, "n1", "writer", None, None),
               ("t1", 2, "n1", "writer", None, None), ("t2", 1, "n1", None, None, None),
               ("t1", 3, None, "actor", None, None)]
    rows = person_filmographies(
        spark.createDataFrame(credits, TITLE_PRINCIPALS), spark.createDataFrame([], NAME_BASICS),
        spark.createDataFrame([], TITLE_BASICS), spark.createDataFrame([], TITLE_RATINGS),
    ).collect()
    assert {(r.nconst, r.tconst, tuple(r.categories), tuple(r.roles)) for r in rows} == {
        ("n1", "t1", ("actor", "writer"), ("[]",)), ("n1", "t2", (), ()),
    }


def test_a_person_listed_twice_has_two_filmographies(spark):
    credits = [("t1", 1, "n1", "actor", None, None), ("t1", 2, "n1", "writer", None, None)]
    people = [("n1", "Ann", None, None, None, None)] * 2
    rows = person_filmographies(
        spark.createDataFrame(credits, TITLE_PRINCIPALS), spark.createDataFrame(people, NAME_BASICS),
        spark.createDataFrame([], TITLE_BASICS), spark.createDataFrame([], TITLE_RATINGS),
    ).collect()
    assert [(r.name, r.categories) for r in rows] == [("Ann", ["actor", "writer"])] * 2
