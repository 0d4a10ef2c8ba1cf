"""Histories, audits, countries, places and policies against independent DuckDB statements."""

from __future__ import annotations

import pytest

from geopanel.plans import audits, countries, history, mobility, places, policies

from .compare import assert_frames_match

CASES = [
    (history.publish_state_history, history.PUBLISH_STATE_HISTORY_SQL),
    (history.score_forecasts, history.SCORE_FORECASTS_SQL),
    (audits.audit_case_feeds, audits.AUDIT_CASE_FEEDS_SQL),
    (countries.build_country_cases, countries.BUILD_COUNTRY_CASES_SQL),
    (places.match_feed_places, places.MATCH_FEED_PLACES_SQL),
]


@pytest.mark.parametrize("data", ["sf", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, job, sql):
    con = request.getfixturevalue("duck" if data == "sf" else "duck_odd")
    assert_frames_match(job(spark, request.getfixturevalue(f"{data}_dir")), con.execute(sql).fetchdf())


def test_policy_effects_match_sql(spark, sf_dir, duck):
    duck.register("activity", mobility.build_activity(spark, sf_dir).toPandas())
    duck.register("driving", mobility.build_driving(spark, sf_dir).toPandas())
    assert_frames_match(policies.measure_policy_effect(spark, sf_dir), duck.execute(policies.MEASURE_POLICY_EFFECT_SQL).fetchdf())


def test_places_are_found_by_name_code_and_shortened_name(spark):
    named = [
        ("Carson", "Élan County", 1001, None), ("cars on", "ÉLANCOUNTY", 1001, None), ("CS", "elan county", None, "unknown county"),
        ("CS", "Tor", None, "ambiguous"), ("CS", "Tor city", 1003, None), ("CS", "Mar Borough", 1007, None), ("Nowhere", "Tor", None, "unknown state"),
        ("CS", "", 1, None), ("", "", None, "unknown state"),
    ]
    census = [(1, None), (1001, "Élan County"), (1003, "Tor city"), (1005, "Tor Borough"), (1007, "Mar City and Borough")]
    regions = spark.createDataFrame(
        [(f, "state" if c is None else "county", 0 if c is None else 1, "Carson", c) for f, c in census],
        "fips int, level string, parent_fips int, state_name string, county_name string",
    )
    codes = spark.createDataFrame([(1, "Carson", "CS")], "fips int, state_name string, postal string")
    feed = spark.createDataFrame([("f", s, c, 1) for s, c, *_ in named], "feed string, state string, county string, lines long")
    found = {(r["state"], r["county"]): (r["fips"], r["reason"]) for r in places.match_places(feed, regions, codes).collect()}
    assert found == {(s, c): (f, reason) for s, c, f, reason in named}
