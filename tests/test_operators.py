"""Building blocks on small hand-built rows, each checked against a brute-force restatement:
dense grids, the latest-date window, minimum fill, national totals and line merges."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from geopanel.operators import calendar as C
from geopanel.operators import cross_section as X
from geopanel.operators import dedupe
from geopanel.operators import series as S
from geopanel.operators import totals as T

D1, D2, D3 = dt.date(2020, 4, 1), dt.date(2020, 4, 2), dt.date(2020, 4, 5)


def test_grid_pairs_every_key_with_every_distinct_day(spark):
    keys = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "fips int, name string")
    days = spark.createDataFrame([(D2,), (D1,), (None,), (D2,), (D3,)], "date date")
    got = sorted(tuple(r) for r in C.grid(keys, days).collect())
    want = sorted((k, n, d) for (k, n), d in itertools.product([(1, "a"), (2, "b"), (2, "b")], [D1, D2, D3]))
    assert got == want


def test_grid_of_no_days_is_empty(spark):
    keys = spark.createDataFrame([(1,)], "fips int")
    days = spark.createDataFrame([], "date date")
    assert C.grid(keys, days).count() == 0


def test_densify_keeps_facts_and_leaves_gaps_missing(spark):
    facts = spark.createDataFrame([(1, D1, 5), (2, D3, 7)], "fips int, date date, v int")
    keys = spark.createDataFrame([(1,), (2,), (3,)], "fips int")
    days = C.days_of_span(C.date_span(facts))
    got = {(r.fips, r.date): r.v for r in C.densify(facts, keys, days, ["fips"]).collect()}
    span = [D1 + dt.timedelta(days=i) for i in range((D3 - D1).days + 1)]
    want = {(k, d): {(1, D1): 5, (2, D3): 7}.get((k, d)) for k in (1, 2, 3) for d in span}
    assert got == want


def test_within_days_of_latest(spark):
    rows = [(1, D1), (1, D2), (2, D3), (3, None)]
    df = spark.createDataFrame(rows, "fips int, date date")
    got = sorted(tuple(r) for r in S.within_days_of_latest(df, 4).collect())
    assert got == [(1, D2), (2, D3)]
    per_key = sorted(tuple(r) for r in S.within_days_of_latest(df, 1, keys=["fips"]).collect())
    assert per_key == [(1, D2), (2, D3)]


def test_fill_with_minimum(spark):
    df = spark.createDataFrame([(1, 4.0), (2, None), (3, -1.5)], "fips int, value double")
    got = {r.fips: r.filled for r in X.fill_with_minimum(df).collect()}
    assert got == {1: 4.0, 2: -1.5, 3: -1.5}
    empty = spark.createDataFrame([(1, None)], "fips int, value double")
    assert [r.filled for r in X.fill_with_minimum(empty).collect()] == [None]


def test_national_totals_strict_and_lenient(spark):
    states = spark.createDataFrame([(1, 100), (2, 300)], "fips int, population long")
    series = spark.createDataFrame(
        [
            (1, D1, 10, 1, 5, None, None),
            (2, D1, 20, 2, None, 3, 4),
            (1, D2, 11, 1, 6, 1, None),
            (9, D2, 99, 9, 9, 9, 9),
        ],
        "fips int, date date, confirmed long, deaths long, tested long, recovered long, hospitalized long",
    )
    got = {r.date: tuple(r)[1:] for r in T.national_totals(series, states).collect()}
    # D1: both states present, tested missing for one -> strict NULL; D2: state 2 absent -> strict NULL.
    assert got[D1] == (30, 3, None, 3, 4, 400)
    assert got[D2] == (None, None, None, 1, 0, 100)


def test_merge_duplicates_ignores_copies(spark):
    rows = [
        (1, D1, 10, 5, 0, "A"),
        (1, D1, 10, 5, 0, "A"),  # an exact copy of line 10: not a repeated key
        (2, D1, 11, -3, None, "B"),
        (3, D1, 12, 4, None, "C"),
        (3, D1, 13, None, None, "c "),
    ]
    df = spark.createDataFrame(rows, "fips int, date date, source_line long, confirmed long, deaths long, admin2 string")
    got = {
        r.fips: (r.confirmed, r.deaths, r.admin2)
        for r in dedupe.merge_duplicates(df, counts=("confirmed", "deaths")).collect()
    }
    assert got == {1: (5, 0, "A"), 2: (-3, None, "B"), 3: (4, 0, "C")}
    deduped = dedupe.merge_duplicates(dedupe.distinct_lines(df.withColumn("snapshot_file", F.lit("f"))), counts=("confirmed", "deaths"))
    assert {r.fips: (r.confirmed, r.deaths, r.admin2) for r in deduped.collect()} == got
