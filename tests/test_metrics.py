"""Metric tables, map layers, lagged comparison and the published panel, on worked-out values and against other jobs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from geopanel.operators import series as S
from geopanel.plans import hospital, metrics, mobility

from .compare import assert_frames_match

START = dt.date(2020, 3, 22)


def day(i: int) -> dt.date:
    return START + dt.timedelta(days=i)


def test_changes_of_a_quadratic_series_have_their_closed_form(spark):
    panel = spark.createDataFrame([(27, day(i), 5 * i * (i + 1), 1000) for i in range(30)], "fips int, date date, confirmed long, population long")
    rows = {r["date"]: r for r in S.with_changes(panel, ["confirmed"], second=["confirmed"]).collect()}
    for i in range(30):
        r = rows[day(i)]
        assert r["d_confirmed"] == (10 * i if i >= 1 else None)
        assert r["confirmed_wk"] == (70 * (i - 3) if i >= 7 else None)
        assert r["d2_confirmed"] == (10 if i >= 2 else None)
        assert r["d2_confirmed_wk"] == (490 if i >= 14 else None)


def test_metric_rows_are_smoothed_over_full_windows_only(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, None, 11.0]
    panel = spark.createDataFrame([(27001, day(i), v, -1.0) for i, v in enumerate(values)], "fips int, date date, a double, b double")
    rows = metrics.to_metric_rows(panel, ["a", "b"]).collect()
    assert len(rows) == 22 and {r["level"] for r in rows} == {"county"}
    a = {r["date"]: r["smooth"] for r in rows if r["metric"] == "a"}
    assert [a[day(i)] for i in range(11)] == [None] * 7 + [4.5, 5.5, None, None]


def test_map_layers_fill_gaps_and_keep_levels_apart(spark):
    table = spark.createDataFrame(
        [(1, "state", day(0), "m", 5.0), (1, "state", day(1), "m", None), (2, "state", day(0), "m", 2.0), (3, "state", day(0), "m", 12.0),
         (1, "state", day(0), "empty", None)],
        "fips int, level string, date date, metric string, value double",
    )
    places = spark.createDataFrame([(1, "state"), (2, "state"), (9, "state"), (1001, "county")], "fips int, level string")
    rows = {(r["metric"], r["fips"]): tuple(r)[3:] for r in metrics.map_layers(table, places).collect()}
    assert set(rows) == {(m, f) for m in ("m", "empty") for f in (1, 2, 9)}
    assert rows["m", 1] == pytest.approx((None, 2.0, 2.5, 11.5))
    assert rows["m", 2] == pytest.approx((2.0, 2.0, 2.5, 11.5))
    assert rows["m", 9] == rows["m", 1]
    assert rows["empty", 1] == (None, None, None, None)


def test_lagged_correlation_matches_a_plain_computation(spark):
    rng = np.random.default_rng(7)
    moves = [None if i % 5 == 0 else float(rng.integers(-50, 50)) for i in range(40)]
    weekly = [None if i < 7 else float(rng.integers(0, 900)) for i in range(40)]
    others = list(metrics.ACTIVITY_METRICS[1:])
    activity = spark.createDataFrame(
        [(1001, day(i), v, *[3.0] * len(others)) for i, v in enumerate(moves)],
        "fips int, date date, retail double, " + ", ".join(f"{m} double" for m in others),
    )
    cases = spark.createDataFrame([(1001, day(i), v) for i, v in enumerate(weekly)], "fips int, date date, confirmed_wk double")
    counties = spark.createDataFrame([(1001,), (1003,)], "fips int")
    found = {(r["fips"], r["measure"], r["lag"]): r for r in metrics.lagged_correlation(activity, cases, counties).collect()}
    assert len(found) == 2 * 6 * 5
    for lag in metrics.LAGS:
        pairs = [(x, weekly[i + lag]) for i, x in enumerate(moves) if x is not None and i + lag < 40 and weekly[i + lag] is not None]
        row = found[1001, "retail", lag]
        assert row["pairs"] == len(pairs)
        assert row["correlation"] == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1])
        assert found[1001, "parks", lag]["correlation"] is None and found[1001, "parks", lag]["pairs"] > 0
        assert found[1003, "retail", lag]["pairs"] == 0


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_packed_files_restore_the_activity_panel(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_frames_match(mobility.restore_packed_panel(spark, folder), mobility.build_activity(spark, folder).toPandas())


def test_forecast_bands_match_sql(spark, sf_dir, duck):
    assert_frames_match(hospital.build_forecast_bands(spark, sf_dir), duck.execute(hospital.BUILD_FORECAST_BANDS_SQL).fetchdf())


def test_published_panel_is_written_and_names_every_region(spark, sf_dir, tmp_path):
    panel = metrics.publish_case_panel(spark, sf_dir, str(tmp_path)).toPandas()
    assert not panel.duplicated(["fips", "date"]).any()
    assert panel["state"].notna().all()
    assert (panel["county"].notna() == (panel["fips"] >= 100)).all()
    nation = panel[panel["fips"] == 0]
    assert len(nation) and set(nation["postal"]) == {"US"} and set(nation["lat"]) == {37.09}
    assert (panel[panel["fips"] != 0].groupby("fips")[["state", "county", "lat", "population"]].nunique(dropna=False) == 1).all().all()
    written = [spark.read.parquet(f"{tmp_path}/{name}").count() for name in ("county_panel", "state_panel")]
    assert sum(written) == len(panel) and min(written) > 0
