"""Case panels against independent DuckDB statements on the sample tables and the odd tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from geopanel.plans import cases as P
from geopanel.session import scratch_path
from geopanel.sources import store

from .compare import assert_frames_match

CASES = [
    (P.build_county_cases, P.BUILD_COUNTY_CASES_SQL),
    (P.stitch_eras, P.STITCH_ERAS_SQL),
    (P.county_status_report, P.COUNTY_STATUS_REPORT_SQL),
    (P.recent_county_trends, P.RECENT_COUNTY_TRENDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck.execute(sql).fetchdf())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd.execute(sql).fetchdf())


def test_recent_trends_read_only_the_months_they_need(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=2 * i) for i in range(150)]
    panel = spark.createDataFrame([(1001, day, float(i)) for i, day in enumerate(days)], "fips int, date date, d_confirmed double")
    path = f"{scratch_path(spark, 'months')}/panel"
    store.write_table(panel.withColumn("month", F.trunc("date", "month")), path, partition_by=["month"])
    found = P.recent_trends(store.read_table(spark, path), days=10, preceding=6)
    last = days[-1] - dt.timedelta(days=9)
    assert {(r["date"], r["smooth"]) for r in found.collect()} == {(day, i - 3.0) for i, day in enumerate(days) if day >= last}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The last day is 2020-10-25; six reports before the window begin in the same month.
    assert "2020-10-01" in plan and "2020-09-01" not in plan


def test_state_panel_holds_all_eras_and_their_national_sums(spark, sf_dir, duck):
    panel = P.build_state_cases(spark, sf_dir).toPandas().sort_values(["fips", "date"])
    stitched = duck.execute(P.STITCH_ERAS_SQL).fetchdf().sort_values(["fips", "date"])
    stitched["date"] = stitched["date"].dt.date
    assert set(stitched["era"]) == {"world_free_text", "world", "county", "state"}
    states = panel[panel["fips"] > 0]
    for count in ("confirmed", "deaths"):
        assert states[["fips", "date", count]].values.tolist() == stitched.fillna({count: 0})[["fips", "date", count]].values.tolist()
    nation = panel[panel["fips"] == 0].set_index("date")
    sums = stitched.groupby("date")[["confirmed", "deaths", "recovered"]].sum()
    assert len(nation) == len(sums) and (nation[sums.columns] == sums).all().all()
    days = pd.to_datetime(nation.index).to_series().diff().dt.days.values
    assert np.allclose(nation["d_confirmed"].astype(float), sums["confirmed"].diff().astype(float) / days, equal_nan=True)
