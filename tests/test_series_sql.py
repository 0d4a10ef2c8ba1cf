"""State-series jobs against independent DuckDB statements on the sample tables and the odd tables."""

from __future__ import annotations

import pytest

from geopanel.plans import series as P

from .compare import assert_frames_match

CASES = [
    (P.daily_change, P.DAILY_CHANGE_SQL),
    (P.period_change, P.PERIOD_CHANGE_SQL),
    (P.second_change, P.SECOND_CHANGE_SQL),
    (P.running_average, P.RUNNING_AVERAGE_SQL),
    (P.date_window, P.DATE_WINDOW_SQL),
    (P.latest_value, P.LATEST_VALUE_SQL),
    (P.per_capita_rates, P.PER_CAPITA_RATES_SQL),
    (P.national_totals, P.NATIONAL_TOTALS_SQL),
    (P.aggregate_ratios, P.AGGREGATE_RATIOS_SQL),
    (P.append_total_region, P.APPEND_TOTAL_REGION_SQL),
    (P.status_report, P.STATUS_REPORT_SQL),
    (P.compare_series, P.COMPARE_SERIES_SQL),
    (P.select_metric, P.SELECT_METRIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck.execute(sql).fetchdf(), rel=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd.execute(sql).fetchdf(), rel=1e-9)
