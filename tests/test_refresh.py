"""The refresh: every feed written and audited, the forecast kept from the previous run when it fails, and
any other failure stopping the run at once and leaving the current tables untouched."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from geopanel.plans import refresh


@pytest.fixture(scope="module")
def small_dir():
    from .conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _status(df):
    return {r["feed"]: (r["status"], r["path"]) for r in df.collect()}


def _failing(name):
    """The feeds, but that ``name`` can't be built."""
    def fail(*args):
        raise RuntimeError(f"{name} can't be read")

    return [(feed, fail if feed == name else build, may_keep) for feed, build, may_keep in refresh.FEEDS]


def test_refresh_keeps_previous_forecast_and_stops_on_other_failures(spark, small_dir):
    out = tempfile.mkdtemp(prefix="refresh-")
    table = refresh.refresh_all(spark, small_dir, out)
    first = _status(table)
    assert set(first) == {name for name, _, _ in refresh.FEEDS}
    assert all(s == "ok" for s, _ in first.values())
    assert spark.read.parquet(first["county_cases"][1] + "/county_cases").count() > 0

    findings = {a["audit"]: a["findings"] for row in table.collect() for a in row["audits"]}
    assert set(findings) == {audit.table for audit in refresh.AUDITS}
    unmatched = spark.read.parquet(first["county_cases"][1] + "/county_cases_unmatched").count()
    assert findings["county_cases_unmatched"] == unmatched > 0

    second = _status(refresh.refresh_all(spark, small_dir, out, feeds=_failing("forecast")))
    assert second["forecast"] == ("kept_previous", first["forecast"][1])
    assert second["rt"][0] == "ok" and second["rt"][1] != first["rt"][1]
    outdated = {row["path"] for row in refresh.outdated_runs(spark, out).collect()}
    assert outdated == {path for feed, (_, path) in first.items() if feed != "forecast"}

    with pytest.raises(RuntimeError, match="rt can't be read"):
        refresh.refresh_all(spark, small_dir, out, feeds=_failing("rt"))
    strict = [refresh.Audit("county_cases", "county_cases_unmatched", most=unmatched - 1)]
    with pytest.raises(ValueError, match=f"{unmatched} findings"):
        refresh.refresh_all(spark, small_dir, out, audits=strict, feeds=[f for f in refresh.FEEDS if f[0] == "county_cases"])
    assert _status(refresh.read_current(spark, out)) == second

    fresh = tempfile.mkdtemp(prefix="refresh-")
    only = [f for f in _failing("forecast") if f[0] in ("forecast", "regions")]
    assert _status(refresh.refresh_all(spark, small_dir, fresh, feeds=only))["forecast"] == ("failed", None)


def test_a_failure_cancels_the_builds_still_running(spark, small_dir):
    def slow(spark, data_dir, out_dir):
        spark.range(0, 600, 1, 600).where("reflect('java.lang.Thread', 'sleep', 1000L) IS NULL").count()

    def failing(spark, data_dir, out_dir):
        time.sleep(2)
        raise RuntimeError("broken feed")

    start = time.monotonic()
    with pytest.raises(RuntimeError, match="broken feed"):
        refresh.refresh_all(spark, small_dir, tempfile.mkdtemp(prefix="refresh-"), feeds=[("slow", slow, False), ("failing", failing, False)])
    assert time.monotonic() - start < 20
    assert spark.range(10).count() == 10
