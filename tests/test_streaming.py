"""Streams that stop in the middle of a batch, after its write and before its commit."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from geopanel.operators import regions as R
from geopanel.plans import cases
from geopanel.plans.snapshots import typed_case_snapshots
from geopanel.sources import tables as TB
from geopanel.streaming import county_cases, raw_cases, snapshots

from .compare import assert_frames_match
from .conftest import data_root


@pytest.fixture(scope="module")
def landed(spark):
    """Raw case lines, and a folder where they landed in two drops, the second with all lines again."""
    raw = TB.read_table(spark, os.path.join(data_root(), "sf0.001"), TB.CASES)
    landing = tempfile.mkdtemp(prefix="landing-")
    raw.where("crc32(snapshot_file) % 2 = 0").coalesce(1).write.parquet(f"{landing}/drop-0")
    raw.coalesce(1).write.parquet(f"{landing}/drop-1")
    return raw, f"{landing}/*"


def _stop_after_first_write(monkeypatch, module, name):
    work, stopped = getattr(module, name), []

    def interrupted(*args):
        work(*args)
        if not stopped:
            stopped.append(True)
            raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(module, name, interrupted)


def _run_twice(start):
    with pytest.raises(Exception, match="stopped before the commit"):
        snapshots.run_until_caught_up(start())
    snapshots.run_until_caught_up(start())


def test_snapshot_stream_resumes_an_unfinished_batch(spark, landed, monkeypatch):
    raw, landing = landed
    out = tempfile.mkdtemp(prefix="stream-")
    _stop_after_first_write(monkeypatch, snapshots, "append_batch")
    _run_twice(
        lambda: snapshots.start_case_snapshot_stream(
            spark, landing, raw.schema, f"{out}/table", f"{out}/progress", max_files_per_trigger=1
        )
    )
    expected, _ = typed_case_snapshots(raw)
    assert_frames_match(spark.read.parquet(f"{out}/table").select(expected.columns), expected.toPandas())


def test_appended_lines_move_once_with_the_keys_already_held(spark):
    columns = ("snapshot_file string, source_line long, fips double, admin2 string, province_state string, country_region string, "
               "last_update string, lat double, long_ double, confirmed long, deaths long, recovered long, active long")
    line = (1001.0, "A", "X", "US", "", None, None, 5, None, None, None)
    raw = spark.createDataFrame([(f"03-2{d}-2020.csv", n, *line) for d in (2, 2, 3) for n in (1, 2)], columns)
    held = spark.createDataFrame([("2020-03-22", 1), ("2020-03-23", 2), ("2020-03-23", 3)], "day string, source_line long")
    good, _ = typed_case_snapshots(raw, held.selectExpr("CAST(day AS date) AS report_date", "source_line"))
    assert good._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    rows = [(str(r["report_date"]), r["source_line"], r["fips"], r["admin2"], r["confirmed"], r["deaths"]) for r in good.collect()]
    assert sorted(rows) == [("2020-03-22", 2, 1001, "A", 5, None), ("2020-03-23", 1, 1001, "A", 5, None)]


def test_panel_upkeep_resumes_an_unfinished_batch(spark, landed, monkeypatch):
    raw, landing = landed
    out = tempfile.mkdtemp(prefix="upkeep-")
    regions = R.build_regions(TB.read_table(spark, os.path.join(data_root(), "sf0.001"), TB.CENSUS))
    _stop_after_first_write(monkeypatch, county_cases, "update_panel")
    _run_twice(
        lambda: county_cases.start_county_case_stream(
            spark, landing, raw.schema, regions, f"{out}/tables", f"{out}/progress", max_files_per_trigger=1
        )
    )
    expected = cases.county_case_panel(raw, regions)
    stored = spark.read.parquet(f"{out}/tables/county_cases").select(expected.columns)
    assert_frames_match(stored, expected.toPandas())


def test_days_to_update_reach_forward_and_back():
    may = [dt.date(2020, 5, day) for day in (28, 29, 30)]
    june = [dt.date(2020, 6, day) for day in (2, 3)]
    july = [dt.date(2020, 7, 9)]
    days = [*june, *july, *may]
    assert county_cases.days_to_update(days, [june[0]], look_back=1) == (june, [may[-1], *june])
    assert county_cases.days_to_update(days, [june[1]], look_back=1) == (june + july, [may[-1], *june, *july])
    assert county_cases.days_to_update(days, [july[0]], look_back=1) == (july, [june[1], *july])


# Made up for this test: files of three header versions, one of them with broken lines.
RAW_FILES = {
    "a/03-22-2020.csv": "﻿Province/State,Country/Region,Confirmed,Deaths,FIPS\r\nX,US,5,1,1001.0\r\n\"X, Y\",US,7,,1003\r\n",
    "a/03-23-2020.csv": "FIPS,Admin2,Confirmed,Deaths,Recovered\n1001,A,9,2,1\n1003,B,8.5,1,1\n1003,B,8,1\n1003,B,8,1,1,9\n",
    "b/03-23-2020.csv": "FIPS,Confirmed,Deaths,Recovered\n1001,11,1,\nx,1,1,1\n",
    "b/03-24-2020.csv": "Confirmed,FIPS,Deaths,Recovered\n20,1001,3,\n\n21,1003,4,2\n",
}


def test_raw_files_feed_the_panel_across_a_stop(spark, tmp_path, monkeypatch):
    census = [(1, 0, "X", "X"), (1, 1, "X", "A"), (1, 3, "X", "B")]
    kinds = "state_code int, county_code int, state_name string, county_name string, pop_estimate_2019 long, pop_change_2019 long"
    regions = R.build_regions(spark.createDataFrame([(*c, 1000, 1) for c in census], kinds))
    for drop, names in enumerate((["b/03-24-2020.csv", "a/03-23-2020.csv"], list(RAW_FILES))):
        for name in names:
            path = tmp_path / "landing" / f"drop-{drop}" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(RAW_FILES[name].encode())
    _stop_after_first_write(monkeypatch, raw_cases, "update_panel")
    _run_twice(
        lambda: raw_cases.start_raw_case_stream(
            spark, f"{tmp_path}/landing/*/*", regions, f"{tmp_path}/tables", f"{tmp_path}/progress", max_files_per_trigger=3
        )
    )
    panel = spark.read.parquet(f"{tmp_path}/tables/county_cases").select("fips", "date", "confirmed", "deaths", "recovered", "d_confirmed").collect()
    day = {n: dt.date(2020, 3, n) for n in (22, 23, 24)}
    assert {tuple(r) for r in panel} == {
        (1001, day[22], 5, 1, None, None), (1001, day[23], 11, 2, 1.0, 6.0), (1001, day[24], 20, 3, None, 9.0),
        (1003, day[22], 7, 0, None, None), (1003, day[23], 0, 0, None, -7.0), (1003, day[24], 21, 4, 2.0, 21.0),
    }
    broken = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/tables/broken_lines").select("snapshot_file", "source_line", "line").collect())
    assert broken == [
        ("a/03-23-2020.csv", 3, "1003,B,8.5,1,1"), ("a/03-23-2020.csv", 4, "1003,B,8,1"), ("a/03-23-2020.csv", 5, "1003,B,8,1,1,9"),
        ("b/03-23-2020.csv", 3, "x,1,1,1"),
    ]
