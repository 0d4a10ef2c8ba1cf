"""Plan shapes that keep the jobs fit for large inputs: no nested-loop or Cartesian joins, line merges
aggregated partially before their shuffle, and raw scans reading only the columns they use."""

from __future__ import annotations

import os
import re

import pytest

from geopanel.operators import dedupe
from geopanel.operators import snapshots as SN
from geopanel.plans import cases, maps, mobility, series, snapshots
from geopanel.sources import tables as TB


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [cases.build_county_cases, cases.stitch_eras, series.national_totals, maps.map_layer, maps.county_rate_map, mobility.build_driving],
    ids=lambda j: j.__name__,
)
def test_no_pairwise_joins(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_line_merge_aggregates_before_its_shuffle(spark, sf_dir):
    lines = SN.typed_case_lines(TB.read_table(spark, sf_dir, TB.CASES)).where("fips IS NOT NULL")
    plan = _plan(dedupe.merge_duplicates(lines, firsts=()))
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_max" in plan[exchange:], plan


def test_snapshot_table_moves_its_lines_once(spark, sf_dir):
    good, _ = snapshots.typed_case_snapshots(TB.read_table(spark, sf_dir, TB.CASES))
    plan = _plan(good)
    assert plan.count("Exchange") == 1, plan
    assert "Aggregate" not in plan[plan.index("Exchange") :], "lines are sorted by whole input splits"


def test_more_snapshot_lines_are_sorted_by_more_tasks(spark, sf_dir, monkeypatch):
    raw = TB.read_table(spark, sf_dir, TB.CASES)
    few, _ = snapshots.typed_case_snapshots(raw)
    monkeypatch.setattr(dedupe, "TASK_ROWS", raw.count() // 40)
    many, _ = snapshots.typed_case_snapshots(raw)
    tasks = [int(re.search(r"hashpartitioning\(report_date#\d+, (\d+)\)", _plan(df))[1]) for df in (few, many)]
    assert tasks[0] == 8 and tasks[1] >= 40
    sums = [df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS decimal(38, 0)))").first() for df in (few, many)]
    assert sums[0] == sums[1]


def test_scan_reads_only_used_columns(spark, sf_dir):
    lines = SN.typed_case_lines(TB.read_table(spark, sf_dir, TB.CASES))
    plan = _plan(SN.report_days(lines))
    schema = plan[plan.index("ReadSchema: struct<") :].split(">", 1)[0]
    assert schema == "ReadSchema: struct<snapshot_file:string", schema
    assert os.path.basename(TB.table_path(sf_dir, TB.CASES)) in plan
