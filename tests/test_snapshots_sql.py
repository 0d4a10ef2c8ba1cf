"""Snapshot ingest jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from geopanel.plans import snapshots as P

from .compare import assert_frames_match

CASES = [
    (P.ingest_case_snapshots, P.INGEST_CASE_SNAPSHOTS_SQL),
    (P.ingest_state_snapshots, P.INGEST_STATE_SNAPSHOTS_SQL),
    (P.scan_dated_snapshots, P.SCAN_DATED_SNAPSHOTS_SQL),
    (P.fill_counts, P.FILL_COUNTS_SQL),
    (P.active_cases, P.ACTIVE_CASES_SQL),
    (P.format_values, P.FORMAT_VALUES_SQL),
    (P.filter_scope, P.FILTER_SCOPE_SQL),
    (P.resolve_free_text_place, P.RESOLVE_FREE_TEXT_PLACE_SQL),
    (P.first_snapshot_attributes, P.FIRST_SNAPSHOT_ATTRIBUTES_SQL),
    (P.merge_duplicates, P.MERGE_DUPLICATES_SQL),
    (P.conform_to_regions, P.CONFORM_TO_REGIONS_SQL),
    (P.attach_population, P.ATTACH_POPULATION_SQL),
    (P.sum_to_parent, P.SUM_TO_PARENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck.execute(sql).fetchdf())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd.execute(sql).fetchdf())
