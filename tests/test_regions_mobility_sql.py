"""Region and activity jobs against independent DuckDB statements."""

from __future__ import annotations

import pytest

from geopanel.plans import mobility as MB
from geopanel.plans import regions as RG

from .compare import assert_frames_match

CASES = [
    (RG.build_regions, RG.BUILD_REGIONS_SQL),
    (RG.region_key, RG.REGION_KEY_SQL),
    (RG.population_growth, RG.POPULATION_GROWTH_SQL),
    (RG.resolve_place, RG.RESOLVE_PLACE_SQL),
    (RG.children_by_parent, RG.CHILDREN_BY_PARENT_SQL),
    (RG.map_codes, RG.MAP_CODES_SQL),
    (RG.normalize_names, RG.NORMALIZE_NAMES_SQL),
    (RG.match_by_composite_name, RG.MATCH_BY_COMPOSITE_NAME_SQL),
    (RG.audit_county_match, RG.AUDIT_COUNTY_MATCH_SQL),
    (RG.classify_level, RG.CLASSIFY_LEVEL_SQL),
    (RG.alias_across_levels, RG.ALIAS_ACROSS_LEVELS_SQL),
    (MB.build_activity, MB.BUILD_ACTIVITY_SQL),
    (MB.date_span, MB.DATE_SPAN_SQL),
    (MB.densify_calendar, MB.DENSIFY_CALENDAR_SQL),
    (MB.select_regions, MB.SELECT_REGIONS_SQL),
    (MB.export_packed_series, MB.EXPORT_PACKED_SERIES_SQL),
    (MB.read_packed_series, MB.READ_PACKED_SERIES_SQL),
    (MB.fill_with_minimum, MB.FILL_WITH_MINIMUM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_frames_match(job(spark, sf_dir), duck.execute(sql).fetchdf())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_frames_match(job(spark, odd_dir), duck_odd.execute(sql).fetchdf())
