"""Jobs over the region dimension: keys, labels, codes and name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import keys as K
from geopanel.functions import names as N
from geopanel.operators import regions as R
from geopanel.plans import sql as Q
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.CENSUS)


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.ACTIVITY)


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_regions(_census(spark, data_dir))


# ---------------------------------------------------------------- build_regions

def build_regions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The region dimension: states and counties with population and growth, written to ``regions``."""
    out_dir = out_dir or scratch_path(spark, "regions")
    return store.stored(load_regions(spark, data_dir), f"{out_dir}/regions")


BUILD_REGIONS_SQL = """
SELECT CASE WHEN county_code = 0 THEN state_code ELSE state_code * 1000 + county_code END AS fips,
       CASE WHEN county_code = 0 THEN 'state' ELSE 'county' END AS level,
       CASE WHEN county_code = 0 THEN 0 ELSE state_code END AS parent_fips,
       state_name, CASE WHEN county_code = 0 THEN NULL ELSE county_name END AS county_name,
       pop_estimate_2019 AS population, pop_change_2019 AS pop_change,
       100 * (pop_change_2019 / nullif(CAST(pop_estimate_2019 AS DOUBLE), 0)) AS growth_pct
FROM census_population
"""


def region_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region key and zero-padded map id of each census row."""
    c = _census(spark, data_dir)
    fips = K.region_key()
    return c.select("state_code", "county_code", fips.alias("fips"), K.map_id(fips, F.col("county_code") == 0).alias("map_id"))


REGION_KEY_SQL = """
SELECT state_code, county_code,
       CASE WHEN county_code = 0 THEN state_code ELSE state_code * 1000 + county_code END AS fips,
       CASE WHEN county_code = 0 THEN lpad(CAST(state_code AS VARCHAR), 2, '0')
            ELSE lpad(CAST(state_code * 1000 + county_code AS VARCHAR), 5, '0') END AS map_id
FROM census_population
"""


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly population growth in percent per region, unrounded."""
    return load_regions(spark, data_dir).select("fips", "growth_pct")


POPULATION_GROWTH_SQL = """
SELECT CASE WHEN county_code = 0 THEN state_code ELSE state_code * 1000 + county_code END AS fips,
       100 * (pop_change_2019 / nullif(CAST(pop_estimate_2019 AS DOUBLE), 0)) AS growth_pct
FROM census_population
"""


def resolve_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way index between region keys and display labels."""
    return R.region_labels(load_regions(spark, data_dir))


RESOLVE_PLACE_SQL = """
SELECT CASE WHEN county_code = 0 THEN state_code ELSE state_code * 1000 + county_code END AS fips,
       CASE WHEN county_code = 0 THEN state_name ELSE county_name || ' (' || state_name || ')' END AS label
FROM census_population
"""


def children_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's county names, sorted by code point."""
    return R.children_by_parent(load_regions(spark, data_dir))


CHILDREN_BY_PARENT_SQL = """
SELECT s.state_name,
       coalesce(list_sort(list(c.county_name) FILTER (WHERE c.county_name IS NOT NULL)), []) AS counties
FROM (SELECT state_code, state_name FROM census_population WHERE county_code = 0) s
LEFT JOIN (SELECT state_code, county_name FROM census_population WHERE county_code <> 0) c USING (state_code)
GROUP BY s.state_name
"""


# ---------------------------------------------------------------- codes and names

def map_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census states with their postal codes from the activity feed."""
    return R.map_codes(load_regions(spark, data_dir), _activity(spark, data_dir))


_POSTAL_CTE = """
postal AS (
    SELECT sub_region_1 AS state_name, min(substr(iso_3166_2_code, 4, 2)) AS postal
    FROM mobility_reports
    WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NULL
      AND starts_with(iso_3166_2_code, 'US-') AND length(iso_3166_2_code) >= 5
    GROUP BY 1
)"""

MAP_CODES_SQL = f"""
WITH {_POSTAL_CTE}
SELECT state_code AS fips, c.state_name, p.postal
FROM census_population c LEFT JOIN postal p USING (state_name)
WHERE county_code = 0
"""


def normalized_names(regions: DataFrame, activity: DataFrame) -> DataFrame:
    """Census and activity county names beside their normalised forms."""
    cen = R.counties(regions).select(F.lit("census").alias("side"), F.col("county_name").alias("name")).distinct()
    act = R.activity_county_rows(activity).select(F.lit("activity").alias("side"), F.col("sub_region_2").alias("name")).distinct()
    return cen.withColumn("normalized", N.census_name_for_activity("name")).unionByName(
        act.withColumn("normalized", N.activity_name("name"))
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered rewrite rules applied to census and activity county names."""
    return normalized_names(load_regions(spark, data_dir), _activity(spark, data_dir))


_CENSUS_NORM = (
    "replace(replace(replace(replace(replace({c}, ' city', ''), ' Municipality', ''), "
    "' Census Area', ''), ' City and Borough', ''), ' Borough', '')"
)
_ACTIVITY_NORM = "replace(replace({c}, ' Borough', ''), 'La Salle Parish', 'LaSalle Parish')"

NORMALIZE_NAMES_SQL = f"""
SELECT DISTINCT 'census' AS side, county_name AS name, {_CENSUS_NORM.format(c='county_name')} AS normalized
FROM census_population WHERE county_code <> 0
UNION ALL
SELECT DISTINCT 'activity', sub_region_2, {_ACTIVITY_NORM.format(c='sub_region_2')}
FROM mobility_reports WHERE country_region_code = 'US' AND sub_region_2 IS NOT NULL
"""


def match_by_composite_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census counties keyed to activity county names by state and normalised name."""
    regions = load_regions(spark, data_dir)
    pairs = R.activity_county_rows(_activity(spark, data_dir)).select("sub_region_1", "sub_region_2").distinct()
    m = R.match_counties_by_name(regions, pairs, "sub_region_1", "sub_region_2")
    return m.select("fips", F.col("sub_region_2").alias("feed_name"))


MATCH_BY_COMPOSITE_NAME_SQL = f"""
WITH cen AS (
    SELECT state_code * 1000 + county_code AS fips, state_name, {_CENSUS_NORM.format(c='county_name')} AS m
    FROM census_population WHERE county_code <> 0
),
feed AS (
    SELECT DISTINCT sub_region_1, sub_region_2, {_ACTIVITY_NORM.format(c='sub_region_2')} AS m
    FROM mobility_reports WHERE country_region_code = 'US' AND sub_region_2 IS NOT NULL
)
SELECT cen.fips, feed.sub_region_2 AS feed_name
FROM cen LEFT JOIN feed ON feed.sub_region_1 = cen.state_name AND feed.m = cen.m
"""


def audit_county_match(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per census state, whether the activity feed's county names match census counties.

    The unmatched names of both sides are written to ``unmatched_names``.
    """
    out_dir = out_dir or scratch_path(spark, "county-match")
    summary, details = audit_county_match_with_details(spark, data_dir)
    store.stored(details, f"{out_dir}/unmatched_names")
    return summary


def audit_county_match_with_details(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The audit summary and the unmatched county and feed names behind it."""
    regions = load_regions(spark, data_dir)
    feed = R.activity_county_rows(_activity(spark, data_dir))
    return R.audit_county_match(regions, feed, "sub_region_1", "sub_region_2")


AUDIT_COUNTY_MATCH_SQL = f"""
WITH st AS (SELECT state_name FROM census_population WHERE county_code = 0),
cen AS (SELECT state_name, {_CENSUS_NORM.format(c='county_name')} AS m
        FROM census_population WHERE county_code <> 0),
feed AS (SELECT DISTINCT sub_region_1 AS state_name, {_ACTIVITY_NORM.format(c='sub_region_2')} AS m
         FROM mobility_reports WHERE country_region_code = 'US' AND sub_region_2 IS NOT NULL),
counts AS (
    SELECT st.state_name,
           (SELECT count(DISTINCT m) FROM cen WHERE cen.state_name = st.state_name) AS census_names,
           (SELECT count(*) FROM feed WHERE feed.state_name = st.state_name) AS feed_names,
           (SELECT count(*) FROM cen WHERE cen.state_name = st.state_name
               AND NOT EXISTS (SELECT 1 FROM feed WHERE feed.state_name = cen.state_name AND feed.m = cen.m)) AS unmatched
    FROM st
)
SELECT state_name, CAST(census_names AS BIGINT) AS census_names, CAST(feed_names AS BIGINT) AS feed_names,
       CAST(unmatched AS BIGINT) AS unmatched, unmatched = census_names - feed_names AS ok
FROM counts
"""


def classify_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level of each activity row: foreign, nation, state or county."""
    a = _activity(spark, data_dir)
    return a.select("source_line", R.classify_activity_level(a).alias("level"))


CLASSIFY_LEVEL_SQL = """
SELECT source_line,
       CASE WHEN country_region_code <> 'US' THEN 'foreign'
            WHEN sub_region_1 IS NULL THEN 'nation'
            WHEN sub_region_2 IS NULL THEN 'state' ELSE 'county' END AS level
FROM mobility_reports
"""


def district_as_county(activity: DataFrame, regions: DataFrame) -> DataFrame:
    """The district's state-level activity rows relabelled with its county key."""
    name = R.states(regions).where(F.col("fips") == K.DISTRICT_STATE_FIPS).select(
        F.col("state_name").alias("sub_region_1")
    )
    rows = R.activity_state_rows(activity).join(name, "sub_region_1", "left_semi")
    return rows.withColumn("fips", F.lit(K.DISTRICT_COUNTY_FIPS).cast("int"))


def alias_across_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district's state activity rows copied to its county key."""
    rows = district_as_county(_activity(spark, data_dir), load_regions(spark, data_dir))
    return rows.select("fips", "date", "source_line", "retail_and_recreation_percent_change_from_baseline")


ALIAS_ACROSS_LEVELS_SQL = """
SELECT 11001 AS fips, date, source_line, retail_and_recreation_percent_change_from_baseline
FROM mobility_reports
WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NULL
  AND sub_region_1 IN (SELECT state_name FROM census_population WHERE county_code = 0 AND state_code = 11)
"""
