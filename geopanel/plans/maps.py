"""Map queries: latest cross-sections, colour-scale limits, legend breaks and map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import formats as FM
from geopanel.functions import keys as K
from geopanel.operators import cross_section as X
from geopanel.operators import regions as R
from geopanel.operators import series as S
from geopanel.operators import snapshots as SN
from geopanel.plans import cases
from geopanel.plans import sql as Q
from geopanel.sources import tables as TB


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.state_series(TB.read_table(spark, data_dir, TB.STATES))


def latest_confirmed(series: DataFrame) -> DataFrame:
    """(fips, value): each state's confirmed count on its latest date, NULL if missing there."""
    return S.latest_row(series, ["fips"], ["confirmed"]).select("fips", F.col("confirmed").alias("value"))


_LATEST_CTE = """
latest AS (
    SELECT fips, confirmed AS value FROM (
        SELECT *, row_number() OVER (PARTITION BY fips ORDER BY date DESC) AS rn FROM state_series
    ) WHERE rn = 1
)"""


def latest_cross_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest confirmed count of every state with a postal code, keyed by the code."""
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    codes = R.map_codes(regions, TB.read_table(spark, data_dir, TB.ACTIVITY)).where(F.col("postal").isNotNull())
    return latest_confirmed(_series(spark, data_dir)).join(codes, "fips").select("postal", "value")


LATEST_CROSS_SECTION_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_LATEST_CTE},
postal AS (
    SELECT sub_region_1 AS state_name, min(substr(iso_3166_2_code, 4, 2)) AS postal
    FROM mobility_reports
    WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NULL
      AND starts_with(iso_3166_2_code, 'US-') AND length(iso_3166_2_code) >= 5
    GROUP BY 1
),
codes AS (SELECT state_code AS fips, p.postal FROM census_population c JOIN postal p USING (state_name)
          WHERE county_code = 0)
SELECT codes.postal, latest.value FROM latest JOIN codes USING (fips)
"""


def robust_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour-scale limits of the latest confirmed cross-section of states."""
    return X.robust_range(latest_confirmed(_series(spark, data_dir)), "value")


def _range_sql(values: str) -> str:
    return f"""
stats AS (
    SELECT quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.95) AS p95,
           quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99,
           CAST(min(value) AS DOUBLE) AS vmin, CAST(max(value) AS DOUBLE) AS vmax
    FROM {values}
),
limits AS (
    SELECT CASE WHEN p05 <> p95 THEN p05 WHEN p01 <> p99 THEN p01 ELSE vmin END AS lo,
           CASE WHEN p05 <> p95 THEN p95 WHEN p01 <> p99 THEN p99 ELSE vmax END AS hi
    FROM stats
)"""


ROBUST_RANGE_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_LATEST_CTE}, {_range_sql('latest')}
SELECT lo, hi FROM limits
"""


def scale_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five legend breaks and the scale kind for the latest confirmed cross-section."""
    return X.scale_breaks(robust_range(spark, data_dir))


SCALE_BREAKS_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_LATEST_CTE}, {_range_sql('latest')}
SELECT CAST(i AS INTEGER) AS i, lo + (i * (hi - lo)) / 4 AS value,
       CASE WHEN lo < 0 AND hi > 0 THEN 'diverging' ELSE 'sequential' END AS kind
FROM limits CROSS JOIN range(5) t(i)
"""


# ---------------------------------------------------------------- boundaries and layers

def boundaries(features: DataFrame) -> DataFrame:
    """One row per map feature keyed by fips; territory counties (60000 and above) dropped."""
    fips = F.col("geoid").try_cast("int")
    return features.where(~((F.col("level") == "county") & (fips >= K.TERRITORY_COUNTY_MIN))).select(
        fips.alias("fips"), "level", "name", "geometry"
    )


def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map features as rows keyed by fips, without territory counties."""
    return boundaries(TB.read_table(spark, data_dir, TB.BOUNDARIES))


LOAD_BOUNDARIES_SQL = """
SELECT TRY_CAST(geoid AS INTEGER) AS fips, level, name, geometry FROM boundary_features
WHERE NOT (level = 'county' AND TRY_CAST(geoid AS INTEGER) >= 60000)
"""


def map_layer_from(features: DataFrame, values: DataFrame, label=FM.integer_label) -> DataFrame:
    """Per feature: raw value, filled value, the colour range taken before filling, and a label
    (``label`` maps the value column to text; whole numbers by default)."""
    layer = features.select("fips", "name").join(values, "fips", "left").withColumn("value", F.col("value").cast("double"))
    limits = X.robust_range(layer, "value")
    filled = X.fill_with_minimum(layer, "value", "filled")
    return filled.select(
        "fips",
        "name",
        "value",
        "filled",
        limits.select("lo").scalar().alias("lo"),
        limits.select("hi").scalar().alias("hi"),
        label("value").alias("label"),
    )


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """State map layer of the latest confirmed counts."""
    features = load_boundaries(spark, data_dir).where(F.col("level") == "state")
    return map_layer_from(features, latest_confirmed(_series(spark, data_dir)))


MAP_LAYER_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_LATEST_CTE},
layer AS (
    SELECT b.fips, b.name, CAST(l.value AS DOUBLE) AS value
    FROM (SELECT TRY_CAST(geoid AS INTEGER) AS fips, name FROM boundary_features WHERE level = 'state') b
    LEFT JOIN latest l USING (fips)
), {_range_sql('layer')}
SELECT fips, name, value, coalesce(value, (SELECT min(value) FROM layer)) AS filled, lo, hi,
       coalesce(format('{{:,}}', CAST(trunc(value) AS BIGINT)), '(unknown)') AS label
FROM layer CROSS JOIN limits
"""


# ---------------------------------------------------------------- county_rate_map

def county_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default map: each county's weekly new cases per 100,000 people on the
    county panel's latest report date, on its boundary, with the colour range
    and a two-decimal label.

    The panel is built as for ``build_county_cases``; the latest value per
    county is one partial aggregate, and the boundary join leaves the
    strategy to Spark (both sides grow with the number of counties).
    """
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    panel = cases.county_case_panel(TB.read_table(spark, data_dir, TB.CASES), regions)
    latest = S.latest_row(panel, ["fips"], ["confirmed_wk_rate"])
    values = latest.select("fips", F.col("confirmed_wk_rate").alias("value"))
    features = load_boundaries(spark, data_dir).where(F.col("level") == "county")
    return map_layer_from(features, values, label=FM.decimal_label)


COUNTY_RATE_MAP_SQL = f"""
WITH {Q.CASE_LINES_CTE}, {Q.CENSUS_CTE},
days AS (SELECT DISTINCT date FROM case_lines WHERE date >= DATE '2020-03-22'),
merged AS (
    SELECT fips, date,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(confirmed), 0), 0) ELSE max(confirmed) END AS confirmed
    FROM case_lines WHERE fips IS NOT NULL AND date >= DATE '2020-03-22' GROUP BY fips, date
),
panel AS (
    SELECT r.fips, d.date, r.population, CAST(coalesce(m.confirmed, 0) AS BIGINT) AS confirmed
    FROM regions r CROSS JOIN days d LEFT JOIN merged m ON m.fips = r.fips AND m.date = d.date
    WHERE NOT r.is_state
),
wk AS (
    SELECT fips, date,
           {Q.round2("((confirmed - lag(confirmed, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) / nullif(CAST(population AS DOUBLE), 0)) * 100000")} AS rate
    FROM panel WINDOW w AS (PARTITION BY fips ORDER BY date)
),
latest AS (SELECT fips, rate AS value FROM wk QUALIFY row_number() OVER (PARTITION BY fips ORDER BY date DESC) = 1),
layer AS (
    SELECT b.fips, b.name, CAST(l.value AS DOUBLE) AS value
    FROM (SELECT TRY_CAST(geoid AS INTEGER) AS fips, name FROM boundary_features
          WHERE level = 'county' AND NOT (TRY_CAST(geoid AS INTEGER) >= 60000)) b
    LEFT JOIN latest l USING (fips)
), {_range_sql('layer')}
SELECT fips, name, value, coalesce(value, (SELECT min(value) FROM layer)) AS filled, lo, hi,
       coalesce(format('{{:,.2f}}', value), '(unknown)') AS label
FROM layer CROSS JOIN limits
"""
