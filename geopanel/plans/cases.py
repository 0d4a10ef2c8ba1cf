"""Case panels: county cases from the county-era snapshots, and state plus national
cases stitched from four source eras.

Plan shape for both: one partial aggregate on (fips, date) merges repeated
lines, a join places the facts on the region-by-report-date grid (the date
side is calendar-bounded and broadcast), and one window stack partitioned by
fips derives every change.  The plan does not grow with the number of days
or regions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.functions import keys as K
from geopanel.functions import numbers as M
from geopanel.operators import calendar as C
from geopanel.operators import dedupe
from geopanel.operators import regions as R
from geopanel.operators import series as S
from geopanel.operators import snapshots as SN
from geopanel.operators import totals as T
from geopanel.plans import sql as Q
from geopanel.plans.series import status_report_from
from geopanel.plans.snapshots import county_sums_by_state, in_scope_lines, resolve_free_text, us_on_land
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB

COUNTS = ("confirmed", "deaths", "recovered")
STATE_EXTRAS = ("tested", "hospitalized", "incident_rate", "fatality_ratio", "testing_rate", "hospitalization_rate")

# Per-capita rates derived for each panel: output name -> measure.
RATE_COLUMNS = {
    "confirmed_rate": "confirmed",
    "death_rate": "deaths",
    "d_confirmed_rate": "d_confirmed",
    "d_deaths_rate": "d_deaths",
    "d2_confirmed_rate": "d2_confirmed",
    "d2_deaths_rate": "d2_deaths",
    "confirmed_wk_rate": "confirmed_wk",
    "deaths_wk_rate": "deaths_wk",
    "d2_confirmed_wk_rate": "d2_confirmed_wk",
    "d2_deaths_wk_rate": "d2_deaths_wk",
}


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))


def fill_counts(panel: DataFrame) -> DataFrame:
    """Missing confirmed and deaths become 0 (no carry-forward); recovered stays missing."""
    return panel.withColumns(
        {
            "confirmed": F.coalesce(F.col("confirmed"), F.lit(0)).cast("long"),
            "deaths": F.coalesce(F.col("deaths"), F.lit(0)).cast("long"),
        }
    )


def with_rates(panel: DataFrame) -> DataFrame:
    return panel.withColumns({out: M.per_capita_rate(src, "population") for out, src in RATE_COLUMNS.items()})


def active(panel: DataFrame) -> DataFrame:
    return panel.withColumn(
        "active", (F.col("confirmed") - F.col("deaths") - F.col("recovered").cast("double")).cast("double")
    )


# ---------------------------------------------------------------- build_county_cases

def county_panel_of(merged: DataFrame, days: DataFrame, regions: DataFrame) -> DataFrame:
    """The county panel from ``merged``, one row per key and date, on the report ``days``."""
    counties = R.counties(regions).select("fips", "population", "pop_change")
    panel = fill_counts(C.grid(counties, days).join(merged, ["fips", "date"], "left"))
    panel = panel.withColumn("recovered", F.col("recovered").cast("double"))
    panel = S.with_changes(panel, ["confirmed", "deaths"], second=["confirmed", "deaths"])
    return active(with_rates(panel))


def county_case_panel(raw_cases: DataFrame, regions: DataFrame) -> DataFrame:
    """The full county panel: counts, eight changes, ten rates and active cases."""
    lines = SN.typed_case_lines(raw_cases)
    era = lines.where(F.col("fips").isNotNull() & (F.col("date") >= F.lit(D.COUNTY_ERA_START).cast("date")))
    merged = dedupe.merge_duplicates(era, firsts=())
    return county_panel_of(merged, SN.report_days(lines, D.COUNTY_ERA_START), regions)


def unmatched_case_keys(raw_cases: DataFrame, regions: DataFrame) -> DataFrame:
    """County-era keys in the feed that match no census county, with their line counts."""
    lines = SN.county_era_lines(raw_cases)
    keys = lines.groupBy("fips").agg(F.count("*").alias("lines"), F.min("province_state").alias("province_state"))
    return keys.join(R.counties(regions).select("fips"), "fips", "left_anti")


COUNTY_CASE_COLUMNS = (
    "fips",
    "date",
    "confirmed",
    "deaths",
    "recovered",
    "d_confirmed",
    "d_deaths",
    "confirmed_wk",
    "deaths_wk",
    "d2_confirmed",
    "confirmed_rate",
    "active",
)


def build_county_cases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily county case panel from the county-era snapshots.

    The full panel is written to ``county_cases``, and the feed keys that match
    no county to ``county_cases_unmatched``.
    """
    out_dir = out_dir or scratch_path(spark, "county-cases")
    raw, regions = TB.read_table(spark, data_dir, TB.CASES), _regions(spark, data_dir)
    store.stored(unmatched_case_keys(raw, regions), f"{out_dir}/county_cases_unmatched")
    panel = store.stored(county_case_panel(raw, regions), f"{out_dir}/county_cases")
    return panel.select(*COUNTY_CASE_COLUMNS)


# The county panel's counts on the census-county by report-date grid, as SQL.
COUNTY_PANEL_CTES = f"""{Q.CASE_LINES_CTE}, {Q.CENSUS_CTE},
days AS (SELECT DISTINCT date FROM case_lines WHERE date >= DATE '2020-03-22'),
merged AS (
    SELECT fips, date,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(confirmed), 0), 0) ELSE max(confirmed) END AS confirmed,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(deaths), 0), 0) ELSE max(deaths) END AS deaths,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(recovered), 0), 0) ELSE max(recovered) END AS recovered
    FROM case_lines WHERE fips IS NOT NULL AND date >= DATE '2020-03-22' GROUP BY fips, date
),
panel AS (
    SELECT r.fips, d.date, r.population,
           CAST(coalesce(m.confirmed, 0) AS BIGINT) AS confirmed, CAST(coalesce(m.deaths, 0) AS BIGINT) AS deaths,
           CAST(m.recovered AS DOUBLE) AS recovered
    FROM regions r CROSS JOIN days d LEFT JOIN merged m ON m.fips = r.fips AND m.date = d.date
    WHERE NOT r.is_state
)"""

BUILD_COUNTY_CASES_SQL = f"""
WITH {COUNTY_PANEL_CTES},
ch AS (
    SELECT *,
           (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed,
           (deaths - lag(deaths) OVER w) / (date - lag(date) OVER w) AS d_deaths,
           (confirmed - lag(confirmed, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS confirmed_wk,
           (deaths - lag(deaths, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS deaths_wk
    FROM panel WINDOW w AS (PARTITION BY fips ORDER BY date)
)
SELECT fips, date, confirmed, deaths, recovered, d_confirmed, d_deaths, confirmed_wk, deaths_wk,
       (d_confirmed - lag(d_confirmed) OVER w) / (date - lag(date) OVER w) AS d2_confirmed,
       {Q.round2("(confirmed / nullif(CAST(population AS DOUBLE), 0)) * 100000")} AS confirmed_rate,
       confirmed - deaths - recovered AS active
FROM ch WINDOW w AS (PARTITION BY fips ORDER BY date)
"""


# ---------------------------------------------------------------- stitch_eras, build_state_cases

def stitched_state_counts(raw_cases: DataFrame, raw_states: DataFrame, regions: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per census state and report date, counts taken from the era of that date.

    * before the free-text end: US world-file lines in scope, places resolved
      to state names, summed by state name;
    * until the county era: US world-file lines in scope summed by exact state name;
    * until the state-file era: merged county rows summed by the feed's state name;
    * from the state-file era: the state files, merged per key and date, with
      the six extra state measures (missing before this era).
    """
    states = R.states(regions).select("fips", "state_name")
    typed = SN.typed_case_lines(raw_cases)
    county_start = F.lit(D.COUNTY_ERA_START).cast("date")
    state_start = F.lit(D.STATE_FILE_ERA_START).cast("date")
    free_end = F.lit(D.FREE_TEXT_ERA_END).cast("date")

    world = in_scope_lines(SN.case_lines(raw_cases, us_on_land() & (F.col("date") < county_start)), typed)
    postal = R.postal_codes(activity).groupBy("postal").agg(F.min("state_name").alias("state_name"))
    world = resolve_free_text(world, postal).withColumn(
        "state", F.when(F.col("date") < free_end, F.col("state")).otherwise(F.col("province_state"))
    )
    world_days = SN.report_days(typed.where(F.col("date") < county_start))
    world_sums = T.sum_to_parent(world, states, world_days, name_col="state")

    county_lines = typed.where((F.col("date") >= county_start) & (F.col("date") < state_start))
    county_days = SN.report_days(county_lines)
    county_sums = county_sums_by_state(county_lines, regions, county_days)

    early = (
        world_sums.unionByName(county_sums)
        .join(states, "state_name")
        .select("fips", "date", *COUNTS)
        .withColumn("era", F.when(F.col("date") < free_end, F.lit("world_free_text")).when(F.col("date") < county_start, F.lit("world")).otherwise(F.lit("county")))
    )

    st_lines = SN.state_lines(raw_states).where(
        F.col("date").isNotNull() & (F.col("date") >= state_start) & F.col("fips").isNotNull()
    )
    merged = dedupe.merge_duplicates(st_lines, counts=COUNTS, firsts=STATE_EXTRAS)
    st_days = SN.report_days(st_lines)
    late = C.grid(states.select("fips"), st_days).join(merged, ["fips", "date"], "left").withColumn("era", F.lit("state"))
    extras = {c: F.lit(None).cast("double" if "rate" in c or "ratio" in c else "long") for c in STATE_EXTRAS}
    return early.withColumns(extras).unionByName(late.select("fips", "date", *COUNTS, *STATE_EXTRAS, "era"))


def stitch_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """One state series from the world, county and state snapshot eras, chosen by date."""
    out = stitched_state_counts(
        TB.read_table(spark, data_dir, TB.CASES),
        TB.read_table(spark, data_dir, TB.STATES),
        _regions(spark, data_dir),
        TB.read_table(spark, data_dir, TB.ACTIVITY),
    )
    return out.select("fips", "date", "era", *COUNTS)


# The stitched series restated: each era's rows on the census-state by report-date grid.
_SNAPSHOT_MERGE = """
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(confirmed), 0), 0) ELSE max(confirmed) END AS confirmed,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(deaths), 0), 0) ELSE max(deaths) END AS deaths,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(recovered), 0), 0) ELSE max(recovered) END AS recovered"""

STITCH_ERAS_SQL = f"""
WITH {Q.CASE_LINES_CTE}, {Q.CENSUS_CTE},
states AS (SELECT fips, state_name FROM regions WHERE is_state),
terr AS (SELECT DISTINCT province_state FROM case_lines WHERE fips BETWEEN 60 AND 78),
state_postal AS (
    SELECT sub_region_1 AS state_name, min(substr(iso_3166_2_code, 4, 2)) AS postal
    FROM mobility_reports
    WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NULL
      AND starts_with(iso_3166_2_code, 'US-') AND length(iso_3166_2_code) >= 5
    GROUP BY 1
),
codes AS (SELECT postal, min(state_name) AS state_name FROM state_postal GROUP BY postal),
world AS (
    SELECT l.date, l.confirmed, l.deaths, l.recovered,
           CASE WHEN l.date < DATE '2020-03-10'
                THEN coalesce(c.state_name, regexp_replace(l.province_state, '.*, ', ''))
                ELSE l.province_state END AS state_name
    FROM case_lines l LEFT JOIN codes c ON c.postal = regexp_replace(l.province_state, '.*, ', '')
    WHERE l.date < DATE '2020-03-22' AND l.country_region = 'US' AND NOT contains(l.province_state, 'Princess')
      AND l.province_state NOT IN (SELECT province_state FROM terr)
),
world_days AS (SELECT DISTINCT date FROM case_lines WHERE date < DATE '2020-03-22'),
world_sums AS (SELECT state_name, date, sum(confirmed) AS c, sum(deaths) AS d, sum(recovered) AS r FROM world GROUP BY ALL),
county_days AS (SELECT DISTINCT date FROM case_lines WHERE date >= DATE '2020-03-22' AND date < DATE '2020-04-12'),
county_merged AS (
    SELECT fips, date, {_SNAPSHOT_MERGE}, arg_min_null(province_state, source_line) AS state_name
    FROM case_lines
    WHERE fips IS NOT NULL AND date >= DATE '2020-03-22' AND date < DATE '2020-04-12'
      AND fips IN (SELECT fips FROM regions WHERE NOT is_state)
    GROUP BY fips, date
),
county_sums AS (SELECT state_name, date, sum(confirmed) AS c, sum(deaths) AS d, sum(recovered) AS r FROM county_merged GROUP BY ALL),
early AS (
    SELECT s.fips, d.date, x.c, x.d, x.r FROM states s CROSS JOIN world_days d
    LEFT JOIN world_sums x ON x.state_name = s.state_name AND x.date = d.date
    UNION ALL
    SELECT s.fips, d.date, x.c, x.d, x.r FROM states s CROSS JOIN county_days d
    LEFT JOIN county_sums x ON x.state_name = s.state_name AND x.date = d.date
),
state_lines AS (
    SELECT CAST(fips AS INTEGER) AS fips, {Q.report_date()} AS date, source_line, confirmed, deaths, recovered
    FROM state_reports
    WHERE {Q.integral()} AND fips BETWEEN -2147483648 AND 2147483647
),
state_era AS (SELECT * FROM state_lines WHERE date IS NOT NULL AND date >= DATE '2020-04-12'),
state_days AS (SELECT DISTINCT date FROM state_era),
state_merged AS (SELECT fips, date, {_SNAPSHOT_MERGE} FROM state_era GROUP BY fips, date)
SELECT fips, date,
       CASE WHEN date < DATE '2020-03-10' THEN 'world_free_text' WHEN date < DATE '2020-03-22' THEN 'world' ELSE 'county' END AS era,
       CAST(coalesce(c, 0) AS BIGINT) AS confirmed, CAST(coalesce(d, 0) AS BIGINT) AS deaths,
       CAST(coalesce(r, 0) AS BIGINT) AS recovered
FROM early
UNION ALL
SELECT s.fips, d.date, 'state' AS era, m.confirmed, m.deaths, m.recovered
FROM states s CROSS JOIN state_days d LEFT JOIN state_merged m ON m.fips = s.fips AND m.date = d.date
"""


def state_case_panel(stitched: DataFrame, regions: DataFrame) -> DataFrame:
    """State and national panel: counts, tests, hospital measures, changes, rates, active."""
    pop = R.states(regions).select("fips", "population", "pop_change")
    filled = fill_counts(stitched)
    states = filled.join(pop, "fips", "left")
    totals = T.national_totals(filled, pop)
    pop_change = pop.agg(F.sum("pop_change")).scalar()
    nation = (
        T.with_nation_ratios(totals)
        .select(
            F.lit(K.NATION_FIPS).cast("int").alias("fips"),
            "date",
            "confirmed",
            "deaths",
            "recovered",
            "tested",
            "hospitalized",
            F.lit(None).cast("double").alias("incident_rate"),
            F.col("mortality").alias("fatality_ratio"),
            F.col("tested_per_100k").alias("testing_rate"),
            F.col("hospitalized_per_100k").alias("hospitalization_rate"),
            F.lit("nation").alias("era"),
            "population",
            pop_change.cast("long").alias("pop_change"),
        )
    )
    panel = states.select(*nation.columns).unionByName(nation)
    panel = S.with_changes(panel, ["confirmed", "deaths", "tested"], second=["confirmed", "deaths"])
    return active(with_rates(panel.withColumn("recovered", F.col("recovered").cast("double"))))


def build_state_cases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily state and national case panel over all four source eras."""
    regions = _regions(spark, data_dir)
    stitched = stitched_state_counts(
        TB.read_table(spark, data_dir, TB.CASES),
        TB.read_table(spark, data_dir, TB.STATES),
        regions,
        TB.read_table(spark, data_dir, TB.ACTIVITY),
    )
    # The state rows and the national totals both read the stitched series.  It
    # holds at most one row per state and report day, so it is written once to
    # the shared folder (cutting its lineage) instead of scanning the snapshot
    # feeds twice.
    staged = scratch_path(spark, "state-series")
    stitched.write.parquet(staged)
    panel = state_case_panel(spark.read.parquet(staged), regions)
    if out_dir:
        panel.write.mode("overwrite").parquet(f"{out_dir}/state_cases")
    return panel


# ---------------------------------------------------------------- county_status_report

def county_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status per county: totals, daily change and the dead, recovered and
    active shares of confirmed, from the county case panel.

    The same report as the state one, over the county panel (every census
    county on every county-era report day); the latest row per county is one
    partial aggregate.
    """
    raw, regions = TB.read_table(spark, data_dir, TB.CASES), _regions(spark, data_dir)
    panel = county_case_panel(raw, regions).select("fips", "date", "confirmed", "deaths", "recovered")
    return status_report_from(panel)


COUNTY_STATUS_REPORT_SQL = f"""
WITH {COUNTY_PANEL_CTES},
d AS (
    SELECT *, (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed,
           row_number() OVER (PARTITION BY fips ORDER BY date DESC) AS rn
    FROM panel WINDOW w AS (PARTITION BY fips ORDER BY date)
),
last AS (SELECT *, confirmed - deaths - recovered AS active,
                recovered IS NOT NULL AND recovered <> 0 AND confirmed - deaths - recovered >= 0 AS visible
         FROM d WHERE rn = 1)
SELECT fips, date, confirmed, deaths, recovered, d_confirmed,
       (deaths / nullif(CAST(confirmed AS DOUBLE), 0)) * 100 AS dead_pct,
       CASE WHEN visible THEN (recovered / nullif(CAST(confirmed AS DOUBLE), 0)) * 100 END AS recovered_pct,
       CASE WHEN visible THEN (active / nullif(CAST(confirmed AS DOUBLE), 0)) * 100 END AS active_pct
FROM last
"""


# ---------------------------------------------------------------- recent_county_trends

def recent_months(panel: DataFrame, days: int, preceding: int) -> tuple[DataFrame, dt.date]:
    """The months of ``panel`` that hold its last ``days`` days and ``preceding`` report days before them.

    ``panel`` is stored by ``month``.  Also returns the first of the last days.
    Months are added one by one from the latest back, as reports may have gaps; only their dates are read.
    """
    months = sorted((row["month"] for row in panel.select("month").distinct().collect()), reverse=True)
    found: set[dt.date] = set()
    start = dt.date.max
    for count, month in enumerate(months, 1):
        found |= {row["date"] for row in panel.where(F.col("month") == month).select("date").distinct().collect()}
        start = max(found) - dt.timedelta(days=days - 1)
        if sum(day < start for day in found) >= preceding:
            months = months[:count]
            break
    return panel.where(F.col("month").isin(months)), start


def recent_trends(panel: DataFrame, days: int = 90, preceding: int = 6) -> DataFrame:
    """New cases per day of each county in the last ``days`` days, and their mean over ``preceding`` more reports."""
    recent, start = recent_months(panel, days, preceding)
    smooth = recent.select("fips", "date", "d_confirmed", S.trailing_mean("d_confirmed", preceding).alias("smooth"))
    return smooth.where(F.col("date") >= F.lit(start))


def recent_county_trends(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """The last 90 days of new cases in every county, smoothed over a week, read from the panel stored by month.

    ``panel`` is the stored panel, such as the one that the case streams keep
    current; without it, one is built.
    """
    if panel is None:
        path = f"{scratch_path(spark, 'county-months')}/county_cases"
        built = county_case_panel(TB.read_table(spark, data_dir, TB.CASES), _regions(spark, data_dir))
        store.write_table(built.withColumn("month", F.trunc("date", "month")), path, partition_by=["month"])
        panel = store.read_table(spark, path)
    return recent_trends(panel)


RECENT_COUNTY_TRENDS_SQL = f"""
WITH {COUNTY_PANEL_CTES},
changes AS (SELECT fips, date, (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed
            FROM panel WINDOW w AS (PARTITION BY fips ORDER BY date)),
smoothed AS (SELECT *, CASE WHEN count(d_confirmed) OVER w = 7 THEN sum(d_confirmed) OVER w / 7 END AS smooth
             FROM changes WINDOW w AS (PARTITION BY fips ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT * FROM smoothed WHERE date > (SELECT max(date) FROM smoothed) - INTERVAL 90 DAY
"""
