"""The case history of states and nation from the first report on, and how forecasts of deaths compare with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.operators import regions as R
from geopanel.operators import series as S
from geopanel.operators import snapshots as SN
from geopanel.operators import totals as T
from geopanel.plans import metrics
from geopanel.plans import sql as Q
from geopanel.plans.cases import COUNTS
from geopanel.plans.snapshots import county_sums_by_state, resolve_free_text
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB


def _day(text: str):
    return F.lit(text).cast("date")


def early_state_counts(raw_cases: DataFrame, regions: DataFrame, activity: DataFrame) -> DataFrame:
    """Counts of every census state on every report date before states had their own files.

    Until the county era, lines name states, at first in free text; a state's
    lines are summed.  Then its counties are.
    """
    states = R.states(regions).select("fips", "state_name")
    typed = SN.typed_case_lines(raw_cases).where(F.col("date") < _day(D.STATE_FILE_ERA_START))
    free_text = F.col("date") < _day(D.FREE_TEXT_ERA_END)
    before_counties = F.col("date") < _day(D.COUNTY_ERA_START)

    on_ship = free_text & F.col("province_state").contains("Princess")
    world = SN.case_lines(raw_cases, (F.col("country_region") == "US") & before_counties & ~on_ship)
    postal = R.postal_codes(activity).groupBy("postal").agg(F.min("state_name").alias("state_name"))
    named = resolve_free_text(world, postal).withColumn("state", F.when(free_text, F.col("state")).otherwise(F.col("province_state")))
    world_sums = T.sum_to_parent(named, states, SN.report_days(typed.where(before_counties)), name_col="state")

    county_lines = typed.where(~before_counties)
    county_sums = county_sums_by_state(county_lines, regions, SN.report_days(county_lines))
    return world_sums.unionByName(county_sums).join(states, "state_name").select("fips", "date", *COUNTS)


def state_history(raw_cases: DataFrame, raw_states: DataFrame, regions: DataFrame, activity: DataFrame) -> DataFrame:
    """States and nation on all report dates, with daily changes that reach across the change of source."""
    codes = R.map_codes(regions, activity)
    attributes = metrics.state_attributes(raw_states, regions, codes)
    early = early_state_counts(raw_cases, regions, activity).join(attributes, "fips")
    sums = early.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("population", *COUNTS)])
    columns = ["fips", "date", "state", "postal", "lat", "long_", "population", *COUNTS]
    late = metrics.upper_panel(raw_states, regions, codes).where(F.col("date") >= _day(D.STATE_FILE_ERA_START))
    history = early.select(columns).unionByName(metrics.with_nation(sums).select(columns)).unionByName(late.select(columns))
    active = F.col("confirmed") - F.col("deaths") - F.col("recovered")
    changes = {f"d_{c}": S.change_per_day(c) for c in ("confirmed", "deaths")}
    return history.withColumns({"active": active, **changes})


def publish_state_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily cases of every state and the nation from the first report on, with names, codes and coordinates.

    The panel is written to ``state_history``.
    """
    out_dir = out_dir or scratch_path(spark, "state-history")
    cases, states, activity = (TB.read_table(spark, data_dir, name) for name in (TB.CASES, TB.STATES, TB.ACTIVITY))
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    return store.stored(state_history(cases, states, regions, activity), f"{out_dir}/state_history")


_STATE_HISTORY_CTES = f"""{Q.STATE_SERIES_CTE}, {Q.CASE_LINES_CTE}, {Q.CENSUS_CTE},
codes AS (
    SELECT sub_region_1 AS state_name, min(substr(iso_3166_2_code, 4, 2)) AS postal FROM mobility_reports
    WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NULL
      AND starts_with(iso_3166_2_code, 'US-') AND length(iso_3166_2_code) >= 5
    GROUP BY 1
),
places AS (
    SELECT fips, arg_min(lat, rank) AS lat, arg_min(long_, rank) AS long_ FROM (
        SELECT CAST(fips AS INTEGER) AS fips, coalesce(lat, 'nan') AS lat, coalesce(long_, 'nan') AS long_,
               row_number() OVER (PARTITION BY fips ORDER BY {Q.report_date()}, source_line DESC) AS rank
        FROM state_reports WHERE {Q.integral()} AND {Q.report_date()} IS NOT NULL)
    GROUP BY fips
),
states AS (
    SELECT r.fips, r.state_name AS state, c.postal, r.population,
           CASE WHEN NOT isnan(p.lat) THEN p.lat END AS lat, CASE WHEN NOT isnan(p.long_) THEN p.long_ END AS long_
    FROM regions r LEFT JOIN codes c USING (state_name) LEFT JOIN places p ON p.fips = r.fips WHERE r.is_state
),
days AS (SELECT DISTINCT date FROM case_lines WHERE date < DATE '2020-04-12'),
merged AS (
    SELECT c.fips, date, any_value(province_state ORDER BY source_line) AS state,
           CASE WHEN count(*) > 1 THEN greatest(coalesce(max(confirmed), 0), 0) ELSE max(confirmed) END AS confirmed,
           CASE WHEN count(*) > 1 THEN greatest(coalesce(max(deaths), 0), 0) ELSE max(deaths) END AS deaths,
           CASE WHEN count(*) > 1 THEN greatest(coalesce(max(recovered), 0), 0) ELSE max(recovered) END AS recovered
    FROM case_lines c JOIN regions r ON r.fips = c.fips AND NOT r.is_state
    WHERE date BETWEEN DATE '2020-03-22' AND DATE '2020-04-11' GROUP BY ALL
),
lines AS (
    SELECT date, CASE WHEN date < DATE '2020-03-10' THEN coalesce(c.state_name, regexp_replace(province_state, '.*, ', '')) ELSE province_state END AS state,
           confirmed, deaths, recovered
    FROM case_lines LEFT JOIN codes c ON date < DATE '2020-03-10' AND c.postal = regexp_replace(province_state, '.*, ', '')
    WHERE country_region = 'US' AND date < DATE '2020-03-22' AND NOT (date < DATE '2020-03-10' AND contains(province_state, 'Princess'))
    UNION ALL SELECT date, state, confirmed, deaths, recovered FROM merged
),
sums AS (SELECT date, state, sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(recovered) AS recovered FROM lines GROUP BY ALL),
early AS (
    SELECT s.*, d.date, coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths, coalesce(recovered, 0) AS recovered
    FROM states s CROSS JOIN days d LEFT JOIN sums USING (state, date)
),
late AS (SELECT s.*, x.date, x.confirmed, x.deaths, x.recovered FROM states s JOIN state_series x USING (fips) WHERE x.date >= DATE '2020-04-12'),
both_eras AS (
    SELECT * FROM early UNION ALL SELECT * FROM late
    UNION ALL
    SELECT 0, 'United States', 'US', sum(population), 37.09, -95.71, date,
           CASE WHEN count(confirmed) = (SELECT count(*) FROM states) THEN sum(confirmed) END,
           CASE WHEN count(deaths) = (SELECT count(*) FROM states) THEN sum(deaths) END, coalesce(sum(recovered), 0)
    FROM (SELECT * FROM early UNION ALL SELECT * FROM late) GROUP BY date
),
history AS (
    SELECT CAST(fips AS INTEGER) AS fips, date, state, postal, lat, long_, CAST(population AS BIGINT) AS population,
           CAST(confirmed AS BIGINT) AS confirmed, CAST(deaths AS BIGINT) AS deaths, CAST(recovered AS BIGINT) AS recovered,
           CAST(confirmed - deaths - recovered AS BIGINT) AS active,
           (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed,
           (deaths - lag(deaths) OVER w) / (date - lag(date) OVER w) AS d_deaths
    FROM both_eras WINDOW w AS (PARTITION BY fips ORDER BY date)
)"""

PUBLISH_STATE_HISTORY_SQL = f"WITH {_STATE_HISTORY_CTES} SELECT * FROM history"


# ---------------------------------------------------------------- score_forecasts

def forecast_scores(forecast: DataFrame, regions: DataFrame, reported: DataFrame) -> DataFrame:
    """How far projected deaths were from those ``reported`` (fips, date, deaths), by state and week ahead.

    A state's first projected date is taken before the join, as it counts even if nothing was reported on it.
    """
    states = R.states(regions).select("fips", F.col("state_name").alias("location_name"))
    projected = forecast.where("mobility_data_type = 'projected'").join(states, "location_name").withColumn("date", D.iso_date("date"))
    start = projected.groupBy("fips").agg(F.min("date").alias("start"))
    known = reported.where("deaths IS NOT NULL").select("fips", "date", "deaths")
    error = F.col("totdea_mean") - F.col("deaths")
    return (
        projected.join(known, ["fips", "date"])
        .join(start, "fips")
        .groupBy("fips", (F.floor(F.datediff("date", "start") / 7) + 1).cast("int").alias("week"))
        .agg(
            F.count("*").alias("days"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
            F.avg(F.when(F.col("deaths").between(F.col("totdea_lower"), F.col("totdea_upper")), 100.0).otherwise(0.0)).alias("in_band"),
        )
    )


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The death forecasts of each state against the deaths reported later, by weeks ahead."""
    cases, states, activity = (TB.read_table(spark, data_dir, name) for name in (TB.CASES, TB.STATES, TB.ACTIVITY))
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    return forecast_scores(TB.read_table(spark, data_dir, TB.FORECAST), regions, state_history(cases, states, regions, activity))


SCORE_FORECASTS_SQL = f"""
WITH {_STATE_HISTORY_CTES},
projected AS (
    SELECT s.fips, CAST(try_strptime(f.date, '%Y-%m-%d') AS DATE) AS date, totdea_mean, totdea_lower, totdea_upper
    FROM hospital_forecast f JOIN states s ON s.state = f.location_name WHERE mobility_data_type = 'projected'
),
counted AS (SELECT *, min(date) OVER (PARTITION BY fips) AS start FROM projected)
SELECT c.fips, CAST((c.date - start) // 7 + 1 AS INTEGER) AS week, count(*) AS days, avg(totdea_mean - deaths) AS bias,
       avg(abs(totdea_mean - deaths)) AS mean_abs_error, avg(CASE WHEN deaths BETWEEN totdea_lower AND totdea_upper THEN 100.0 ELSE 0 END) AS in_band
FROM counted c JOIN history h ON h.fips = c.fips AND h.date = c.date AND h.deaths IS NOT NULL
GROUP BY ALL
"""
