"""Jobs over the state series: changes, smoothing, latest values and rates.

The state series is the state snapshot feed keyed 1..56, one row per key and
report date with the highest source line winning.  Every job below is one
partial aggregate (the dedupe) followed by windows partitioned by fips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import numbers as M
from geopanel.operators import regions as R
from geopanel.operators import series as S
from geopanel.operators import snapshots as SN
from geopanel.operators import totals as T
from geopanel.plans import sql as Q
from geopanel.sources import tables as TB


def load_state_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.state_series(TB.read_table(spark, data_dir, TB.STATES))


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))


# ---------------------------------------------------------------- daily_change

def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change per day of cumulative confirmed counts, looking back one row."""
    s = load_state_series(spark, data_dir)
    return s.select("fips", "date", S.change_per_day("confirmed").alias("d_confirmed"))


DAILY_CHANGE_SQL = f"""
WITH {Q.STATE_SERIES_CTE}
SELECT fips, date,
       (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed
FROM state_series
WINDOW w AS (PARTITION BY fips ORDER BY date)
"""


# ---------------------------------------------------------------- period_change

def period_change(spark: SparkSession, data_dir: str, n: int = 7) -> DataFrame:
    """Change per ``n`` days of cumulative confirmed counts, looking back ``n`` rows."""
    s = load_state_series(spark, data_dir)
    return s.select("fips", "date", S.change_per_period("confirmed", n).alias("confirmed_wk"))


PERIOD_CHANGE_SQL = f"""
WITH {Q.STATE_SERIES_CTE}
SELECT fips, date,
       (confirmed - lag(confirmed, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS confirmed_wk
FROM state_series
WINDOW w AS (PARTITION BY fips ORDER BY date)
"""


# ---------------------------------------------------------------- second_change

def second_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in the daily and weekly changes of confirmed counts."""
    s = S.with_changes(load_state_series(spark, data_dir), ["confirmed"], second=["confirmed"])
    return s.select("fips", "date", "d2_confirmed", "d2_confirmed_wk")


SECOND_CHANGE_SQL = f"""
WITH {Q.STATE_SERIES_CTE},
first AS (
    SELECT fips, date,
           (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed,
           (confirmed - lag(confirmed, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS confirmed_wk
    FROM state_series
    WINDOW w AS (PARTITION BY fips ORDER BY date)
)
SELECT fips, date,
       (d_confirmed - lag(d_confirmed) OVER w) / (date - lag(date) OVER w) AS d2_confirmed,
       (confirmed_wk - lag(confirmed_wk, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS d2_confirmed_wk
FROM first
WINDOW w AS (PARTITION BY fips ORDER BY date)
"""


# ---------------------------------------------------------------- running_average

def smoothed_daily_change(series: DataFrame, preceding: int) -> DataFrame:
    """Daily change of confirmed and its trailing mean over ``preceding + 1`` rows."""
    d = series.withColumn("d_confirmed", S.change_per_day("confirmed"))
    return d.withColumn("avg", S.trailing_mean("d_confirmed", preceding))


def running_average(spark: SparkSession, data_dir: str, preceding: int = 7) -> DataFrame:
    """Trailing mean of daily new cases over this row and ``preceding`` earlier rows."""
    s = smoothed_daily_change(load_state_series(spark, data_dir), preceding)
    return s.select("fips", "date", "avg")


_SMOOTHED_CTE = """
changes AS (
    SELECT fips, date, (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed
    FROM state_series WINDOW w AS (PARTITION BY fips ORDER BY date)
),
smoothed AS (
    SELECT fips, date, d_confirmed,
           CASE WHEN count(d_confirmed) OVER f = {size} THEN sum(d_confirmed) OVER f / {size} END AS avg
    FROM changes
    WINDOW f AS (PARTITION BY fips ORDER BY date ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW)
)"""


def _smoothed_cte(preceding: int) -> str:
    return _SMOOTHED_CTE.format(size=preceding + 1, preceding=preceding)


RUNNING_AVERAGE_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_smoothed_cte(7)}
SELECT fips, date, avg FROM smoothed
"""


# ---------------------------------------------------------------- date_window

def date_window(spark: SparkSession, data_dir: str, days: int = 90, preceding: int = 7) -> DataFrame:
    """Smoothed series limited to the last ``days`` days before the latest date of the selection.

    Smoothing runs on the whole series first, so the first rows of the
    window have their full history.
    """
    s = smoothed_daily_change(load_state_series(spark, data_dir), preceding)
    return S.within_days_of_latest(s.select("fips", "date", "avg"), days)


DATE_WINDOW_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_smoothed_cte(7)}
SELECT fips, date, avg FROM smoothed
WHERE date > (SELECT max(date) FROM smoothed) - INTERVAL 90 DAY
"""


# ---------------------------------------------------------------- latest_value

def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's last row: date, confirmed and recovered, kept even when missing."""
    return S.latest_row(load_state_series(spark, data_dir), ["fips"], ["confirmed", "recovered"])


LATEST_VALUE_SQL = f"""
WITH {Q.STATE_SERIES_CTE}
SELECT fips, date, confirmed, recovered FROM (
    SELECT *, row_number() OVER (PARTITION BY fips ORDER BY date DESC) AS rn FROM state_series
) WHERE rn = 1
"""


# ---------------------------------------------------------------- per_capita_rates

def state_population(regions: DataFrame) -> DataFrame:
    return R.states(regions).select("fips", "population")


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed, deaths and weekly new cases per 100,000 people, rounded to two decimals."""
    s = load_state_series(spark, data_dir).withColumn("confirmed_wk", S.change_per_period("confirmed", 7))
    pop = state_population(load_regions(spark, data_dir))
    j = s.join(pop, "fips", "left")
    return j.select(
        "fips",
        "date",
        M.per_capita_rate("confirmed", "population").alias("confirmed_rate"),
        M.per_capita_rate("deaths", "population").alias("death_rate"),
        M.per_capita_rate("confirmed_wk", "population").alias("confirmed_wk_rate"),
    )


PER_CAPITA_RATES_SQL = f"""
WITH {Q.STATE_SERIES_CTE},
wk AS (
    SELECT fips, date, confirmed, deaths,
           (confirmed - lag(confirmed, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS confirmed_wk
    FROM state_series WINDOW w AS (PARTITION BY fips ORDER BY date)
),
pop AS (SELECT state_code AS fips, CAST(pop_estimate_2019 AS DOUBLE) AS population
        FROM census_population WHERE county_code = 0)
SELECT fips, date,
       {Q.round2("(confirmed / nullif(population, 0)) * 100000")} AS confirmed_rate,
       {Q.round2("(deaths / nullif(population, 0)) * 100000")} AS death_rate,
       {Q.round2("(confirmed_wk / nullif(population, 0)) * 100000")} AS confirmed_wk_rate
FROM wk LEFT JOIN pop USING (fips)
"""


# ---------------------------------------------------------------- national totals

def census_state_population(regions: DataFrame) -> DataFrame:
    return R.states(regions).select("fips", "population")


def national_totals_from(series: DataFrame, regions: DataFrame) -> DataFrame:
    return T.national_totals(series, census_state_population(regions))


def national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date national sums over the census states (strict and lenient measures)."""
    return national_totals_from(load_state_series(spark, data_dir), load_regions(spark, data_dir))


_NATIONAL_CTE = """
census_states AS (SELECT state_code AS fips, pop_estimate_2019 AS population
                  FROM census_population WHERE county_code = 0),
present AS (SELECT s.*, c.population FROM state_series s JOIN census_states c USING (fips)),
totals AS (
    SELECT date,
           CASE WHEN count(confirmed) = (SELECT count(*) FROM census_states) THEN CAST(sum(confirmed) AS BIGINT) END AS confirmed,
           CASE WHEN count(deaths) = (SELECT count(*) FROM census_states) THEN CAST(sum(deaths) AS BIGINT) END AS deaths,
           CASE WHEN count(tested) = (SELECT count(*) FROM census_states) THEN CAST(sum(tested) AS BIGINT) END AS tested,
           CAST(coalesce(sum(recovered), 0) AS BIGINT) AS recovered,
           CAST(coalesce(sum(hospitalized), 0) AS BIGINT) AS hospitalized,
           CAST(sum(population) AS BIGINT) AS population
    FROM present GROUP BY date
)"""

NATIONAL_TOTALS_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_NATIONAL_CTE}
SELECT * FROM totals
"""


def aggregate_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """National mortality, tests and hospitalisations per 100,000 from summed state values."""
    return T.nation_ratios(national_totals(spark, data_dir))


AGGREGATE_RATIOS_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_NATIONAL_CTE}
SELECT date,
       {Q.round2("(deaths / nullif(CAST(confirmed AS DOUBLE), 0)) * 100")} AS mortality,
       (tested / nullif(CAST(population AS DOUBLE), 0)) * 100000 AS tested_per_100k,
       (hospitalized / nullif(CAST(population AS DOUBLE), 0)) * 100000 AS hospitalized_per_100k
FROM totals
"""


def append_total_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state series plus the nation as region 0 with its own ratios."""
    series = load_state_series(spark, data_dir)
    totals = national_totals_from(series, load_regions(spark, data_dir))
    return T.append_total_region(series, totals)


APPEND_TOTAL_REGION_SQL = f"""
WITH {Q.STATE_SERIES_CTE}, {_NATIONAL_CTE}
SELECT fips, date, CAST(confirmed AS BIGINT) AS confirmed, CAST(deaths AS BIGINT) AS deaths,
       CAST(NULL AS DOUBLE) AS mortality, CAST(NULL AS DOUBLE) AS tested_rate,
       CAST(NULL AS DOUBLE) AS hospitalization_rate
FROM state_series
UNION ALL
SELECT 0, date, confirmed, deaths,
       {Q.round2("(deaths / nullif(CAST(confirmed AS DOUBLE), 0)) * 100")},
       (tested / nullif(CAST(population AS DOUBLE), 0)) * 100000,
       (hospitalized / nullif(CAST(population AS DOUBLE), 0)) * 100000
FROM totals
"""


# ---------------------------------------------------------------- status_report

def status_report_from(series: DataFrame) -> DataFrame:
    """Latest status per region with dead, recovered and active shares of confirmed.

    Recovered and active shares are hidden (NULL) when recovered is missing or
    0 or active is negative; every share is NULL when confirmed is 0 or
    missing.
    """
    d = series.withColumn("d_confirmed", S.change_per_day("confirmed"))
    last = S.latest_row(d, ["fips"], ["confirmed", "deaths", "recovered", "d_confirmed"])
    active = F.col("confirmed") - F.col("deaths") - F.col("recovered")
    show = F.col("recovered").isNotNull() & (F.col("recovered") != 0) & (active >= 0)
    return last.select(
        "fips",
        "date",
        "confirmed",
        "deaths",
        "recovered",
        "d_confirmed",
        M.percent("deaths", "confirmed").alias("dead_pct"),
        F.when(show, M.percent("recovered", "confirmed")).alias("recovered_pct"),
        F.when(show, M.percent(active, "confirmed")).alias("active_pct"),
    )


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status per state: totals, daily change and shares of confirmed."""
    return status_report_from(load_state_series(spark, data_dir))


STATUS_REPORT_SQL = f"""
WITH {Q.STATE_SERIES_CTE},
d AS (
    SELECT *, (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed,
           row_number() OVER (PARTITION BY fips ORDER BY date DESC) AS rn
    FROM state_series WINDOW w AS (PARTITION BY fips ORDER BY date)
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


# ---------------------------------------------------------------- compare_series

def compare_series_from(series: DataFrame, regions: DataFrame, keys: DataFrame, preceding: int = 6, days: int = 90) -> DataFrame:
    """Raw daily change and its trailing mean for the requested regions, labelled.

    ``keys`` is a DataFrame with a ``fips`` column; repeated keys count once.
    The selection is limited to ``days`` days before its latest date, after
    smoothing.
    """
    wanted = keys.select("fips").distinct()
    chosen = series.join(wanted, "fips", "left_semi")
    s = smoothed_daily_change(chosen, preceding)
    labels = R.region_labels(regions)
    out = s.join(labels, "fips", "left").select(
        "fips", "label", "date", F.col("d_confirmed").alias("value"), F.col("avg").alias("smooth")
    )
    return S.within_days_of_latest(out, days)


def compare_series(spark: SparkSession, data_dir: str, n_regions: int = 3) -> DataFrame:
    """Daily change and 7-row mean of the ``n_regions`` smallest state keys, last 90 days."""
    regions = load_regions(spark, data_dir)
    keys = R.states(regions).select("fips").orderBy("fips").limit(n_regions)
    return compare_series_from(load_state_series(spark, data_dir), regions, keys)


COMPARE_SERIES_SQL = f"""
WITH {Q.STATE_SERIES_CTE},
keys AS (SELECT state_code AS fips, state_name AS label FROM census_population
         WHERE county_code = 0 ORDER BY state_code LIMIT 3),
chosen AS (SELECT s.* FROM state_series s WHERE fips IN (SELECT fips FROM keys)),
ch AS (SELECT fips, date, (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS value
       FROM chosen WINDOW w AS (PARTITION BY fips ORDER BY date)),
sm AS (SELECT fips, date, value,
              CASE WHEN count(value) OVER f = 7 THEN sum(value) OVER f / 7 END AS smooth
       FROM ch WINDOW f AS (PARTITION BY fips ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT fips, label, date, value, smooth
FROM sm JOIN keys USING (fips)
WHERE date > (SELECT max(date) FROM sm) - INTERVAL 90 DAY
"""


# ---------------------------------------------------------------- select_metric

CASE_METRICS = ("confirmed", "deaths", "recovered")


def select_metric_from(series: DataFrame, metrics=CASE_METRICS, level: str = "state") -> DataFrame:
    """Long view ``(fips, date, metric, level, value)`` of the named measures; NULLs kept."""
    long = series.select("fips", "date", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["fips", "date"], list(metrics), "metric", "value"
    )
    return long.select("fips", "date", "metric", F.lit(level).alias("level"), "value")


def select_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state case metrics as one long table for map and plot selection."""
    return select_metric_from(load_state_series(spark, data_dir))


SELECT_METRIC_SQL = f"""
WITH {Q.STATE_SERIES_CTE}
SELECT fips, date, metric, 'state' AS level, value FROM (
    SELECT fips, date, 'confirmed' AS metric, CAST(confirmed AS DOUBLE) AS value FROM state_series
    UNION ALL SELECT fips, date, 'deaths', CAST(deaths AS DOUBLE) FROM state_series
    UNION ALL SELECT fips, date, 'recovered', CAST(recovered AS DOUBLE) FROM state_series
)
"""
