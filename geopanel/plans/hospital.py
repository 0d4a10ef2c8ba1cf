"""Hospital forecast feeds: per-state capacity and peaks, daily load bands, and reports.

Forecast locations are matched to census states by exact name (case and
blanks count); the state side is bounded by the state-code range, so the
joins are small whichever side Spark broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.functions import metric_catalog as catalog
from geopanel.functions import numbers as M
from geopanel.operators import regions as R
from geopanel.operators import series as S
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB

PEAK_COLUMNS = [f"peak_{k}_day_{b}" for k in ("bed", "icu_bed", "vent") for b in ("mean", "lower", "upper")]
POLICY_COLUMNS = [
    f"{p}_{e}_date"
    for p in (
        "travel_limit",
        "stay_home",
        "educational_fac",
        "any_gathering_restrict",
        "any_business",
        "all_non_ess_business",
    )
    for e in ("start", "end")
]
DATE_COLUMNS = PEAK_COLUMNS + POLICY_COLUMNS
CAPACITY_COLUMNS = ["all_bed_capacity", "icu_bed_capacity", "all_bed_usage", "icu_bed_usage"]
BANDS = ["allbed", "ICUbed", "InvVen", "deaths", "admis", "newICU"]

# The as-of day used when a peak report has no explicit date.
DEFAULT_AS_OF = "2020-06-01"


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.SUMMARY)


def _forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.FORECAST)


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))


# ---------------------------------------------------------------- parse_date_columns

def parsed_dates(summary: DataFrame) -> DataFrame:
    """Each peak and policy text column as a date (blank or invalid gives NULL),
    plus ``invalid``: the number of non-blank texts in the row that do not parse."""
    invalid = sum((F.when(D.invalid_date_text(c), 1).otherwise(0) for c in DATE_COLUMNS), F.lit(0))
    counted = summary.withColumn("invalid", invalid.cast("int"))
    return counted.withColumns({c: D.iso_date(c) for c in DATE_COLUMNS})


def invalid_date_texts(summary: DataFrame) -> DataFrame:
    """One row per non-blank date text that does not parse: location, column and text."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in DATE_COLUMNS])
    return summary.select("location_name", F.inline(cells)).where(D.invalid_date_text("text"))


def parse_date_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 21 peak and policy date texts parsed to dates, with a count of invalid texts per row.

    The invalid texts themselves are written to ``invalid_dates``.
    """
    out_dir = out_dir or scratch_path(spark, "dates")
    store.stored(invalid_date_texts(_summary(spark, data_dir)), f"{out_dir}/invalid_dates")
    return parsed_dates(_summary(spark, data_dir)).select("location_name", "peak_bed_day_upper", "stay_home_start_date", "invalid")


def _iso_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _invalid_sql(c: str) -> str:
    return f"(CASE WHEN {c} IS NOT NULL AND trim({c}) <> '' AND ({_iso_sql(c)}) IS NULL THEN 1 ELSE 0 END)"


PARSE_DATE_COLUMNS_SQL = f"""
SELECT location_name, {_iso_sql('peak_bed_day_upper')} AS peak_bed_day_upper,
       {_iso_sql('stay_home_start_date')} AS stay_home_start_date,
       CAST({' + '.join(_invalid_sql(c) for c in DATE_COLUMNS)} AS INTEGER) AS invalid
FROM hospital_summary
"""


# ---------------------------------------------------------------- build_capacity

def capacity_table(summary: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per census state: peak dates and bed counts of its summary row (NULL when none)."""
    parsed = parsed_dates(summary).drop("invalid")
    m = R.match_states_by_name(regions, parsed, "location_name")
    return m.select("fips", "state_name", *DATE_COLUMNS, *CAPACITY_COLUMNS, "location_id")


def build_capacity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-state hospital capacity and peak dates, written to ``capacity``, with invalid date texts beside it."""
    out_dir = out_dir or scratch_path(spark, "capacity")
    summary = _summary(spark, data_dir)
    store.stored(invalid_date_texts(summary), f"{out_dir}/capacity_invalid_dates")
    cap = store.stored(capacity_table(summary, _regions(spark, data_dir)), f"{out_dir}/capacity")
    return cap.select(
        "fips", "state_name", "peak_bed_day_mean", "peak_icu_bed_day_mean", "peak_vent_day_mean", *CAPACITY_COLUMNS
    )


BUILD_CAPACITY_SQL = f"""
SELECT c.state_code AS fips, c.state_name,
       {_iso_sql('s.peak_bed_day_mean')} AS peak_bed_day_mean,
       {_iso_sql('s.peak_icu_bed_day_mean')} AS peak_icu_bed_day_mean,
       {_iso_sql('s.peak_vent_day_mean')} AS peak_vent_day_mean,
       s.all_bed_capacity, s.icu_bed_capacity, s.all_bed_usage, s.icu_bed_usage
FROM census_population c LEFT JOIN hospital_summary s ON s.location_name = c.state_name
WHERE c.county_code = 0
"""


def capacity_lookup(spark: SparkSession, data_dir: str, keys: list[int] | None = None) -> DataFrame:
    """Peak date and bed counts of the requested states (all census states by default)."""
    cap = capacity_table(_summary(spark, data_dir), _regions(spark, data_dir))
    if keys is not None:
        cap = cap.where(F.col("fips").isin(list(dict.fromkeys(keys))))
    return cap.select("fips", "peak_bed_day_mean", "all_bed_capacity", "icu_bed_capacity")


CAPACITY_LOOKUP_SQL = f"""
SELECT c.state_code AS fips, {_iso_sql('s.peak_bed_day_mean')} AS peak_bed_day_mean,
       s.all_bed_capacity, s.icu_bed_capacity
FROM census_population c LEFT JOIN hospital_summary s ON s.location_name = c.state_name
WHERE c.county_code = 0
"""


def match_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census states with the forecast summary location they match by exact name."""
    m = R.match_states_by_name(_regions(spark, data_dir), _summary(spark, data_dir), "location_name")
    return m.select("fips", "state_name", "location_id")


MATCH_BY_NAME_SQL = """
SELECT c.state_code AS fips, c.state_name, s.location_id
FROM census_population c LEFT JOIN hospital_summary s ON s.location_name = c.state_name
WHERE c.county_code = 0
"""


def matched_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capacity of the census states that have a summary row."""
    return capacity_table(_summary(spark, data_dir), _regions(spark, data_dir)).where("location_id IS NOT NULL")


def bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of all beds and ICU beds in use per matched state (inputs truncated to whole beds)."""
    cap = matched_capacity(spark, data_dir)
    return cap.select(
        "fips",
        M.percent(M.truncate("all_bed_usage"), M.truncate("all_bed_capacity")).alias("all_pct"),
        M.percent(M.truncate("icu_bed_usage"), M.truncate("icu_bed_capacity")).alias("icu_pct"),
    )


BED_UTILIZATION_SQL = """
SELECT c.state_code AS fips,
       (trunc(s.all_bed_usage) / nullif(trunc(s.all_bed_capacity), 0)) * 100 AS all_pct,
       (trunc(s.icu_bed_usage) / nullif(trunc(s.icu_bed_capacity), 0)) * 100 AS icu_pct
FROM census_population c JOIN hospital_summary s ON s.location_name = c.state_name
WHERE c.county_code = 0
"""


def peak_status_from(capacity: DataFrame, as_of: str) -> DataFrame:
    """Upcoming when the mean peak is strictly after ``as_of``, past otherwise, NULL without a peak."""

    def status(c: str):
        return F.when(F.col(c) > F.lit(as_of).cast("date"), F.lit("upcoming")).when(
            F.col(c).isNotNull(), F.lit("past")
        )

    return capacity.select(
        "fips",
        status("peak_bed_day_mean").alias("bed"),
        status("peak_icu_bed_day_mean").alias("icu"),
        status("peak_vent_day_mean").alias("vent"),
    )


def peak_status(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each matched state's bed, ICU and ventilator peaks are upcoming or past on ``as_of``."""
    return peak_status_from(matched_capacity(spark, data_dir), as_of)


def _status_sql(c: str) -> str:
    return f"CASE WHEN {_iso_sql(c)} > DATE '2020-06-01' THEN 'upcoming' WHEN {_iso_sql(c)} IS NOT NULL THEN 'past' END"


PEAK_STATUS_SQL = f"""
SELECT c.state_code AS fips, {_status_sql('s.peak_bed_day_mean')} AS bed,
       {_status_sql('s.peak_icu_bed_day_mean')} AS icu, {_status_sql('s.peak_vent_day_mean')} AS vent
FROM census_population c JOIN hospital_summary s ON s.location_name = c.state_name
WHERE c.county_code = 0
"""


# ---------------------------------------------------------------- build_forecast

def forecast_table(forecast: DataFrame, regions: DataFrame) -> DataFrame:
    """Forecast rows of census states (exact name), keyed and dated; not densified.

    Each upper bound comes from its own column, never from the lower one.
    """
    st = R.states(regions).select("fips", F.col("state_name").alias("location_name"))
    rows = forecast.join(st, "location_name")
    cols = [f"{b}_{s}" for b in BANDS for s in ("mean", "lower", "upper")]
    return rows.select("fips", D.iso_date("date").alias("date"), *cols)


def missing_forecast_states(forecast: DataFrame, regions: DataFrame) -> DataFrame:
    """Census states with no forecast rows."""
    return R.states(regions).select("fips", "state_name").join(
        forecast.select(F.col("location_name").alias("state_name")), "state_name", "left_anti"
    )


def build_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-state daily forecast of hospital load bands.

    The table is written to ``forecast``, and the states that have no forecast
    rows to ``forecast_missing_states``.
    """
    out_dir = out_dir or scratch_path(spark, "forecast")
    forecast, regions = _forecast(spark, data_dir), _regions(spark, data_dir)
    store.stored(missing_forecast_states(forecast, regions), f"{out_dir}/forecast_missing_states")
    table = store.stored(forecast_table(forecast, regions), f"{out_dir}/forecast")
    out = [F.col("fips"), F.col("date")]
    for b in ("allbed", "ICUbed", "InvVen", "admis"):
        out += [F.col(f"{b}_{s}").alias(f"{b.lower()}_{s}") for s in ("mean", "lower", "upper")]
    return table.select(*out)


BUILD_FORECAST_SQL = f"""
SELECT c.state_code AS fips, {_iso_sql('f.date')} AS date,
       allbed_mean, allbed_lower, allbed_upper, ICUbed_mean AS icubed_mean, ICUbed_lower AS icubed_lower,
       ICUbed_upper AS icubed_upper, InvVen_mean AS invven_mean, InvVen_lower AS invven_lower,
       InvVen_upper AS invven_upper, admis_mean, admis_lower, admis_upper
FROM hospital_forecast f JOIN census_population c ON c.county_code = 0 AND c.state_name = f.location_name
"""


def forecast_lookup(spark: SparkSession, data_dir: str, keys: list[int] | None = None) -> DataFrame:
    """Forecast dates and bands of the requested states (all by default), dates ascending."""
    t = forecast_table(_forecast(spark, data_dir), _regions(spark, data_dir))
    if keys is not None:
        t = t.where(F.col("fips").isin(list(dict.fromkeys(keys))))
    return t.select("fips", "date", "allbed_mean", "admis_mean", "admis_upper", "newICU_upper").orderBy("fips", "date")


FORECAST_LOOKUP_SQL = f"""
SELECT c.state_code AS fips, {_iso_sql('f.date')} AS date, allbed_mean, admis_mean, admis_upper, newICU_upper
FROM hospital_forecast f JOIN census_population c ON c.county_code = 0 AND c.state_name = f.location_name
"""


def forecast_band(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Bed-use forecast mean and bounds per state with its bed capacity, last ``days`` days of each state."""
    regions = _regions(spark, data_dir)
    t = forecast_table(_forecast(spark, data_dir), regions)
    cap = capacity_table(_summary(spark, data_dir), regions).select(
        "fips", F.col("all_bed_capacity").alias("capacity")
    )
    band = t.select(
        "fips", "date", F.col("allbed_mean").alias("mean"), F.col("allbed_lower").alias("lower"), F.col("allbed_upper").alias("upper")
    ).join(cap, "fips", "left")
    return S.within_days_of_latest(band, days, keys=["fips"])


FORECAST_BAND_SQL = f"""
WITH t AS (
    SELECT c.state_code AS fips, {_iso_sql('f.date')} AS date, allbed_mean AS mean, allbed_lower AS lower,
           allbed_upper AS upper, s.all_bed_capacity AS capacity
    FROM hospital_forecast f JOIN census_population c ON c.county_code = 0 AND c.state_name = f.location_name
    LEFT JOIN hospital_summary s ON s.location_name = c.state_name
)
SELECT * FROM t WHERE date > (SELECT max(date) FROM t t2 WHERE t2.fips = t.fips) - INTERVAL 180 DAY
"""


# ---------------------------------------------------------------- build_forecast_bands

def band_columns(metric: str) -> tuple[str, str | None, str | None]:
    """The mean, lower and upper column of a forecast metric; counted tests have no bounds."""
    if metric == "total_tests":
        return metric, None, None
    base, *smoothed = metric.split("_smoothed")
    return tuple(f"{base}_{bound}{'_smoothed' if smoothed else ''}" for bound in ("mean", "lower", "upper"))


BAND_COLUMNS = {metric: band_columns(metric) for metric in catalog.names("forecast")}
BAND_CAPACITY = {"allbed": "all_bed_capacity", "ICUbed": "icu_bed_capacity"}


def forecast_bands(forecast: DataFrame, summary: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per forecast row of a census state and metric; repeated rows stay."""
    st = R.states(regions).select("fips", F.col("state_name").alias("location_name"))
    beds = summary.select("location_name", *BAND_CAPACITY.values()).distinct()
    rows = forecast.join(st, "location_name").join(beds, "location_name", "left")

    def number(column: str | None):
        return (F.col(column) if column else F.lit(None)).cast("double")

    cells = []
    for metric, columns in BAND_COLUMNS.items():
        cells += [F.lit(metric), *map(number, columns), number(BAND_CAPACITY.get(metric))]
    bands = F.stack(F.lit(len(BAND_COLUMNS)), *cells).alias("metric", "mean", "lower", "upper", "capacity")
    return rows.select("fips", D.iso_date("date").alias("date"), bands)


def build_forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast band of every hospital metric per state and day, with bed capacity where it has one."""
    return forecast_bands(_forecast(spark, data_dir), _summary(spark, data_dir), _regions(spark, data_dir))


BUILD_FORECAST_BANDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT c.state_code AS fips, {_iso_sql('f.date')} AS date, '{metric}' AS metric,
       CAST(f.{mean} AS DOUBLE) AS mean, CAST({lower and 'f.' + lower or 'NULL'} AS DOUBLE) AS lower,
       CAST({upper and 'f.' + upper or 'NULL'} AS DOUBLE) AS upper,
       CAST({metric in BAND_CAPACITY and 's.' + BAND_CAPACITY[metric] or 'NULL'} AS DOUBLE) AS capacity
FROM hospital_forecast f JOIN census_population c ON c.county_code = 0 AND c.state_name = f.location_name
LEFT JOIN (SELECT DISTINCT location_name, all_bed_capacity, icu_bed_capacity FROM hospital_summary) s
       ON s.location_name = f.location_name"""
    for metric, (mean, lower, upper) in BAND_COLUMNS.items()
)
