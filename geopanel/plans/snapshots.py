"""Snapshot ingest: typed tables from the daily case and state files.

Each job reads the raw snapshot lines, takes the report date from the file
name and keys rows by fips.  Lines are deduplicated on (file, line), the
only key that identifies a line across repeated deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.functions import formats as FM
from geopanel.functions import keys as K
from geopanel.operators import calendar as C
from geopanel.operators import dedupe
from geopanel.operators import regions as R
from geopanel.operators import snapshots as SN
from geopanel.operators import totals as T
from geopanel.plans import sql as Q
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB

CASE_TABLE_COLUMNS = (
    "report_date",
    "source_line",
    "fips",
    "admin2",
    "province_state",
    "country_region",
    "last_update",
    "lat",
    "long_",
    "confirmed",
    "deaths",
    "recovered",
    "active",
)


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.CASES)


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.STATES)


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))


# ---------------------------------------------------------------- ingest_case_snapshots

CASE_TABLE_KEY = ("report_date", "source_line")


def typed_case_snapshots(raw: DataFrame, held: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw case lines into the curated rows and the quarantined ones.

    Curated: one row per distinct (file, line) with a valid file date; fips
    is the integer key when integral and between 1 and 99999; text, coordinates and
    counts are kept as read.  Lines whose date and number are in ``held`` are
    left out.  Quarantined: lines of files whose name holds no valid date.

    A valid name is its date, so lines are known by date and number, and the
    curated rows are clustered by date for :func:`write_case_snapshots`.
    """
    typed = raw.withColumn("report_date", D.report_date("snapshot_file"))
    good = typed.where(F.col("report_date").isNotNull()).select(
        "report_date",
        "source_line",
        K.integral_key("fips", 1, 99999).alias("fips"),
        *[F.col(c) for c in CASE_TABLE_COLUMNS[3:]],
    )
    bad = typed.where(F.col("report_date").isNull()).drop("report_date")
    # Parquet keeps these numbers in its footers.
    rows = raw.count() + (0 if held is None else held.count())
    return dedupe.distinct_in_place(good, CASE_TABLE_KEY, rows, held), bad


def write_case_snapshots(good: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write curated rows of :func:`typed_case_snapshots`, partitioned by report date."""
    store.write_table(good, path, partition_by=["report_date"], sort_by=["source_line"], mode=mode, clustered=True)


def ingest_case_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed case snapshot table, written partitioned by report date.

    Lines of files without a valid date are written beside it, to
    ``case_snapshots_quarantine``.  ``out_dir`` defaults to a fresh folder
    under the session's checkpoint folder, as for all jobs that build tables.
    """
    out_dir = out_dir or scratch_path(spark, "case-snapshots")
    good, bad = typed_case_snapshots(_cases(spark, data_dir))
    write_case_snapshots(good, f"{out_dir}/case_snapshots")
    store.write_table(bad, f"{out_dir}/case_snapshots_quarantine")
    return spark.read.schema(good.schema).parquet(f"{out_dir}/case_snapshots").select(good.columns)


INGEST_CASE_SNAPSHOTS_SQL = f"""
SELECT DISTINCT ON (snapshot_file, source_line)
       {Q.report_date()} AS report_date, source_line,
       CASE WHEN {Q.integral()} AND fips BETWEEN 1 AND 99999 THEN CAST(fips AS INTEGER) END AS fips,
       admin2, province_state, country_region, last_update, lat, long_,
       confirmed, deaths, recovered, active
FROM case_reports
WHERE {Q.report_date()} IS NOT NULL
"""


# ---------------------------------------------------------------- ingest_state_snapshots

def typed_state_snapshots(raw: DataFrame) -> DataFrame:
    """One row per state line, with the renamed test and fatality columns unified."""
    return SN.state_lines(raw).select(
        F.col("date").alias("report_date"),
        "source_line",
        "province_state",
        "fips",
        "confirmed",
        "deaths",
        "recovered",
        "tested",
        F.col("hospitalized").alias("people_hospitalized"),
        "incident_rate",
        "fatality_ratio",
        "testing_rate",
        "hospitalization_rate",
    )


def ingest_state_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed state snapshot table, written as one sorted table: it has some fifty rows a day."""
    out_dir = out_dir or scratch_path(spark, "state-snapshots")
    out = typed_state_snapshots(_states(spark, data_dir))
    store.write_table(out, f"{out_dir}/state_snapshots", sort_by=["report_date", "source_line"])
    return spark.read.schema(out.schema).parquet(f"{out_dir}/state_snapshots").select(out.columns)


INGEST_STATE_SNAPSHOTS_SQL = f"""
SELECT {Q.report_date()} AS report_date, source_line, province_state,
       CASE WHEN {Q.integral()} AND fips BETWEEN -2147483648 AND 2147483647 THEN CAST(fips AS INTEGER) END AS fips,
       confirmed, deaths, recovered, coalesce(people_tested, total_test_results) AS tested,
       people_hospitalized, incident_rate, coalesce(mortality_rate, case_fatality_ratio) AS fatality_ratio,
       testing_rate, hospitalization_rate
FROM state_reports
"""


# ---------------------------------------------------------------- scan_dated_snapshots

def snapshot_catalog(lines: DataFrame) -> DataFrame:
    """One row per file: its report date, its number of distinct lines and whether it is the newest.

    The newest flag compares with one global maximum, read as a scalar
    subquery.
    """
    per_file = lines.groupBy("snapshot_file").agg(F.count_distinct("source_line").alias("rows"))
    per_file = per_file.withColumn("report_date", D.report_date("snapshot_file"))
    newest = per_file.agg(F.max("report_date")).scalar()
    return per_file.select(
        "snapshot_file",
        "report_date",
        "rows",
        F.coalesce(F.col("report_date") == newest, F.lit(False)).alias("newest"),
    )


def scan_dated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot files with report dates and line counts; flags the newest."""
    return snapshot_catalog(_cases(spark, data_dir))


SCAN_DATED_SNAPSHOTS_SQL = f"""
WITH files AS (
    SELECT snapshot_file, {Q.report_date()} AS report_date, count(DISTINCT source_line) AS rows
    FROM case_reports GROUP BY snapshot_file
)
SELECT snapshot_file, report_date, rows,
       coalesce(report_date = (SELECT max(report_date) FROM files), false) AS newest
FROM files
"""


# ---------------------------------------------------------------- fill_counts, active_cases, format_values

def fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing confirmed and death counts become 0; recovered stays missing; nothing carried forward."""
    s = _states(spark, data_dir)
    return s.select(
        "snapshot_file",
        "source_line",
        F.coalesce(F.col("confirmed"), F.lit(0)).cast("long").alias("confirmed"),
        F.coalesce(F.col("deaths"), F.lit(0)).cast("long").alias("deaths"),
        F.col("recovered").cast("long").alias("recovered"),
    )


FILL_COUNTS_SQL = """
SELECT snapshot_file, source_line, CAST(coalesce(confirmed, 0) AS BIGINT) AS confirmed,
       CAST(coalesce(deaths, 0) AS BIGINT) AS deaths, CAST(recovered AS BIGINT) AS recovered
FROM state_reports
"""


def active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cases per state line: confirmed - deaths - recovered (missing if any is; may be negative)."""
    s = _states(spark, data_dir)
    return s.select(
        "snapshot_file", "source_line", (F.col("confirmed") - F.col("deaths") - F.col("recovered")).cast("long").alias("active")
    )


ACTIVE_CASES_SQL = """
SELECT snapshot_file, source_line, CAST(confirmed - deaths - recovered AS BIGINT) AS active FROM state_reports
"""


def format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels per state line: confirmed count, incident rate per 100,000 and report date."""
    s = _states(spark, data_dir)
    return s.select(
        "snapshot_file",
        "source_line",
        FM.integer_label("confirmed").alias("confirmed_label"),
        FM.integer_label("incident_rate", " per 100,000").alias("rate_label"),
        D.date_label(D.report_date("snapshot_file")).alias("date_label"),
    )


FORMAT_VALUES_SQL = f"""
SELECT snapshot_file, source_line,
       coalesce(format('{{:,}}', CAST(confirmed AS BIGINT)), '(unknown)') AS confirmed_label,
       coalesce(format('{{:,}}', CAST(trunc(incident_rate) AS BIGINT)) || ' per 100,000', '(unknown)') AS rate_label,
       strftime({Q.report_date()}, '%B %d, %Y') AS date_label
FROM state_reports
"""


# ---------------------------------------------------------------- filter_scope

def territory_names(lines: DataFrame) -> DataFrame:
    """Place names of territories: names on rows keyed as a territory state (60 to 78)."""
    return (
        lines.where(F.col("fips").between(K.TERRITORY_FIPS_MIN, K.TERRITORY_FIPS_MAX))
        .select(F.col("province_state").alias("_territory"))
        .distinct()
    )


def us_on_land() -> Column:
    """US lines that are no cruise ship."""
    return (F.col("country_region") == "US") & ~F.col("province_state").contains("Princess")


def in_scope_lines(lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
    """US lines that are not cruise ships and not territories (case-sensitive).

    Territory names are learnt from ``all_lines`` (default ``lines``): early
    files carry no keys, so pass the whole feed when filtering an early slice.
    """
    us = lines.where(us_on_land())
    terr = territory_names(lines if all_lines is None else all_lines)
    return us.join(terr, us["province_state"] == terr["_territory"], "left_anti")


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-scope US case lines: no cruise ships, territories or foreign rows."""
    raw = _cases(spark, data_dir)
    lines = SN.case_lines(raw, us_on_land(), dated=False)
    return in_scope_lines(lines, SN.typed_case_lines(raw, dated=False)).select("snapshot_file", "source_line")


FILTER_SCOPE_SQL = f"""
WITH {Q.CASE_LINES_CTE},
terr AS (SELECT DISTINCT province_state FROM case_lines WHERE fips BETWEEN 60 AND 78)
SELECT snapshot_file, source_line FROM case_lines
WHERE country_region = 'US' AND NOT contains(province_state, 'Princess')
  AND province_state NOT IN (SELECT province_state FROM terr)
"""


# ---------------------------------------------------------------- resolve_free_text_place

def resolve_free_text(places: DataFrame, postal: DataFrame, col: str = "province_state") -> DataFrame:
    """Resolve early free-text place names to state names.

    The place is the text after the last ``", "``; a postal code known from
    the activity feed becomes its state name, other text is kept.
    """
    place = F.regexp_replace(F.col(col), ".*, ", "")
    p = places.withColumn("_place", place)
    codes = postal.select(F.col("postal").alias("_place"), F.col("state_name").alias("_state"))
    return p.join(codes, "_place", "left").withColumn("state", F.coalesce("_state", "_place")).drop("_place", "_state")


def resolve_free_text_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text US place names of the early files resolved to state names."""
    lines = SN.typed_case_lines(_cases(spark, data_dir))
    early = lines.where(
        (F.col("country_region") == "US") & (F.col("date") < F.lit(D.FREE_TEXT_ERA_END).cast("date"))
    ).select("province_state").distinct()
    postal = R.postal_codes(TB.read_table(spark, data_dir, TB.ACTIVITY)).select("postal", "state_name")
    postal = postal.groupBy("postal").agg(F.min("state_name").alias("state_name"))
    return resolve_free_text(early, postal).select("province_state", "state")


RESOLVE_FREE_TEXT_PLACE_SQL = f"""
WITH {Q.CASE_LINES_CTE},
early AS (SELECT DISTINCT province_state FROM case_lines
          WHERE country_region = 'US' AND date < DATE '2020-03-10'),
codes AS (SELECT substr(iso_3166_2_code, 4, 2) AS postal, min(sub_region_1) AS state_name
          FROM mobility_reports
          WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NULL
            AND starts_with(iso_3166_2_code, 'US-') AND length(iso_3166_2_code) >= 5
          GROUP BY 1),
p AS (SELECT province_state, regexp_replace(province_state, '.*, ', '') AS place FROM early)
SELECT province_state, coalesce(c.state_name, p.place) AS state
FROM p LEFT JOIN codes c ON c.postal = p.place
"""


# ---------------------------------------------------------------- first_snapshot_attributes

def first_attributes(lines: DataFrame) -> DataFrame:
    """Each key's name and coordinates from its earliest county-era line (lowest line on ties)."""
    return dedupe.earliest_per_key(
        lines, ["fips"], ["date", "source_line"], ["admin2", "province_state", "lat", "long_"]
    )


def first_snapshot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's name and coordinates from the earliest county-era snapshot."""
    return first_attributes(SN.county_era_lines(_cases(spark, data_dir), distinct=False))


FIRST_SNAPSHOT_ATTRIBUTES_SQL = f"""
WITH {Q.CASE_LINES_CTE}
SELECT fips, admin2, province_state, lat, long_ FROM (
    SELECT *, row_number() OVER (PARTITION BY fips ORDER BY date, source_line) AS rn
    FROM case_lines WHERE fips IS NOT NULL AND date >= DATE '2020-03-22'
) WHERE rn = 1
"""


# ---------------------------------------------------------------- merge_duplicates

def merged_case_rows(lines: DataFrame) -> DataFrame:
    """Keyed lines merged to one row per (fips, date); names from the first line."""
    keyed = lines.where(F.col("fips").isNotNull())
    return dedupe.merge_duplicates(keyed, firsts=("admin2", "province_state"))


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated county keys within one snapshot merged into one row of counts."""
    return merged_case_rows(SN.typed_case_lines(_cases(spark, data_dir))).select(
        "fips", "date", "confirmed", "deaths", "recovered", "admin2"
    )


_MERGED_CTE = """
merged AS (
    SELECT fips, date,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(confirmed), 0), 0) ELSE max(confirmed) END AS confirmed,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(deaths), 0), 0) ELSE max(deaths) END AS deaths,
           CASE WHEN min(source_line) <> max(source_line) THEN greatest(coalesce(max(recovered), 0), 0) ELSE max(recovered) END AS recovered,
           arg_min_null(admin2, source_line) AS admin2,
           arg_min_null(province_state, source_line) AS province_state
    FROM case_lines WHERE fips IS NOT NULL AND date IS NOT NULL
    GROUP BY fips, date
)"""

MERGE_DUPLICATES_SQL = f"""
WITH {Q.CASE_LINES_CTE}, {_MERGED_CTE}
SELECT fips, date, confirmed, deaths, recovered, admin2 FROM merged
"""


# ---------------------------------------------------------------- conform_to_regions

def conform_lines(lines: DataFrame, county_keys: DataFrame, days: DataFrame) -> DataFrame:
    """Lines per (county, report date) on the full county-by-date grid; 0 where none.

    Unknown and missing keys drop out in the join to the grid.
    """
    counts = lines.where(F.col("fips").isNotNull()).groupBy("fips", "date").agg(F.count("*").alias("rows"))
    g = C.grid(county_keys.select("fips"), days.select("date"))
    return g.join(counts, ["fips", "date"], "left").select(
        "fips", "date", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def conform_to_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every census county on every county-era report date, with its number of lines."""
    raw = _cases(spark, data_dir)
    days = SN.report_days(SN.typed_case_lines(raw), D.COUNTY_ERA_START)
    return conform_lines(SN.county_era_lines(raw), R.counties(_regions(spark, data_dir)), days)


CONFORM_TO_REGIONS_SQL = f"""
WITH {Q.CASE_LINES_CTE}, {Q.CENSUS_CTE},
days AS (SELECT DISTINCT date FROM case_lines WHERE date >= DATE '2020-03-22'),
counts AS (SELECT fips, date, count(*) AS n FROM case_lines WHERE fips IS NOT NULL GROUP BY ALL)
SELECT r.fips, d.date, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM regions r CROSS JOIN days d LEFT JOIN counts c ON c.fips = r.fips AND c.date = d.date
WHERE NOT r.is_state
"""


# ---------------------------------------------------------------- attach_population

def attach_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and its yearly change for each keyed US case line."""
    keyed = (F.col("country_region") == "US") & F.col("fips").isNotNull()
    lines = SN.case_lines(_cases(spark, data_dir), keyed, dated=False)
    pop = _regions(spark, data_dir).select("fips", "population", "pop_change")
    return lines.join(pop, "fips", "left").select(
        "snapshot_file", "source_line", "fips", "population", "pop_change"
    )


ATTACH_POPULATION_SQL = f"""
WITH {Q.CASE_LINES_CTE}, {Q.CENSUS_CTE}
SELECT l.snapshot_file, l.source_line, l.fips, r.population, r.pop_change
FROM case_lines l LEFT JOIN regions r USING (fips)
WHERE l.country_region = 'US' AND l.fips IS NOT NULL
"""


# ---------------------------------------------------------------- sum_to_parent

def county_sums_by_state(lines: DataFrame, regions: DataFrame, days: DataFrame) -> DataFrame:
    """Merged census-county rows summed to every (state name, county-era date)."""
    merged = merged_case_rows(lines).join(R.counties(regions).select("fips"), "fips", "left_semi")
    return T.sum_to_parent(merged, R.states(regions).select("state_name"), days)


def sum_to_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """County counts of each county-era snapshot summed to state totals by the feed's state name."""
    lines = SN.typed_case_lines(_cases(spark, data_dir))
    days = SN.report_days(lines, D.COUNTY_ERA_START)
    return county_sums_by_state(lines, _regions(spark, data_dir), days)


SUM_TO_PARENT_SQL = f"""
WITH {Q.CASE_LINES_CTE}, {_MERGED_CTE}, {Q.CENSUS_CTE},
days AS (SELECT DISTINCT date FROM case_lines WHERE date >= DATE '2020-03-22'),
kept AS (SELECT m.* FROM merged m JOIN regions r ON r.fips = m.fips AND NOT r.is_state),
sums AS (SELECT province_state AS state_name, date, sum(confirmed) AS c, sum(deaths) AS d, sum(recovered) AS r
         FROM kept GROUP BY ALL)
SELECT s.state_name, d.date, CAST(coalesce(c, 0) AS BIGINT) AS confirmed,
       CAST(coalesce(x.d, 0) AS BIGINT) AS deaths, CAST(coalesce(x.r, 0) AS BIGINT) AS recovered
FROM (SELECT DISTINCT state_name FROM regions WHERE is_state) s CROSS JOIN days d
LEFT JOIN sums x ON x.state_name = s.state_name AND x.date = d.date
"""
