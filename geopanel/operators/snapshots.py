"""Typing of raw snapshot lines and the state series built from them.

A snapshot line is one row of one daily file; the file name is the report
date.  Copies of a line (the same file and line number) are one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.functions import keys as K
from geopanel.operators import dedupe

CASE_LINE_COLUMNS = (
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

STATE_SERIES_COLUMNS = (
    "source_line",
    "province_state",
    "confirmed",
    "deaths",
    "recovered",
    "tested",
    "hospitalized",
    "incident_rate",
    "fatality_ratio",
    "testing_rate",
    "hospitalization_rate",
)


def with_report_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", D.report_date("snapshot_file"))


def typed_case_lines(raw: DataFrame, dated: bool = True) -> DataFrame:
    """Case lines with the report date and the integral key, copies kept.

    ``fips`` is the integer key when the double is integral (any int value),
    else NULL.  Lines of files without a valid date are dropped, unless
    ``dated`` is false.  This is a
    narrow projection with no shuffle: use it where the next step ignores
    copies of a line (maxima, minima, picks by line number, distinct lists),
    so the whole feed is not shuffled only to drop copies.
    """
    typed = raw.select(
        "snapshot_file",
        "source_line",
        D.report_date("snapshot_file").alias("date"),
        K.integral_key("fips").alias("fips"),
        *CASE_LINE_COLUMNS,
    )
    return typed.where(F.col("date").isNotNull()) if dated else typed


def case_lines(raw: DataFrame, keep: Column | None = None, dated: bool = True) -> DataFrame:
    """Distinct case lines (copies of one file line count once), typed as in
    :func:`typed_case_lines`.  Needed before any count or sum over lines.

    Copies are equal, so ``keep`` filters lines before they are compared:
    only lines that count are shuffled, and the filter reaches the scan."""
    typed = typed_case_lines(raw, dated)
    return dedupe.distinct_lines(typed if keep is None else typed.where(keep))


def county_era_lines(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Keyed case lines from the county era onwards; ``distinct=False`` keeps copies."""
    keyed = F.col("fips").isNotNull() & (F.col("date") >= F.lit(D.COUNTY_ERA_START).cast("date"))
    return case_lines(raw, keyed) if distinct else typed_case_lines(raw).where(keyed)


def report_days(lines: DataFrame, since: str | None = None) -> DataFrame:
    """The distinct report dates that have a file, optionally from ``since`` on.

    Copies do not change the result, so pass :func:`typed_case_lines`: the
    scan then reads only the file-name column and the distinct runs as a
    partial aggregate whose shuffle holds one row per date and task.
    """
    d = lines.select("date").where(F.col("date").isNotNull())
    if since:
        d = d.where(F.col("date") >= F.lit(since).cast("date"))
    return d.distinct()


def state_lines(raw: DataFrame) -> DataFrame:
    """State snapshot rows with report date, integral key and the renamed columns unified.

    ``tested`` is people_tested, else total_test_results; ``fatality_ratio``
    is mortality_rate, else case_fatality_ratio (the feed renamed both).
    """
    return raw.select(
        "snapshot_file",
        "source_line",
        D.report_date("snapshot_file").alias("date"),
        K.integral_key("fips").alias("fips"),
        "province_state",
        "country_region",
        F.col("confirmed").cast("long").alias("confirmed"),
        F.col("deaths").cast("long").alias("deaths"),
        F.col("recovered").cast("long").alias("recovered"),
        F.coalesce(F.col("people_tested"), F.col("total_test_results")).cast("long").alias("tested"),
        F.col("people_hospitalized").cast("long").alias("hospitalized"),
        "incident_rate",
        F.coalesce(F.col("mortality_rate"), F.col("case_fatality_ratio")).alias("fatality_ratio"),
        "testing_rate",
        "hospitalization_rate",
    )


def state_series(raw: DataFrame) -> DataFrame:
    """One row per state key (1 to 56) and report date; the highest source line wins.

    A single partial aggregate on (fips, date); the windows applied later
    partition by fips over at most one row per day.
    """
    rows = state_lines(raw).where(
        F.col("date").isNotNull() & F.col("fips").between(K.STATE_FIPS_MIN, K.STATE_FIPS_MAX)
    )
    return dedupe.latest_per_key(rows, ["fips", "date"], "source_line", STATE_SERIES_COLUMNS)
