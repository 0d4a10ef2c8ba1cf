"""Daily audit of the case feeds: where county lines are missing, repeated or falling, and what they leave unexplained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.functions import keys as K
from geopanel.operators import calendar as C
from geopanel.operators import dedupe
from geopanel.operators import regions as R
from geopanel.operators import snapshots as SN
from geopanel.plans.cases import COUNTS, COUNTY_PANEL_CTES, county_panel_of
from geopanel.plans import sql as Q
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB

# Cases without a county stand under the state's key in these ranges: from elsewhere, and not assigned yet.
UNPLACED_KEYS = (80_000, 90_000)


def case_feed_audit(raw_cases: DataFrame, raw_states: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per census state and county-era report date; see :func:`audit_case_feeds`.

    The case lines are merged once, by key and date.  That table gives the
    county panel as well as the cases without a county.
    """
    lines = SN.typed_case_lines(raw_cases).where(F.col("date") >= F.lit(D.COUNTY_ERA_START).cast("date"))
    first, last = F.min("source_line"), F.max("source_line")
    merged = lines.where("fips IS NOT NULL").groupBy("fips", "date").agg(
        (first != last).alias("repeated"), *[dedupe.merged_count(F.max(c), first, last).alias(c) for c in COUNTS]
    )
    days = SN.report_days(lines)
    county = F.floor(F.col("fips") / K.COUNTY_FACTOR).cast("int")
    by_state = county_panel_of(merged, days, regions).groupBy(county.alias("fips"), "date").agg(
        F.count_if(F.col("repeated").isNull()).alias("missing"),
        F.count_if("repeated").alias("repeated"),
        F.count_if(F.col("d_confirmed") < 0).alias("fallen"),
        F.sum("confirmed").alias("county_sum"),
    )
    state_codes = [F.col("fips").between(start + K.STATE_FIPS_MIN, start + K.STATE_KEY_LIMIT - 1) for start in UNPLACED_KEYS]
    unplaced = merged.where(state_codes[0] | state_codes[1]).groupBy((F.col("fips") % 10_000).alias("fips"), "date").agg(
        F.sum("confirmed").alias("unplaced")
    )
    totals = SN.state_series(raw_states).select("fips", "date", F.col("confirmed").alias("state_total"))
    audit = C.grid(R.states(regions).select("fips"), days)
    for part in (by_state, unplaced, totals):
        audit = audit.join(part, ["fips", "date"], "left")
    counted = ("missing", "repeated", "fallen", "county_sum", "unplaced")
    return audit.select("fips", "date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counted], "state_total").withColumn(
        "gap", F.col("state_total") - F.col("county_sum") - F.col("unplaced")
    )


def audit_case_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per state and day: counties missing, repeated or falling, and how far they are from the state's own total.

    ``unplaced`` are cases that the feed gives to no county; ``gap`` is what
    the state reports beyond these and its counties.  The audit is written to
    ``case_feed_audit``.
    """
    out_dir = out_dir or scratch_path(spark, "case-feed-audit")
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    audit = case_feed_audit(TB.read_table(spark, data_dir, TB.CASES), TB.read_table(spark, data_dir, TB.STATES), regions)
    return store.stored(audit, f"{out_dir}/case_feed_audit")


AUDIT_CASE_FEEDS_SQL = f"""
WITH {COUNTY_PANEL_CTES}, {Q.STATE_SERIES_CTE},
lines AS (SELECT fips, date, count(*) AS n FROM case_lines GROUP BY ALL),
changes AS (SELECT fips, date, confirmed, confirmed - lag(confirmed) OVER (PARTITION BY fips ORDER BY date) AS change FROM panel),
by_state AS (
    SELECT c.fips // 1000 AS fips, c.date, count(*) FILTER (WHERE n IS NULL) AS missing, count(*) FILTER (WHERE n > 1) AS repeated,
           count(*) FILTER (WHERE change < 0) AS fallen, sum(confirmed) AS county_sum
    FROM changes c LEFT JOIN lines USING (fips, date) GROUP BY ALL
),
elsewhere AS (
    SELECT fips % 10000 AS fips, date, sum(confirmed) AS unplaced FROM merged
    WHERE fips BETWEEN 80001 AND 80099 OR fips BETWEEN 90001 AND 90099 GROUP BY ALL
),
audit AS (
    SELECT r.fips, d.date, coalesce(missing, 0) AS missing, coalesce(repeated, 0) AS repeated, coalesce(fallen, 0) AS fallen,
           CAST(coalesce(county_sum, 0) AS BIGINT) AS county_sum, CAST(coalesce(unplaced, 0) AS BIGINT) AS unplaced, s.confirmed AS state_total
    FROM regions r CROSS JOIN days d LEFT JOIN by_state b ON b.fips = r.fips AND b.date = d.date
    LEFT JOIN elsewhere e ON e.fips = r.fips AND e.date = d.date
    LEFT JOIN state_series s ON s.fips = r.fips AND s.date = d.date
    WHERE r.is_state
)
SELECT *, CAST(state_total - county_sum - unplaced AS BIGINT) AS gap FROM audit
"""
