"""The daily case panel of all countries in the snapshot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators import dedupe
from geopanel.operators import series as S
from geopanel.operators import snapshots as SN
from geopanel.plans import sql as Q
from geopanel.plans.cases import COUNTS
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB


def country_panel(raw_cases: DataFrame) -> DataFrame:
    """Counts of each country on its report dates, with the changes per day and per week.

    Lines with a key are merged by key, others by line number, which drops
    copies.  Both happen in one aggregate, so a country with a large part of
    all lines is reduced where they lie.
    """
    first, last = F.min("source_line"), F.max("source_line")
    unkeyed_line = F.when(F.col("fips").isNull(), F.col("source_line")).alias("_line")
    places = SN.typed_case_lines(raw_cases).groupBy("country_region", "date", "fips", unkeyed_line).agg(
        *[dedupe.merged_count(F.max(c), first, last).alias(c) for c in COUNTS]
    )
    panel = places.groupBy("country_region", "date").agg(F.count("*").alias("places"), *[F.sum(c).alias(c) for c in COUNTS])
    return S.with_changes(panel, ["confirmed", "deaths"], keys=["country_region"])


def build_country_cases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily cases of all countries, to set the nation beside the others; written to ``country_cases``."""
    out_dir = out_dir or scratch_path(spark, "country-cases")
    return store.stored(country_panel(TB.read_table(spark, data_dir, TB.CASES)), f"{out_dir}/country_cases")


BUILD_COUNTRY_CASES_SQL = f"""
WITH {Q.CASE_LINES_CTE},
places AS (
    SELECT country_region, date, max(confirmed) AS confirmed, max(deaths) AS deaths, max(recovered) AS recovered, count(*) AS n
    FROM case_lines WHERE fips IS NOT NULL AND date IS NOT NULL GROUP BY country_region, date, fips
    UNION ALL SELECT country_region, date, confirmed, deaths, recovered, 1 FROM case_lines WHERE fips IS NULL AND date IS NOT NULL
),
panel AS (
    SELECT country_region, date, count(*) AS places,
           CAST(sum(CASE WHEN n > 1 THEN greatest(coalesce(confirmed, 0), 0) ELSE confirmed END) AS BIGINT) AS confirmed,
           CAST(sum(CASE WHEN n > 1 THEN greatest(coalesce(deaths, 0), 0) ELSE deaths END) AS BIGINT) AS deaths,
           CAST(sum(CASE WHEN n > 1 THEN greatest(coalesce(recovered, 0), 0) ELSE recovered END) AS BIGINT) AS recovered
    FROM places GROUP BY ALL
)
SELECT *, (confirmed - lag(confirmed) OVER w) / (date - lag(date) OVER w) AS d_confirmed,
       (deaths - lag(deaths) OVER w) / (date - lag(date) OVER w) AS d_deaths,
       (confirmed - lag(confirmed, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS confirmed_wk,
       (deaths - lag(deaths, 7) OVER w) / ((date - lag(date, 7) OVER w) / 7) AS deaths_wk
FROM panel WINDOW w AS (PARTITION BY country_region ORDER BY date)
"""
