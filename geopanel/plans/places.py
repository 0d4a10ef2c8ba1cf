"""Region keys for the places that feeds name, whatever way each feed writes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.operators import regions as R
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB

# Last words that one feed gives a county and another leaves out.
COUNTY_ENDINGS = ("City and Borough", "Borough", "city", "Municipality", "Census Area")


def comparable(name: Column) -> Column:
    """``name`` without spaces and in lower case; accents stay."""
    return F.lower(F.replace(name, F.lit(" "), F.lit("")))


def without_ending(name: Column) -> Column:
    return F.regexp_replace(name, f"(?i) +(?:{'|'.join(COUNTY_ENDINGS)}) *$", "")


def _text(column: str | None) -> Column:
    """The column's text, or an empty one where it is missing or blank."""
    if column is None:
        return F.lit("")
    return F.when(F.trim(column) != "", F.col(column)).otherwise(F.lit(""))


def feed_places(cases: DataFrame, activity: DataFrame, driving: DataFrame) -> DataFrame:
    """``feed``, ``state``, ``county`` and the number of ``lines`` for each place in the US that the feeds name.

    Early case lines name a county and its state in one text, parted by the last comma.
    """
    whole, admin2 = _text("province_state"), _text("admin2")
    parts = F.regexp_extract(whole, r"(?s)^(.*), (.*?)$", 1), F.regexp_extract(whole, r"(?s)^(.*), (.*?)$", 2)
    joined = (admin2 == "") & whole.contains(", ")
    of_state = F.col("geo_type") == "sub-region"
    named = [
        cases.where("country_region = 'US'").select(
            F.lit("cases").alias("feed"), F.when(joined, parts[1]).otherwise(whole).alias("state"), F.when(joined, parts[0]).otherwise(admin2).alias("county")
        ),
        activity.where("country_region_code = 'US' AND trim(sub_region_1) <> ''").select(
            F.lit("activity").alias("feed"), _text("sub_region_1").alias("state"), _text("sub_region_2").alias("county")
        ),
        driving.where("country = 'United States' AND geo_type IN ('county', 'sub-region')").select(
            F.lit("driving").alias("feed"),
            F.when(of_state, _text("region")).otherwise(_text("sub_region")).alias("state"),
            F.when(of_state, _text(None)).otherwise(_text("region")).alias("county"),
        ),
    ]
    # Each feed is reduced to its places inside its own scan.
    counted = [rows.groupBy("feed", "state", "county").agg(F.count("*").alias("lines")) for rows in named]
    return counted[0].unionByName(counted[1]).unionByName(counted[2])


def match_places(places: DataFrame, regions: DataFrame, codes: DataFrame) -> DataFrame:
    """``places`` with the census key of each, or the reason why it has none.

    ``codes`` has the postal code of each state, which feeds may write instead
    of its name.  A county is looked for by its whole name first, then without
    the endings that feeds leave out.
    """
    states = codes.select(F.explode(F.array("state_name", "postal")).alias("name"), "fips").where("name IS NOT NULL")
    states = states.groupBy(comparable(F.col("name")).alias("_state")).agg(F.min("fips").alias("state_fips"))

    def counties(name: Column, prefix: str) -> DataFrame:
        return R.counties(regions).groupBy(F.col("parent_fips").alias("state_fips"), comparable(name).alias(f"{prefix}_name")).agg(
            F.count("*").alias(f"{prefix}_count"), F.min("fips").alias(f"{prefix}_fips")
        )

    found = (
        places.withColumns({
            "_state": comparable(F.col("state")),
            "whole_name": comparable(F.col("county")),
            "short_name": comparable(without_ending(F.col("county"))),
        })
        .join(states, "_state", "left")
        .join(counties(F.col("county_name"), "whole"), ["state_fips", "whole_name"], "left")
        .join(counties(without_ending(F.col("county_name")), "short"), ["state_fips", "short_name"], "left")
    )
    count = F.coalesce("whole_count", "short_count", F.lit(0))
    reason = (
        F.when(F.col("state_fips").isNull(), "unknown state")
        .when((F.col("county") != "") & (count == 0), "unknown county")
        .when((F.col("county") != "") & (count > 1), "ambiguous")
    )
    fips = F.when(F.col("county") == "", F.col("state_fips")).otherwise(F.coalesce("whole_fips", "short_fips"))
    return found.select("feed", "state", "county", "lines", F.when(reason.isNull(), fips).alias("fips"), reason.alias("reason"))


def match_feed_places(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every place that the case, activity and driving feeds name, with its region key or the reason why it has none.

    The table is written to ``feed_places``.
    """
    out_dir = out_dir or scratch_path(spark, "feed-places")
    cases, activity, driving = (TB.read_table(spark, data_dir, name) for name in (TB.CASES, TB.ACTIVITY, TB.DRIVING))
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    matched = match_places(feed_places(cases, activity, driving), regions, R.map_codes(regions, activity))
    return store.stored(matched, f"{out_dir}/feed_places")


MATCH_FEED_PLACES_SQL = r"""
WITH postal AS (
    SELECT sub_region_1 AS state_name, min(substr(iso_3166_2_code, 4, 2)) AS code FROM mobility_reports
    WHERE country_region_code = 'US' AND sub_region_1 IS NOT NULL AND sub_region_2 IS NULL
      AND starts_with(iso_3166_2_code, 'US-') AND length(iso_3166_2_code) >= 5
    GROUP BY 1
),
census AS (
    SELECT state_code, county_code, lower(replace(state_name, ' ', '')) AS state_key, lower(code) AS code,
           lower(replace(county_name, ' ', '')) AS whole,
           lower(replace(regexp_replace(county_name, ' +(City and Borough|Borough|city|Municipality|Census Area) *$', '', 'i'), ' ', '')) AS short
    FROM census_population LEFT JOIN postal USING (state_name)
),
named AS (
    SELECT 'cases' AS feed, coalesce(province_state, '') AS state, coalesce(admin2, '') AS county FROM case_reports WHERE country_region = 'US'
    UNION ALL
    SELECT 'activity', sub_region_1, coalesce(sub_region_2, '') FROM mobility_reports
    WHERE country_region_code = 'US' AND trim(sub_region_1) <> ''
    UNION ALL
    SELECT 'driving', CASE geo_type WHEN 'county' THEN coalesce(sub_region, '') ELSE region END, CASE geo_type WHEN 'county' THEN region ELSE '' END
    FROM driving_index WHERE country = 'United States' AND geo_type IN ('county', 'sub-region')
),
parted AS (
    SELECT feed,
           CASE WHEN feed = 'cases' AND trim(county) = '' AND contains(state, ', ') THEN string_split(state, ', ')[-1] ELSE state END AS state,
           CASE WHEN feed = 'cases' AND trim(county) = '' AND contains(state, ', ')
                THEN array_to_string(string_split(state, ', ')[:-2], ', ') ELSE county END AS county
    FROM named
),
places AS (
    SELECT feed, CASE WHEN trim(state) = '' THEN '' ELSE state END AS state, CASE WHEN trim(county) = '' THEN '' ELSE county END AS county,
           count(*) AS lines
    FROM parted GROUP BY ALL
),
keyed AS (
    SELECT p.*, s.state_code,
           (SELECT list(state_code * 1000 + county_code) FROM census c
            WHERE c.county_code > 0 AND c.state_code = s.state_code AND c.whole = lower(replace(p.county, ' ', ''))) AS by_whole,
           (SELECT list(state_code * 1000 + county_code) FROM census c
            WHERE c.county_code > 0 AND c.state_code = s.state_code AND c.short =
                  lower(replace(regexp_replace(p.county, ' +(City and Borough|Borough|city|Municipality|Census Area) *$', '', 'i'), ' ', ''))) AS by_short
    FROM places p LEFT JOIN census s ON s.county_code = 0 AND lower(replace(p.state, ' ', '')) IN (s.state_key, s.code)
),
found AS (SELECT *, coalesce(by_whole, by_short, []) AS keys FROM keyed)
SELECT feed, state, county, lines,
       CASE WHEN state_code IS NULL THEN NULL WHEN county = '' THEN state_code WHEN len(keys) = 1 THEN keys[1] END AS fips,
       CASE WHEN state_code IS NULL THEN 'unknown state' WHEN county = '' OR len(keys) = 1 THEN NULL
            WHEN len(keys) = 0 THEN 'unknown county' ELSE 'ambiguous' END AS reason
FROM found
"""
