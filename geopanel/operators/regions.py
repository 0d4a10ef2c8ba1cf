"""The region dimension and the joins that key feeds to it.

The dimension comes from the census: one row per state or county, keyed by
fips, with an explicit level and parent.  Feeds name places by text, so
matching is an equi-join on (state name, normalised county name); the join
strategy is left to Spark, which broadcasts a side only when its measured
size is under the broadcast threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions import keys as K
from geopanel.functions import names as N


def build_regions(census: DataFrame) -> DataFrame:
    """States and counties with population and yearly growth in percent.

    Columns: fips, level, parent_fips, state_name, county_name, population,
    pop_change, growth_pct.  The nation is not a census row.
    """
    is_state = F.col("county_code") == 0
    return census.select(
        K.region_key().alias("fips"),
        F.when(is_state, F.lit("state")).otherwise(F.lit("county")).alias("level"),
        F.when(is_state, F.lit(K.NATION_FIPS)).otherwise(F.col("state_code")).cast("int").alias("parent_fips"),
        F.col("state_name"),
        F.when(~is_state, F.col("county_name")).alias("county_name"),
        F.col("pop_estimate_2019").cast("long").alias("population"),
        F.col("pop_change_2019").cast("long").alias("pop_change"),
        (F.lit(100.0) * (F.col("pop_change_2019") / F.when(F.col("pop_estimate_2019") != 0, F.col("pop_estimate_2019")))).alias(
            "growth_pct"
        ),
    )


def states(regions: DataFrame) -> DataFrame:
    return regions.where(F.col("level") == "state")


def counties(regions: DataFrame) -> DataFrame:
    return regions.where(F.col("level") == "county")


def region_labels(regions: DataFrame) -> DataFrame:
    """Display label per key: ``State`` or ``County (State)``; both directions of the index."""
    label = F.when(F.col("level") == "state", F.col("state_name")).otherwise(
        F.concat(F.col("county_name"), F.lit(" ("), F.col("state_name"), F.lit(")"))
    )
    return regions.select("fips", label.alias("label"))


def children_by_parent(regions: DataFrame) -> DataFrame:
    """Each state's county names sorted by code point, duplicates kept; empty when none."""
    kids = counties(regions).groupBy(F.col("parent_fips").alias("fips")).agg(
        F.array_sort(F.collect_list("county_name")).alias("counties")
    )
    return (
        states(regions)
        .select("fips", "state_name")
        .join(kids, "fips", "left")
        .select("state_name", F.coalesce("counties", F.array().cast("array<string>")).alias("counties"))
    )


def activity_state_rows(activity: DataFrame) -> DataFrame:
    """US state-level rows of the activity feed (state set, county unset)."""
    return activity.where(
        (F.col("country_region_code") == "US") & F.col("sub_region_1").isNotNull() & F.col("sub_region_2").isNull()
    )


def activity_county_rows(activity: DataFrame) -> DataFrame:
    """US county-level rows of the activity feed."""
    return activity.where((F.col("country_region_code") == "US") & F.col("sub_region_2").isNotNull())


def classify_activity_level(activity: DataFrame) -> Column:
    """foreign, nation, state or county for each activity row."""
    return (
        F.when(F.col("country_region_code") != "US", F.lit("foreign"))
        .when(F.col("sub_region_1").isNull(), F.lit("nation"))
        .when(F.col("sub_region_2").isNull(), F.lit("state"))
        .otherwise(F.lit("county"))
    )


def postal_codes(activity: DataFrame) -> DataFrame:
    """``(state_name, postal)`` from the ISO codes on the activity feed's US state rows.

    A small aggregate: one row per state name.
    """
    rows = activity_state_rows(activity).select(
        F.col("sub_region_1").alias("state_name"), K.postal_from_iso("iso_3166_2_code").alias("postal")
    )
    return rows.where(F.col("postal").isNotNull()).groupBy("state_name").agg(F.min("postal").alias("postal"))


def map_codes(regions: DataFrame, activity: DataFrame) -> DataFrame:
    """Each census state's fips, name and postal code (NULL when the feed has none)."""
    return (
        states(regions)
        .select("fips", "state_name")
        .join(postal_codes(activity), "state_name", "left")
        .select("fips", "state_name", "postal")
    )


def match_states_by_name(regions: DataFrame, feed: DataFrame, feed_name: str) -> DataFrame:
    """Census states left-joined to feed rows whose ``feed_name`` equals the state name exactly."""
    st = states(regions).select("fips", "state_name")
    return st.join(feed, st["state_name"] == feed[feed_name], "left")


def county_match_keys(
    regions: DataFrame,
    census_rule: Callable[[Column], Column],
) -> DataFrame:
    """Census counties with their normalised match name: (fips, state_name, county_name, match_name)."""
    return counties(regions).select(
        "fips", "state_name", "county_name", census_rule(F.col("county_name")).alias("match_name")
    )


def match_counties_by_name(
    regions: DataFrame,
    feed: DataFrame,
    feed_state: str,
    feed_county: str,
    census_rule: Callable[[Column], Column] = N.census_name_for_activity,
    feed_rule: Callable[[Column], Column] = N.activity_name,
) -> DataFrame:
    """Census counties left-joined to feed rows by state name and normalised county name."""
    cen = county_match_keys(regions, census_rule)
    fd = feed.withColumn("_feed_match", feed_rule(F.col(feed_county)))
    cond = (cen["state_name"] == fd[feed_state]) & (cen["match_name"] == fd["_feed_match"])
    return cen.join(fd, cond, "left").drop("_feed_match")


def audit_county_match(
    regions: DataFrame,
    feed_counties: DataFrame,
    feed_state: str,
    feed_county: str,
    census_rule: Callable[[Column], Column] = N.census_name_for_activity,
    feed_rule: Callable[[Column], Column] = N.activity_name,
) -> tuple[DataFrame, DataFrame]:
    """Check county name matching per census state.

    Returns ``(summary, details)``.  ``summary`` has one row per census state:
    census_names (distinct normalised census names), feed_names (distinct
    normalised feed names in that state), unmatched (census counties whose
    name is not among the feed names) and ok.  ``ok`` holds when unmatched
    equals census_names - feed_names: a county absent from the feed passes,
    while a feed name that matches no county fails.  ``details`` lists each
    unmatched census county (kind ``census``) and each feed name matching no
    county (kind ``feed``), those in no census state included.
    """
    st = states(regions).select("state_name")
    cen = county_match_keys(regions, census_rule)
    fd = (
        feed_counties.select(F.col(feed_state).alias("state_name"), feed_rule(F.col(feed_county)).alias("match_name"))
        .distinct()
    )
    census_only = cen.join(fd, ["state_name", "match_name"], "left_anti")
    feed_only = fd.join(cen.select("state_name", "match_name"), ["state_name", "match_name"], "left_anti")
    cen_counts = cen.groupBy("state_name").agg(F.count_distinct("match_name").alias("census_names"))
    fd_counts = fd.groupBy("state_name").agg(F.count("*").alias("feed_names"))
    un_counts = census_only.groupBy("state_name").agg(F.count("*").alias("unmatched"))
    summary = (
        st.join(cen_counts, "state_name", "left")
        .join(fd_counts, "state_name", "left")
        .join(un_counts, "state_name", "left")
        .select(
            "state_name",
            F.coalesce("census_names", F.lit(0)).cast("long").alias("census_names"),
            F.coalesce("feed_names", F.lit(0)).cast("long").alias("feed_names"),
            F.coalesce("unmatched", F.lit(0)).cast("long").alias("unmatched"),
        )
        .withColumn("ok", F.col("unmatched") == F.col("census_names") - F.col("feed_names"))
    )
    details = census_only.select(
        F.lit("census").alias("kind"), "state_name", F.col("county_name").alias("name"), "fips"
    ).unionByName(
        feed_only.select(
            F.lit("feed").alias("kind"), "state_name", F.col("match_name").alias("name"), F.lit(None).cast("int").alias("fips")
        )
    )
    return summary, details
