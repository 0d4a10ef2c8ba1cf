"""Activity and driving feeds: dense region-by-day panels and the jobs around them.

The activity feed is long (one row per place and day, revisions possible);
the driving feed is wide (one column per day).  Both are keyed to census
regions by exact state name and normalised county name, deduplicated with
one partial aggregate per (fips, date), and joined onto the full
region-by-day grid so gaps are explicit NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import keys as K
from geopanel.functions import names as N
from geopanel.functions import numbers as M
from geopanel.operators import calendar as C
from geopanel.operators import cross_section as X
from geopanel.operators import dedupe
from geopanel.operators import regions as R
from geopanel.operators import reshape as RS
from geopanel.operators.columns import select_renamed
from geopanel.plans import sql as Q
from geopanel.session import scratch_path
from geopanel.sources import packed, store
from geopanel.sources import tables as TB

ACTIVITY_MEASURES = {
    "retail_and_recreation_percent_change_from_baseline": "retail",
    "grocery_and_pharmacy_percent_change_from_baseline": "grocery",
    "parks_percent_change_from_baseline": "parks",
    "transit_stations_percent_change_from_baseline": "transit",
    "workplaces_percent_change_from_baseline": "workplaces",
    "residential_percent_change_from_baseline": "residential",
}

# The driving feed lists the district only as a city with this name.
DRIVING_DISTRICT_CITY = "Varnholm DC"


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.ACTIVITY)


def _driving(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.read_table(spark, data_dir, TB.DRIVING)


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))


def region_keys(regions: DataFrame) -> DataFrame:
    return regions.select("fips")


# ---------------------------------------------------------------- build_activity

PLACE_NAMES = ["sub_region_1", "sub_region_2"]


def activity_places(activity: DataFrame, regions: DataFrame) -> DataFrame:
    """Every place that the feed's US rows name, its first and last date, and the census key it has.

    States match by exact name, counties by state name and normalised county
    name.  The district's place has two keys, as it is a state and a county.
    A place that matches nothing has one row without a key.  The feed is read
    once, and only its names and dates.
    """
    named = (F.col("country_region_code") == "US") & F.coalesce(*PLACE_NAMES).isNotNull()
    places = activity.where(named).groupBy(*PLACE_NAMES).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    states = R.states(regions).select(F.col("state_name").alias("_state"), F.lit(None).cast("string").alias("_county"), "fips")
    district = states.where(F.col("fips") == K.DISTRICT_STATE_FIPS).withColumn("fips", F.lit(K.DISTRICT_COUNTY_FIPS).cast("int"))
    counties = R.county_match_keys(regions, N.census_name_for_activity).where(F.col("fips") != K.DISTRICT_COUNTY_FIPS)
    keys = states.unionByName(district).unionByName(
        counties.select(F.col("state_name").alias("_state"), F.col("match_name").alias("_county"), "fips")
    )
    same = (F.col("sub_region_1") == F.col("_state")) & N.activity_name("sub_region_2").eqNullSafe(F.col("_county"))
    return places.join(keys, same, "left").select(*PLACE_NAMES, "first_date", "last_date", "fips")


def keyed_activity(activity: DataFrame, places: DataFrame) -> DataFrame:
    """Activity rows with each census key that their place has in ``places``."""
    keys = places.where("fips IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in PLACE_NAMES], "fips")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE_NAMES]
    rows = activity.where((F.col("country_region_code") == "US") & F.col("sub_region_1").isNotNull())
    return rows.join(keys, same).select("fips", "date", "source_line", *ACTIVITY_MEASURES)


def activity_span(activity: DataFrame) -> DataFrame:
    """First and last date of the US county rows; states use the same span."""
    return C.date_span(R.activity_county_rows(activity))


def activity_panel(activity: DataFrame, regions: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Every census key on every day of the county span; the highest source line wins.

    ``places`` is the stored table of :func:`activity_places`; with it the feed is read once.
    """
    places = activity_places(activity, regions) if places is None else places
    keyed = keyed_activity(activity, places)
    latest = dedupe.latest_per_key(keyed, ["fips", "date"], "source_line", list(ACTIVITY_MEASURES))
    span = places.where("sub_region_2 IS NOT NULL").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    dense = C.densify(latest, region_keys(regions), C.days_of_span(span), ["fips"])
    return select_renamed(dense, {"fips": "fips", "date": "date"} | ACTIVITY_MEASURES)


def store_audit(audit: tuple[DataFrame, DataFrame], path: str, strict: bool) -> None:
    """Write a name audit to ``path`` and the unmatched names beside it; with ``strict``, raise if it failed."""
    summary, details = audit
    store.stored(details, f"{path}_names")
    if not store.stored(summary, path).where("NOT ok").isEmpty() and strict:
        raise ValueError(f"names in the feed match no census county; see {path}_names")


def store_levels(panel: DataFrame, path: str) -> DataFrame:
    """Write the state and the county table in one pass, as partitions of ``path``, and read both back."""
    level = F.when(F.col("fips") < K.STATE_KEY_LIMIT, "state").otherwise("county")
    panel.withColumn("level", level).write.mode("overwrite").partitionBy("level").parquet(path)
    return panel.sparkSession.read.parquet(path).select(panel.columns)


def build_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Dense state and county activity panels of six percent-change measures.

    The places of the feed and their keys are written to ``activity_places``
    first.  The county-name audit, the calendar and the panel all take them
    from there.  With ``strict`` a failed audit raises before the panel is
    written.
    """
    out_dir = out_dir or scratch_path(spark, "activity")
    activity, regions = _activity(spark, data_dir), _regions(spark, data_dir)
    places = store.stored(activity_places(activity, regions), f"{out_dir}/activity_places")
    audit = R.audit_county_match(regions, places.where("sub_region_2 IS NOT NULL"), *PLACE_NAMES)
    store_audit(audit, f"{out_dir}/activity_audit", strict)
    return store_levels(activity_panel(activity, regions, places), f"{out_dir}/activity")


_CEN_NORM = (
    "replace(replace(replace(replace(replace(county_name, ' city', ''), ' Municipality', ''), "
    "' Census Area', ''), ' City and Borough', ''), ' Borough', '')"
)
_ACT_NORM = "replace(replace(sub_region_2, ' Borough', ''), 'La Salle Parish', 'LaSalle Parish')"

BUILD_ACTIVITY_SQL = f"""
WITH {Q.CENSUS_CTE},
us AS (SELECT * FROM mobility_reports WHERE country_region_code = 'US'),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM us WHERE sub_region_2 IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
cen AS (SELECT fips, state_name, {_CEN_NORM} AS m FROM regions WHERE NOT is_state),
keyed AS (
    SELECT r.fips, u.* FROM us u JOIN regions r ON r.is_state AND r.state_name = u.sub_region_1
    WHERE u.sub_region_1 IS NOT NULL AND u.sub_region_2 IS NULL
    UNION ALL
    SELECT c.fips, u.* FROM us u JOIN cen c ON c.state_name = u.sub_region_1 AND c.m = {_ACT_NORM}
    WHERE u.sub_region_2 IS NOT NULL AND c.fips <> 11001
    UNION ALL
    SELECT 11001, u.* FROM us u JOIN regions r ON r.is_state AND r.fips = 11 AND r.state_name = u.sub_region_1
    WHERE u.sub_region_2 IS NULL
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fips, date ORDER BY source_line DESC) AS rn FROM keyed)
    WHERE rn = 1
)
SELECT r.fips, d.date,
       l.retail_and_recreation_percent_change_from_baseline AS retail,
       l.grocery_and_pharmacy_percent_change_from_baseline AS grocery,
       l.parks_percent_change_from_baseline AS parks,
       l.transit_stations_percent_change_from_baseline AS transit,
       l.workplaces_percent_change_from_baseline AS workplaces,
       l.residential_percent_change_from_baseline AS residential
FROM regions r CROSS JOIN days d LEFT JOIN latest l ON l.fips = r.fips AND l.date = d.date
"""


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date of the activity feed's US county rows."""
    return activity_span(_activity(spark, data_dir))


DATE_SPAN_SQL = """
SELECT min(date) AS first_date, max(date) AS last_date FROM mobility_reports
WHERE country_region_code = 'US' AND sub_region_2 IS NOT NULL
"""


def densify_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every activity place on every day of the feed's span; parks of the last revision, gaps NULL."""
    a = _activity(spark, data_dir)
    latest = dedupe.latest_per_key(a, ["place_id", "date"], "source_line", ["parks_percent_change_from_baseline"])
    days = C.days_of_span(C.date_span(a))
    dense = C.densify(latest, a.select("place_id"), days, ["place_id"])
    return dense.select("place_id", "date", F.col("parks_percent_change_from_baseline").alias("parks"))


DENSIFY_CALENDAR_SQL = """
WITH span AS (SELECT min(date) AS lo, max(date) AS hi FROM mobility_reports),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
places AS (SELECT DISTINCT place_id FROM mobility_reports),
latest AS (SELECT place_id, date, arg_max_null(parks_percent_change_from_baseline, source_line) AS parks
           FROM mobility_reports GROUP BY ALL)
SELECT p.place_id, d.date, l.parks
FROM places p CROSS JOIN days d LEFT JOIN latest l ON l.place_id = p.place_id AND l.date = d.date
"""


def select_regions_from(df: DataFrame, keys: DataFrame | list, key: str = "fips") -> DataFrame:
    """Rows whose ``key`` is in ``keys`` (a list, or a DataFrame with that column).

    A DataFrame of keys is applied as a left semi join, so repeated keys do
    not repeat rows and no key list passes through the driver.
    """
    if isinstance(keys, DataFrame):
        return df.join(keys.select(key).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(list(dict.fromkeys(keys))))


def select_regions(spark: SparkSession, data_dir: str, n_keys: int = 5) -> DataFrame:
    """Activity rows of the ``n_keys`` smallest county codes in the feed."""
    a = _activity(spark, data_dir)
    keys = a.select("census_fips_code").where(F.col("census_fips_code").isNotNull()).distinct().orderBy(
        "census_fips_code"
    ).limit(n_keys)
    rows = select_regions_from(a, keys, "census_fips_code")
    return rows.select("census_fips_code", "date", "source_line", "parks_percent_change_from_baseline")


SELECT_REGIONS_SQL = """
SELECT census_fips_code, date, source_line, parks_percent_change_from_baseline FROM mobility_reports
WHERE census_fips_code IN (SELECT DISTINCT census_fips_code FROM mobility_reports
                           WHERE census_fips_code IS NOT NULL ORDER BY 1 LIMIT 5)
"""


# ---------------------------------------------------------------- packed series

def county_parks_series(activity: DataFrame) -> DataFrame:
    """(fips, date, parks) of the US county rows, the higher source line winning per day."""
    rows = activity.where(F.col("census_fips_code").isNotNull()).select(
        F.col("census_fips_code").alias("fips"), "date", "source_line", F.col("parks_percent_change_from_baseline").alias("parks")
    )
    return dedupe.latest_per_key(rows, ["fips", "date"], "source_line", ["parks"])


def export_packed_series(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Each county's parks series as bracketed text lists, written as CSV with one line per region."""
    out_path = out_path or scratch_path(spark, "packed-series")
    series = county_parks_series(_activity(spark, data_dir))
    text = packed.to_packed_text(RS.pack_series(series, ["fips"], "date", ["parks"]), ["dates", "parks"], date_lists=["dates"])
    packed.write_packed_csv(text, out_path)
    return spark.read.option("header", True).schema(text.schema).csv(out_path)


EXPORT_PACKED_SERIES_SQL = """
WITH rows AS (
    SELECT census_fips_code AS fips, date,
           arg_max_null(parks_percent_change_from_baseline, source_line) AS parks
    FROM mobility_reports WHERE census_fips_code IS NOT NULL GROUP BY ALL
)
SELECT fips,
       '[' || string_agg('''' || strftime(date, '%Y-%m-%d') || '''', ', ' ORDER BY date) || ']' AS dates,
       '[' || string_agg(coalesce(CAST(parks AS VARCHAR), 'nan'), ', ' ORDER BY date) || ']' AS parks
FROM rows GROUP BY fips
"""


def read_packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported packed text read back into typed date and value lists."""
    text = export_packed_series(spark, data_dir)
    return packed.from_packed_text(text, dates=["dates"], doubles=["parks"])


READ_PACKED_SERIES_SQL = """
WITH rows AS (
    SELECT census_fips_code AS fips, date,
           arg_max_null(parks_percent_change_from_baseline, source_line) AS parks
    FROM mobility_reports WHERE census_fips_code IS NOT NULL GROUP BY ALL
)
SELECT fips, list(date ORDER BY date) AS dates, list(parks ORDER BY date) AS parks
FROM rows GROUP BY fips
"""


def restore_packed_panel(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The whole activity panel written as CSV, one line per region with its lists, and restored from the files."""
    out_path = out_path or scratch_path(spark, "packed-panel")
    measures = list(ACTIVITY_MEASURES.values())
    panel = activity_panel(_activity(spark, data_dir), _regions(spark, data_dir))
    lists = RS.pack_series(panel, ["fips"], "date", measures)
    text = packed.to_packed_text(lists, ["dates", *measures], date_lists=["dates"])
    packed.write_packed_csv(text, out_path)
    restored = packed.read_packed_csv(spark, out_path, text.schema, dates=["dates"], doubles=measures)
    return RS.unpack_series(restored, ["fips"], ["dates", *measures]).withColumnRenamed("dates", "date")


# ---------------------------------------------------------------- fill_with_minimum

def latest_county_parks(activity: DataFrame) -> DataFrame:
    """Each US county's parks value on its latest date (highest source line on ties), NULL kept."""
    rows = activity.where((F.col("country_region_code") == "US") & F.col("census_fips_code").isNotNull())
    picked = F.max_by(F.col("parks_percent_change_from_baseline"), F.struct("date", "source_line"))
    return rows.groupBy(F.col("census_fips_code").alias("fips")).agg(picked.alias("value"))


def fill_with_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest county parks cross-section with missing values filled by its minimum."""
    return X.fill_with_minimum(latest_county_parks(_activity(spark, data_dir)), "value", "filled")


FILL_WITH_MINIMUM_SQL = """
WITH v AS (
    SELECT census_fips_code AS fips, arg_max_null(parks_percent_change_from_baseline, (date, source_line)) AS value
    FROM mobility_reports WHERE country_region_code = 'US' AND census_fips_code IS NOT NULL GROUP BY 1
)
SELECT fips, value, coalesce(value, (SELECT min(value) FROM v)) AS filled FROM v
"""


# ---------------------------------------------------------------- driving

def driving_rows(driving: DataFrame) -> DataFrame:
    """Driving-mode rows of the US (and the country row)."""
    return driving.where(
        (F.col("transportation_type") == "driving")
        & ((F.col("country") == "United States") | (F.col("geo_type") == "country/region"))
    )


PLACE = ["geo_type", "region", "sub_region"]


def driving_keys(driving: DataFrame, regions: DataFrame) -> DataFrame:
    """``(geo_type, region, sub_region, fips)``: the census key of each driving place.

    States match by exact name (the district by its city name), counties by
    state name and the driving name rules.  Only the narrow place columns
    take part, so the hundreds of day columns never pass through these joins.
    """
    rows = driving_rows(driving).select(*PLACE)
    st = R.states(regions).select("fips", "state_name")
    state_rows = rows.where(F.col("geo_type") == "sub-region").join(st, rows["region"] == st["state_name"]).select(
        *PLACE, "fips"
    )
    # The district's city row counts only when the census has the district as a state
    # (a scalar count, evaluated once).
    has_district = st.where(F.col("fips") == K.DISTRICT_STATE_FIPS).agg(F.count("*")).scalar() > 0
    district = rows.where(
        (F.col("geo_type") == "city") & (F.col("region") == DRIVING_DISTRICT_CITY) & has_district
    ).select(*PLACE, F.lit(K.DISTRICT_STATE_FIPS).cast("int").alias("fips"))
    cen = R.counties(regions).select("fips", "state_name", "county_name")
    cr = rows.where(F.col("geo_type") == "county").withColumn("_name", N.driving_name("region"))
    county_rows = cr.join(
        cen, (cr["sub_region"] == cen["state_name"]) & (cr["_name"] == cen["county_name"])
    ).select(*PLACE, "fips")
    return state_rows.unionByName(district).unionByName(county_rows)


def keyed_driving_days(driving: DataFrame, regions: DataFrame) -> DataFrame:
    """``(fips, region, date, driving_index)``: driving cells of the places that have a census key.

    The wide rows are unpivoted once, straight after the scan; the long cells
    then join the place-to-key table, which has one row per place (null-safe
    on ``sub_region``, which is missing on state rows).
    """
    long = RS.unpivot_days(driving_rows(driving), PLACE, "driving_index")
    keys = driving_keys(driving, regions)
    on = [long[c].eqNullSafe(keys[c]) for c in PLACE]
    return long.join(keys, on).select(keys["fips"], long["region"], "date", "driving_index")


def driving_panel(driving: DataFrame, regions: DataFrame) -> DataFrame:
    """Every census key on every day column: the driving index and its percent change.

    If two feed rows match one key, the one with the greatest region text wins,
    so the result does not depend on row order.
    """
    long = keyed_driving_days(driving, regions)
    one = dedupe.latest_per_key(long, ["fips", "date"], "region", ["driving_index"])
    spark = driving.sparkSession
    days = spark.createDataFrame([(d,) for d in RS.day_columns(driving.columns).values()], "date date")
    dense = C.densify(one, region_keys(regions), days, ["fips"])
    return dense.select("fips", "date", "driving_index", M.round2(F.col("driving_index") - 100).alias("driving_pct"))


def build_driving(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """State and county driving panels rebased to percent change from baseline.

    The county-name audit and the unmatched names are written first; with
    ``strict`` a failed audit raises before the panel is written.
    """
    out_dir = out_dir or scratch_path(spark, "driving")
    driving, regions = _driving(spark, data_dir), _regions(spark, data_dir)
    feed = driving_rows(driving).where(F.col("geo_type") == "county")
    audit = R.audit_county_match(
        regions, feed, "sub_region", "region", census_rule=lambda c: c, feed_rule=N.driving_name
    )
    store_audit(audit, f"{out_dir}/driving_audit", strict)
    return store_levels(driving_panel(driving, regions), f"{out_dir}/driving")


def unpivot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide driving index as one row per place, mode and day; NULL cells kept."""
    return RS.unpivot_days(
        _driving(spark, data_dir), ["geo_type", "region", "transportation_type", "sub_region", "country"], "value"
    )


def rebase_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving-mode index cells as percent change from the baseline of 100."""
    d = _driving(spark, data_dir).where(F.col("transportation_type") == "driving")
    long = RS.unpivot_days(d, ["region", "sub_region"], "value")
    return long.select("region", "sub_region", "date", M.round2(F.col("value") - 100).alias("pct"))


_DRIVING_NAME = (
    "replace(replace(replace(replace(region, ' City', ' city'), ' city and Borough', ' City and Borough'), "
    "'Carson city', 'Carson City'), 'James city County', 'James City County')"
)

BUILD_DRIVING_SQL = f"""
WITH {Q.CENSUS_CTE},
wide AS (SELECT * FROM driving_index
         WHERE transportation_type = 'driving' AND (country = 'United States' OR geo_type = 'country/region')),
long AS (
    SELECT geo_type, region, sub_region, CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, value
    FROM wide UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^day_')))
),
days AS (SELECT DISTINCT CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date
         FROM driving_index UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^day_')))),
keyed AS (
    SELECT r.fips, l.region, l.date, l.value FROM long l JOIN regions r ON r.is_state AND r.state_name = l.region
    WHERE l.geo_type = 'sub-region'
    UNION ALL
    SELECT 11, l.region, l.date, l.value FROM long l
    WHERE l.geo_type = 'city' AND l.region = 'Varnholm DC' AND EXISTS (SELECT 1 FROM regions WHERE is_state AND fips = 11)
    UNION ALL
    SELECT r.fips, l.region, l.date, l.value FROM long l
    JOIN regions r ON NOT r.is_state AND r.state_name = l.sub_region AND r.county_name = {_DRIVING_NAME.replace('region', 'l.region')}
    WHERE l.geo_type = 'county'
),
one AS (SELECT fips, date, arg_max_null(value, region) AS value FROM keyed GROUP BY ALL)
SELECT r.fips, d.date, o.value AS driving_index, round_even((o.value - 100) * 100, 0) / 100 + 0.0 AS driving_pct
FROM regions r CROSS JOIN days d LEFT JOIN one o ON o.fips = r.fips AND o.date = d.date
"""

UNPIVOT_DATES_SQL = """
SELECT geo_type, region, transportation_type, sub_region, country,
       CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, value
FROM driving_index UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^day_')))
"""

REBASE_INDEX_SQL = """
SELECT region, sub_region, CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date,
       round_even((value - 100) * 100, 0) / 100 + 0.0 AS pct
FROM driving_index UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^day_')))
WHERE transportation_type = 'driving'
"""
