"""Every metric of every region in one long table, and what is read from it.

The wide case and activity panels hold one row per region and day.  Changes,
rates and running averages are window expressions over these rows, so one
shuffle by region serves all metrics; only then does each row become one row
per metric.  Adding a metric means adding a column name here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.functions import keys as K
from geopanel.functions import metric_catalog as catalog
from geopanel.functions import numbers as M
from geopanel.operators import regions as R
from geopanel.operators import series as S
from geopanel.operators import snapshots as SN
from geopanel.operators import totals as T
from geopanel.plans import cases, hospital, maps, mobility, snapshots
from geopanel.session import scratch_path
from geopanel.sources import store
from geopanel.sources import tables as TB

COUNTED = ("confirmed", "deaths")
SHARED_METRICS = catalog.names("cases", state_only=False)
CASE_METRICS = tuple(m for m in SHARED_METRICS if not m.endswith("_rate"))
STATE_METRICS = catalog.names("cases", state_only=True)
ACTIVITY_METRICS = catalog.names("activity")
DRIVING_METRICS = catalog.names("driving")
LAGS = (0, 7, 14, 21, 28)


def with_case_rates(panel: DataFrame) -> DataFrame:
    """Add each case metric per 100,000 people of ``population``."""
    return panel.withColumns({f"{name}_rate": M.per_capita_rate(name, "population") for name in CASE_METRICS})


def state_metrics(series: DataFrame, regions: DataFrame) -> DataFrame:
    """The state series with all case, test and hospital metrics as columns."""
    panel = series.join(R.states(regions).select("fips", "population"), "fips", "left").withColumns(
        {
            "active": F.col("confirmed") - F.col("deaths") - F.col("recovered"),
            "people_hospitalized": F.col("hospitalized"),
            "mortality_rate": F.col("fatality_ratio"),
        }
    )
    return with_case_rates(S.with_changes(panel, [*COUNTED, "tested"], second=COUNTED))


def to_metric_rows(panel: DataFrame, metrics: Sequence[str], preceding: int = 7) -> DataFrame:
    """One row per region, date and metric, with the mean over this and ``preceding`` earlier rows."""
    level = F.when(F.col("fips") < K.STATE_KEY_LIMIT, "state").otherwise("county").alias("level")
    values = panel.select("fips", level, "date", *[F.col(m).cast("double").alias(m) for m in metrics])
    smooth = values.select("*", *[S.trailing_mean(m, preceding).alias(f"{m}_smooth") for m in metrics])
    cells = [cell for m in metrics for cell in (F.lit(m), F.col(m), F.col(f"{m}_smooth"))]
    return smooth.select("fips", "level", "date", F.stack(F.lit(len(metrics)), *cells).alias("metric", "value", "smooth"))


def build_metric_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Case, test, hospital and activity metrics of all states and counties, to compare or map any of them.

    The table is written to ``metrics``, one folder for each metric, so that a
    reader of one metric opens only its files.  Metrics that only states
    report have no county rows.
    """
    out_dir = out_dir or scratch_path(spark, "metrics")
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    states = state_metrics(SN.state_series(TB.read_table(spark, data_dir, TB.STATES)), regions)
    counties = with_case_rates(cases.county_case_panel(TB.read_table(spark, data_dir, TB.CASES), regions))
    activity = mobility.activity_panel(TB.read_table(spark, data_dir, TB.ACTIVITY), regions)
    driving = mobility.driving_panel(TB.read_table(spark, data_dir, TB.DRIVING), regions)
    table = (
        to_metric_rows(states, [*SHARED_METRICS, *STATE_METRICS])
        .unionByName(to_metric_rows(counties, SHARED_METRICS))
        .unionByName(to_metric_rows(activity, ACTIVITY_METRICS))
        .unionByName(to_metric_rows(driving, DRIVING_METRICS))
    )
    store.write_table(table, f"{out_dir}/metrics", partition_by=["metric"])
    return store.read_table(spark, f"{out_dir}/metrics").select("fips", "level", "date", "metric", "value", "smooth")


# ---------------------------------------------------------------- build_metric_catalog

def metric_coverage(metrics: DataFrame, bands: DataFrame) -> DataFrame:
    """How many regions have a value of each metric, and from when to when.

    Rows are first reduced to one for each region and metric, so no count has
    to compare the regions of all rows.
    """
    kind = F.create_map(*[F.lit(w) for m in catalog.CATALOG if m.source != "forecast" for w in (m.metric, m.source)])
    cells = metrics.select(kind[F.col("metric")].alias("source"), "metric", "level", "fips", "date", "value").unionByName(
        bands.select(F.lit("forecast").alias("source"), "metric", F.lit("state").alias("level"), "fips", "date", F.col("mean").alias("value"))
    )
    dated = F.when(F.col("value").isNotNull(), F.col("date"))
    regions = cells.groupBy("source", "metric", "level", "fips").agg(F.min(dated).alias("first_date"), F.max(dated).alias("last_date"))
    return regions.groupBy("source", "metric").agg(
        *[F.count(F.when(F.col("level") == level, F.col("first_date"))).alias(name) for level, name in (("state", "states"), ("county", "counties"))],
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def cataloged(coverage: DataFrame) -> DataFrame:
    """Every catalog entry with its coverage; a metric in ``coverage`` that has no entry is an error."""
    entries = coverage.sparkSession.createDataFrame(list(catalog.CATALOG), catalog.CATALOG_SCHEMA)
    both = entries.join(coverage, entries["source"].eqNullSafe(coverage["source"]) & (entries["metric"] == coverage["metric"]), "full")
    unknown = F.raise_error(F.concat(F.lit("no catalog entry for metric "), coverage["metric"]))
    return both.select(
        F.coalesce(entries["source"], unknown.cast("string")).alias("source"), entries["metric"], "label", "unit", "decimals", "state_only",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("states", "counties")], "first_date", "last_date",
    )


def build_metric_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None, metrics: DataFrame | None = None) -> DataFrame:
    """All metrics with label, unit, decimals and source, and the regions and dates that they cover.

    The table is written to ``metric_catalog``.  ``metrics`` is the stored
    metric table; without it, one is built.
    """
    out_dir = out_dir or scratch_path(spark, "metric-catalog")
    metrics = build_metric_table(spark, data_dir) if metrics is None else metrics
    return store.stored(cataloged(metric_coverage(metrics, hospital.build_forecast_bands(spark, data_dir))), f"{out_dir}/metric_catalog")


# ---------------------------------------------------------------- compare_metrics, compare_with_state

def compare_metrics_from(metrics: DataFrame, regions: DataFrame, requests: DataFrame, days: int | None = None) -> DataFrame:
    """The series of each requested region and metric, with the labels of both.

    ``requests`` has ``fips`` and ``metric``; repeated requests count once.  The
    metric table is stored by metric, and only the folders of requested
    metrics are read.  ``days`` limits each metric to its latest days.
    """
    spark = metrics.sparkSession
    # The condition on the key also tells the optimiser that requests select metrics.
    wanted = requests.where(F.col("fips") >= K.NATION_FIPS).select("fips", "metric").distinct()
    entries = spark.createDataFrame(list(catalog.CATALOG), catalog.CATALOG_SCHEMA).where("source <> 'forecast'")
    found = (
        metrics.join(F.broadcast(wanted), ["metric", "fips"])
        .join(R.region_labels(regions), "fips")
        .join(entries.select("metric", F.col("label").alias("metric_label"), "unit"), "metric")
        .select("fips", "label", "metric", "metric_label", "unit", "date", "value", "smooth")
    )
    return found if days is None else S.within_days_of_latest(found, days, keys=["metric"])


def compare_metrics(spark: SparkSession, data_dir: str, places: int = 3, metrics: DataFrame | None = None) -> DataFrame:
    """New cases, deaths and visits to shops in the most populous states and counties, over the last 90 days."""
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    largest = [level(regions).orderBy(F.desc("population"), "fips").limit(places).select("fips") for level in (R.states, R.counties)]
    metric = F.explode(F.array(*map(F.lit, ("confirmed_wk_rate", "deaths_wk_rate", "retail")))).alias("metric")
    requests = largest[0].unionByName(largest[1]).select("fips", metric)
    metrics = build_metric_table(spark, data_dir) if metrics is None else metrics
    return compare_metrics_from(metrics, regions, requests, days=90)


def counties_beside_state(metrics: DataFrame, regions: DataFrame) -> DataFrame:
    """Each county row with its state's row of the same day and metric, and its rank in the state.

    State and county rows meet in one window, so the table is shuffled once
    and never joined with itself.  Values that are equal to six decimals share
    a rank.
    """
    shared = [m.metric for m in catalog.CATALOG if m.source != "forecast" and not m.state_only]
    is_state = F.col("level") == "state"
    rows = metrics.where(F.col("metric").isin(shared)).withColumn(
        "parent", F.when(is_state, F.col("fips")).otherwise(F.floor(F.col("fips") / K.COUNTY_FACTOR)).cast("int")
    )
    together = Window.partitionBy("metric", "parent", "date")
    # State rows come last, where they take no county's place.  Adding 0 makes -0 and 0 equal.
    ranked = together.orderBy(is_state, F.desc_nulls_last(F.round("value", 6) + F.lit(0.0)))
    compared = rows.select(
        "fips", "level", "date", "metric", "value", "smooth",
        *[F.max(F.when(is_state, F.col(c))).over(together).alias(f"state_{c}") for c in ("value", "smooth")],
        F.when(F.col("value").isNotNull(), F.rank().over(ranked)).alias("rank"),
        F.count(F.when(~is_state, F.col("value"))).over(together).alias("counties"),
    ).where(~is_state)
    labels = R.counties(regions).select("fips", F.col("state_name").alias("state")).join(R.region_labels(regions), "fips")
    return compared.join(labels, "fips").select(
        "fips", "label", "state", "date", "metric", "value", "smooth", "state_value", "state_smooth", "rank", "counties"
    )


def compare_with_state(spark: SparkSession, data_dir: str, out_dir: str | None = None, metrics: DataFrame | None = None) -> DataFrame:
    """Every county beside its state and ranked among the state's counties, in every metric on every day.

    The comparison is written to ``county_comparison``.  ``metrics`` is the
    stored metric table; without it, one is built.
    """
    out_dir = out_dir or scratch_path(spark, "county-comparison")
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    metrics = build_metric_table(spark, data_dir) if metrics is None else metrics
    return store.stored(counties_beside_state(metrics, regions), f"{out_dir}/county_comparison")


# Over the metric table as view ``metrics``, and the census.
COMPARE_WITH_STATE_SQL = """
WITH census AS (SELECT state_code * 1000 + county_code AS fips, state_code, county_name, state_name FROM census_population WHERE county_code > 0),
counties AS (SELECT c.*, m.date, m.metric, m.value, m.smooth FROM metrics m JOIN census c USING (fips)),
ranks AS (SELECT fips, date, metric, rank() OVER (PARTITION BY state_code, date, metric ORDER BY round(value, 6) DESC) AS rank
          FROM counties WHERE value IS NOT NULL),
filled AS (SELECT state_code, date, metric, count(value) AS counties FROM counties GROUP BY ALL)
SELECT c.fips, c.county_name || ' (' || c.state_name || ')' AS label, c.state_name AS state, c.date, c.metric, c.value, c.smooth,
       s.value AS state_value, s.smooth AS state_smooth, CAST(r.rank AS INTEGER) AS rank, f.counties
FROM counties c JOIN filled f USING (state_code, date, metric)
LEFT JOIN ranks r USING (fips, date, metric)
LEFT JOIN metrics s ON s.fips = c.state_code AND s.date = c.date AND s.metric = c.metric
"""


# ---------------------------------------------------------------- build_map_layers

def colour_ranges(latest: DataFrame) -> DataFrame:
    """``lo`` and ``hi`` of each metric and level, and its smallest value.

    The 5th and 95th percentiles; where these are equal the 1st and 99th, and
    where these are too, the extremes.
    """
    cuts = F.percentile("value", F.array(*map(F.lit, (0.05, 0.95, 0.01, 0.99))))
    found = latest.groupBy("metric", "level").agg(cuts.alias("p"), F.min("value").alias("least"), F.max("value").alias("most"))
    p = [F.get("p", F.lit(i)) for i in range(4)]

    def limit(wide, narrow, extreme: str):
        return F.when(p[0] != p[1], wide).when(p[2] != p[3], narrow).otherwise(F.col(extreme))

    return found.select(
        "metric", "level", "least", limit(p[0], p[2], "least").alias("lo"), limit(p[1], p[3], "most").alias("hi")
    )


def map_layers(metrics: DataFrame, boundaries: DataFrame) -> DataFrame:
    """One row per metric and boundary of each level that has the metric: latest, filled value and colour range."""
    latest = metrics.groupBy("metric", "level", "fips").agg(F.max_by("value", "date").alias("value"))
    places = colour_ranges(latest).join(boundaries.select("level", "fips"), "level")
    return places.join(latest, ["metric", "level", "fips"], "left").select(
        "metric", "level", "fips", "value", F.coalesce("value", "least").alias("filled"), "lo", "hi"
    )


def build_map_layers(spark: SparkSession, data_dir: str, metrics: DataFrame | None = None) -> DataFrame:
    """The latest value of every metric on every state and county boundary, ready to colour.

    ``metrics`` is the stored metric table; without it, one is built.
    """
    metrics = build_metric_table(spark, data_dir) if metrics is None else metrics
    return map_layers(metrics, maps.load_boundaries(spark, data_dir))


# ---------------------------------------------------------------- activity_case_lag

def lagged_correlation(activity: DataFrame, weekly: DataFrame, counties: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """How each county's activity goes with ``confirmed_wk`` some days later.

    A pair is a day with the measure and, ``lag`` days on, a weekly change.
    Every county, measure and lag has a row.  ``correlation`` is null with
    fewer than two pairs and where one side never changes.
    """
    lag = F.explode(F.array(*map(F.lit, lags))).alias("lag")
    later = weekly.where(F.col("confirmed_wk").isNotNull()).select("fips", "date", "confirmed_wk", lag)
    later = later.select("fips", "lag", F.date_sub("date", F.col("lag")).alias("date"), "confirmed_wk")
    paired = later.join(activity, ["fips", "date"])

    def compared(name: str):
        x, y = F.col(name).cast("double"), F.when(F.col(name).isNotNull(), F.col("confirmed_wk"))
        varies = (F.min(x) != F.max(x)) & (F.min(y) != F.max(y))
        ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
        return F.struct(F.count(y).alias("pairs"), F.when(varies, bounded).alias("correlation")).alias(name)

    found = paired.groupBy("fips", "lag").agg(*map(compared, ACTIVITY_METRICS))
    cells = [c for m in ACTIVITY_METRICS for c in (F.lit(m), F.coalesce(F.col(m)["pairs"], F.lit(0)), F.col(m)["correlation"])]
    return (
        counties.select("fips", lag)
        .join(found, ["fips", "lag"], "left")
        .select("fips", "lag", F.stack(F.lit(len(ACTIVITY_METRICS)), *cells).alias("measure", "pairs", "correlation"))
        .select("fips", "measure", "lag", "pairs", "correlation")
    )


def activity_case_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every county, how changes in activity go with case growth up to four weeks later."""
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    return lagged_correlation(
        mobility.activity_panel(TB.read_table(spark, data_dir, TB.ACTIVITY), regions),
        cases.county_case_panel(TB.read_table(spark, data_dir, TB.CASES), regions).select("fips", "date", "confirmed_wk"),
        R.counties(regions),
    )


# ---------------------------------------------------------------- publish_case_panel

PANEL_COLUMNS = (
    "fips", "date", "county", "state", "postal", "lat", "long_", "population", "confirmed", "deaths", "recovered", "active",
)
# The name, postal code and map centre shown for the nation.
NATION = {"state": "United States", "postal": "US", "lat": 37.09, "long_": -95.71}


def _published(panel: DataFrame) -> DataFrame:
    counts = {c: F.col(c).cast("long") for c in ("population", "confirmed", "deaths", "recovered")}
    active = F.col("confirmed") - F.col("deaths") - F.col("recovered")
    return panel.withColumns(counts).withColumn("active", active).select(*PANEL_COLUMNS)


def state_coordinates(raw_states: DataFrame) -> DataFrame:
    """Each state key's coordinates on its earliest report date (highest line on ties), null if missing there."""
    lines = raw_states.select(
        K.integral_key("fips").alias("fips"), "lat", "long_", "source_line", D.report_date("snapshot_file").alias("date")
    ).where("date IS NOT NULL AND fips IS NOT NULL")
    first = F.min_by(F.struct("lat", "long_"), F.struct("date", -F.col("source_line"))).alias("at")
    return lines.groupBy("fips").agg(first).select("fips", "at.*")


def state_attributes(raw_states: DataFrame, regions: DataFrame, codes: DataFrame) -> DataFrame:
    """Name, postal code, coordinates and population of each census state."""
    named = R.states(regions).select("fips", F.col("state_name").alias("state"), "population")
    return named.join(codes.select("fips", "postal"), "fips", "left").join(state_coordinates(raw_states), "fips", "left")


def with_nation(panel: DataFrame) -> DataFrame:
    """``panel`` of national counts with the key and attributes of the nation."""
    return panel.withColumns({"fips": F.lit(K.NATION_FIPS).cast("int")} | {name: F.lit(value) for name, value in NATION.items()})


def upper_panel(raw_states: DataFrame, regions: DataFrame, codes: DataFrame) -> DataFrame:
    """The published rows of states and nation."""
    series, attributes = SN.state_series(raw_states), state_attributes(raw_states, regions, codes)
    nation = with_nation(T.national_totals(series, attributes.select("fips", "population")))
    no_county = F.lit(None).cast("string")
    return _published(series.join(attributes, "fips").withColumn("county", no_county)).unionByName(
        _published(nation.withColumn("county", no_county))
    )


def publish_case_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily case panel of nation, states and counties with names, codes, coordinates and population.

    Counties are written to ``county_panel``, states and the nation to ``state_panel``.
    """
    out_dir = out_dir or scratch_path(spark, "case-panel")
    raw_states, raw_cases = TB.read_table(spark, data_dir, TB.STATES), TB.read_table(spark, data_dir, TB.CASES)
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    codes = R.map_codes(regions, TB.read_table(spark, data_dir, TB.ACTIVITY)).select("fips", "postal")
    upper = store.stored(upper_panel(raw_states, regions, codes), f"{out_dir}/state_panel")

    first = snapshots.first_attributes(SN.county_era_lines(raw_cases, distinct=False)).select("fips", "admin2", "lat", "long_")
    attributes = (
        R.counties(regions)
        .select("fips", "county_name", F.col("state_name").alias("state"), "parent_fips")
        .join(codes.withColumnRenamed("fips", "parent_fips"), "parent_fips", "left")
        .join(first, "fips", "left")
        .select("fips", F.coalesce("admin2", "county_name").alias("county"), "state", "postal", "lat", "long_")
    )
    panel = cases.county_case_panel(raw_cases, regions).select("fips", "date", "population", *cases.COUNTS)
    lower = store.stored(_published(panel.join(attributes, "fips")), f"{out_dir}/county_panel")
    return upper.unionByName(lower)
