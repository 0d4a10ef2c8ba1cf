"""How activity and driving changed with each state's epidemic policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions import dates as D
from geopanel.functions import metric_catalog as catalog
from geopanel.operators import regions as R
from geopanel.plans import mobility
from geopanel.sources import tables as TB

POLICIES = ("travel_limit", "stay_home", "educational_fac", "any_gathering_restrict", "any_business", "all_non_ess_business")


def policy_periods(summary: DataFrame, regions: DataFrame) -> DataFrame:
    """``fips``, ``policy``, ``start_date`` and ``end_date`` of every policy that a census state started."""
    states = R.states(regions).select("fips", F.col("state_name").alias("location_name"))
    cells = [cell for p in POLICIES for cell in (F.lit(p), D.iso_date(f"{p}_start_date"), D.iso_date(f"{p}_end_date"))]
    periods = summary.join(states, "location_name").select("fips", F.stack(F.lit(len(POLICIES)), *cells).alias("policy", "start_date", "end_date"))
    return periods.where("start_date IS NOT NULL")


def policy_effect(periods: DataFrame, activity: DataFrame, driving: DataFrame, days: int = 28) -> DataFrame:
    """The mean of each measure in the ``days`` before each policy, during it, and in the ``days`` after it.

    ``activity`` and ``driving`` hold every state on every day of their span.
    A state has a handful of policies, so joining its days with them keeps
    rows few, and the means are partial sums.
    """
    effects = []
    for panel, measures in ((activity, catalog.names("activity")), (driving, catalog.names("driving"))):
        day, start, end = F.col("date"), F.col("start_date"), F.col("end_date")
        phases = {
            "before": (day < start) & (day >= F.date_sub(start, days)),
            "during": (day >= start) & (end.isNull() | (day <= end)),
            "after": (day > end) & (day <= F.date_add(end, days)),
        }
        means = [F.avg(F.when(phase, F.col(m))).alias(f"{m}_{name}") for m in measures for name, phase in phases.items()]
        found = periods.join(panel, "fips", "left").groupBy("fips", "policy", "start_date", "end_date").agg(*means)
        cells = [cell for m in measures for cell in (F.lit(m), *[F.col(f"{m}_{name}") for name in phases])]
        effects.append(found.select("fips", "policy", F.stack(F.lit(len(measures)), *cells).alias("measure", *phases), "start_date", "end_date"))
    both = effects[0].unionByName(effects[1])
    return both.select(
        "fips", "policy", "measure", "start_date", "end_date", "before", "during", "after", (F.col("during") - F.col("before")).alias("change")
    )


def measure_policy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How activity and driving changed before, during and after each state's epidemic policies."""
    regions = R.build_regions(TB.read_table(spark, data_dir, TB.CENSUS))
    states = R.states(regions)
    return policy_effect(
        policy_periods(TB.read_table(spark, data_dir, TB.SUMMARY), regions),
        mobility.activity_panel(TB.read_table(spark, data_dir, TB.ACTIVITY), states),
        mobility.driving_panel(TB.read_table(spark, data_dir, TB.DRIVING), states),
    )


def _iso(column: str) -> str:
    return f"CAST(try_strptime({column}, '%Y-%m-%d') AS DATE)"


# Over the activity and driving panels as views ``activity`` and ``driving``, and the raw tables.
MEASURE_POLICY_EFFECT_SQL = f"""
WITH periods AS ({' UNION ALL '.join(
    f"SELECT c.state_code AS fips, '{p}' AS policy, {_iso(f's.{p}_start_date')} AS start_date, {_iso(f's.{p}_end_date')} AS end_date "
    "FROM hospital_summary s JOIN census_population c ON c.county_code = 0 AND c.state_name = s.location_name"
    for p in POLICIES
)}),
cells AS (
    SELECT fips, date, measure, value FROM activity UNPIVOT INCLUDE NULLS (value FOR measure IN (retail, grocery, parks, transit, workplaces, residential))
    UNION ALL SELECT fips, date, 'driving_pct', driving_pct FROM driving
)
SELECT p.*, m.measure, avg(value) FILTER (WHERE date BETWEEN start_date - 28 AND start_date - 1) AS before,
       avg(value) FILTER (WHERE date BETWEEN start_date AND coalesce(end_date, DATE '9999-01-01')) AS during,
       avg(value) FILTER (WHERE date BETWEEN end_date + 1 AND end_date + 28) AS after, during - before AS change
FROM periods p CROSS JOIN (SELECT DISTINCT measure FROM cells) m LEFT JOIN cells c ON c.fips = p.fips AND c.measure = m.measure
WHERE start_date IS NOT NULL
GROUP BY ALL
"""
