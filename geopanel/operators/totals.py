"""Totals across regions: county rows to states, state rows to the nation.

Each total is one grouped aggregate with map-side partial sums.  A state's
own feed is never replaced by the sum of its counties, and levels are never
mixed in one sum (the district is both a state and a county).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions import keys as K
from geopanel.functions import numbers as M
from geopanel.operators import calendar as C


def sum_to_parent(
    rows: DataFrame,
    state_names: DataFrame,
    days: DataFrame,
    name_col: str = "province_state",
    measures: Sequence[str] = ("confirmed", "deaths", "recovered"),
) -> DataFrame:
    """Sum rows by the feed's state name and date onto every (state, day).

    NULLs are skipped; a state with no rows on a day gets 0.  Output:
    state_name, date, measures.
    """
    sums = rows.groupBy(F.col(name_col).alias("state_name"), "date").agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    g = C.grid(state_names.select("state_name").distinct(), days.select("date"))
    return g.join(sums, ["state_name", "date"], "left").select(
        "state_name", "date", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures]
    )


def national_totals(
    series: DataFrame,
    state_dim: DataFrame,
    strict: Sequence[str] = ("confirmed", "deaths", "tested"),
    lenient: Sequence[str] = ("recovered", "hospitalized"),
) -> DataFrame:
    """Per-date sums over the census states.

    ``strict`` measures are NULL when any census state lacks the value or the
    row on that date; ``lenient`` ones count NULL and absent as 0.
    ``population`` sums the population of the states present that date.
    ``state_dim`` is ``(fips, population)`` of the census states; its row
    count is a scalar subquery read by every date.
    """
    present = series.join(state_dim.select("fips", "population"), "fips", "inner")
    n_states = state_dim.agg(F.count("*")).scalar()
    sums = present.groupBy("date").agg(
        *[F.sum(m).alias(f"_sum_{m}") for m in [*strict, *lenient]],
        *[F.count(m).alias(f"_cnt_{m}") for m in strict],
        F.sum("population").alias("population"),
    )
    cols = [F.col("date")]
    cols += [F.when(F.col(f"_cnt_{m}") == n_states, F.col(f"_sum_{m}")).cast("long").alias(m) for m in strict]
    cols += [F.coalesce(F.col(f"_sum_{m}"), F.lit(0)).cast("long").alias(m) for m in lenient]
    cols.append(F.col("population").cast("long"))
    return sums.select(*cols)


def ratio_columns() -> dict[str, Column]:
    """National ratios from summed values: mortality in percent (rounded to two
    decimals), tests and hospitalisations per 100,000 people (unrounded)."""
    return {
        "mortality": M.round2(M.percent("deaths", "confirmed")),
        "tested_per_100k": M.per_capita("tested", "population"),
        "hospitalized_per_100k": M.per_capita("hospitalized", "population"),
    }


def nation_ratios(totals: DataFrame) -> DataFrame:
    """The national ratios per date."""
    return totals.select("date", *[c.alias(n) for n, c in ratio_columns().items()])


def with_nation_ratios(totals: DataFrame) -> DataFrame:
    """``totals`` with the national ratio columns added (a projection, no join)."""
    return totals.withColumns(ratio_columns())


def append_total_region(series: DataFrame, totals: DataFrame) -> DataFrame:
    """The state rows plus the nation as region 0, with national ratios on region 0 only."""
    nation = with_nation_ratios(totals).select(
        F.lit(K.NATION_FIPS).cast("int").alias("fips"),
        "date",
        "confirmed",
        "deaths",
        "mortality",
        F.col("tested_per_100k").alias("tested_rate"),
        F.col("hospitalized_per_100k").alias("hospitalization_rate"),
    )
    state_rows = series.select(
        "fips",
        "date",
        F.col("confirmed").cast("long"),
        F.col("deaths").cast("long"),
        F.lit(None).cast("double").alias("mortality"),
        F.lit(None).cast("double").alias("tested_rate"),
        F.lit(None).cast("double").alias("hospitalization_rate"),
    )
    return state_rows.unionByName(nation)
