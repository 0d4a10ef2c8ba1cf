"""Date spans and dense region-by-day grids.

A grid gives every key row every day of a day table.  The day table is
bounded by the calendar span (one row per report day: a few thousand at
most, whatever the number of places or lines), so it is gathered once into a
sorted array by a scalar subquery and each key row explodes it.  No join is
planned: the key table, which grows with the number of places, is expanded
where it lies, inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_span(df: DataFrame, date_col: str = "date") -> DataFrame:
    """One row: the first and last date (a global aggregate, partial per task)."""
    return df.agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))


def days_of_span(span: DataFrame) -> DataFrame:
    """Every day from ``first_date`` to ``last_date``, ends included; empty when the span is NULL."""
    return span.where(F.col("first_date").isNotNull()).select(
        F.explode(F.sequence("first_date", "last_date")).alias("date")
    )


def distinct_dates(df: DataFrame, date_col: str = "date") -> DataFrame:
    """The distinct dates that occur in ``df``."""
    return df.where(F.col(date_col).isNotNull()).select(F.col(date_col).alias("date")).distinct()


def day_list(days: DataFrame, date_col: str = "date") -> Column:
    """The distinct non-missing days of ``days`` as one sorted array (a scalar subquery).

    Only for calendar-bounded day tables: the array holds one entry per day.
    """
    return days.select(F.sort_array(F.collect_set(date_col))).scalar()


def grid(keys: DataFrame, days: DataFrame, date_col: str = "date") -> DataFrame:
    """Every key row paired with every day of the calendar-bounded ``days``."""
    return keys.select("*", F.explode(day_list(days, date_col)).alias(date_col))


def densify(
    facts: DataFrame,
    keys: DataFrame,
    days: DataFrame,
    key_cols: Sequence[str],
    date_col: str = "date",
) -> DataFrame:
    """Give every key every day; days without a fact row get NULL measures.

    ``facts`` must hold at most one row per key and day.
    """
    g = grid(keys.select(*key_cols).distinct(), days.select(F.col("date").alias(date_col)), date_col)
    return g.join(facts, [*key_cols, date_col], "left")
