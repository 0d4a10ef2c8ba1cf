"""Per-region time-series operators over a long panel ``(keys..., date, measures...)``.

Offsets count rows, not days: the row ``n`` back is the ``n``-th earlier
report of the same region.  Every window here is partitioned by the region
key and ordered by date, so a stack of them costs one shuffle and one sort;
a region holds at most one row per day, so a window partition is bounded by
the calendar, not by the size of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEYS = ("fips",)


def region_window(keys: Sequence[str] = KEYS, date: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date)


def change_per_day(value: str, keys: Sequence[str] = KEYS, date: str = "date") -> Column:
    """``(y[i] - y[i-1]) / days between the two rows``; NULL on the first row or a NULL input."""
    w = region_window(keys, date)
    return (F.col(value) - F.lag(value).over(w)) / F.datediff(F.col(date), F.lag(date).over(w))


def change_per_period(value: str, n: int = 7, keys: Sequence[str] = KEYS, date: str = "date") -> Column:
    """``(y[i] - y[i-n]) / ((days between those rows) / n)``: the change per ``n`` days.

    NULL for the first ``n`` rows of a region or a NULL input.
    """
    w = region_window(keys, date)
    days = F.datediff(F.col(date), F.lag(date, n).over(w))
    return (F.col(value) - F.lag(value, n).over(w)) / (days / F.lit(n))


def trailing_mean(value: str, preceding: int, keys: Sequence[str] = KEYS, date: str = "date") -> Column:
    """Mean over this row and ``preceding`` earlier rows.

    NULL unless all ``preceding + 1`` rows exist and are non-NULL, so a gap in
    the input never shrinks the window silently.
    """
    frame = region_window(keys, date).rowsBetween(-preceding, 0)
    size = preceding + 1
    return F.when(F.count(value).over(frame) == size, F.sum(value).over(frame) / F.lit(size))


def cumulative_sum(value: str, keys: Sequence[str] = KEYS, date: str = "date") -> Column:
    """Running total up to and including this row; NULLs skipped, NULL only while all are NULL."""
    frame = region_window(keys, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(frame)


def with_changes(
    df: DataFrame,
    measures: Sequence[str],
    second: Sequence[str] = (),
    n: int = 7,
    keys: Sequence[str] = KEYS,
    date: str = "date",
) -> DataFrame:
    """Add ``d_<m>`` (per day) and ``<m>_wk`` (per ``n`` days) for each measure.

    For measures in ``second`` also add ``d2_<m>`` (the daily change of the
    daily change) and ``d2_<m>_wk`` (the weekly change of the weekly change).
    Both passes use the same window, so Spark sorts once.
    """
    first = {f"d_{m}": change_per_day(m, keys, date) for m in measures}
    first.update({f"{m}_wk": change_per_period(m, n, keys, date) for m in measures})
    out = df.withColumns(first)
    if second:
        out = out.withColumns(
            {
                **{f"d2_{m}": change_per_day(f"d_{m}", keys, date) for m in second},
                **{f"d2_{m}_wk": change_per_period(f"{m}_wk", n, keys, date) for m in second},
            }
        )
    return out


def last_n(df: DataFrame, n: int, keys: Sequence[str], date: str = "date", rank: str = "rank") -> DataFrame:
    """The ``n`` latest rows of each region, ``rank`` 1 being the latest.

    Spark applies the rank limit per task before the shuffle, so at most
    ``n`` rows per region and task move.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def latest_row(df: DataFrame, keys: Sequence[str], values: Sequence[str], date: str = "date") -> DataFrame:
    """Each region's values on its latest date, kept even when missing there."""
    picked = F.max_by(F.struct(F.col(date), *[F.col(v) for v in values]), F.col(date)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(
        *keys, F.col(f"_row.{date}").alias(date), *[F.col(f"_row.{v}").alias(v) for v in values]
    )


def within_days_of_latest(df: DataFrame, days: int, date: str = "date", keys: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with ``date > latest - days``.

    Without ``keys`` the latest date is over all rows (one global aggregate
    read as a scalar subquery); with ``keys`` it is each group's latest.
    Apply after smoothing so windows see their full history.
    """
    if keys:
        w = Window.partitionBy(*keys)
        latest = df.withColumn("_hi", F.max(date).over(w))
        return latest.where(F.col(date) > F.date_sub("_hi", days)).drop("_hi")
    hi = df.agg(F.max(date)).scalar()
    return df.where(F.col(date) > F.date_sub(hi, days))
