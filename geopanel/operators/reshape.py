"""Reshaping between long panels, packed per-region lists and wide day columns."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wide day columns are named day_YYYY_MM_DD.
DAY_COLUMN = re.compile(r"^day_(\d{4})_(\d{2})_(\d{2})$")


def _field(name: str):
    return lambda r: r[name]


def pack_series(df: DataFrame, keys: Sequence[str], date: str, values: Sequence[str]) -> DataFrame:
    """One row per region: ``dates`` ascending and one list per value, aligned by position.

    Missing values stay in place.  Feed ``df`` with at most one row per region
    and date (dedupe first), so a packed row is bounded by the calendar.
    """
    rows = F.array_sort(F.collect_list(F.struct(F.col(date).alias("d"), *[F.col(v).alias(v) for v in values])))
    packed = df.groupBy(*keys).agg(rows.alias("_rows"))
    return packed.select(
        *keys,
        F.transform("_rows", lambda r: r["d"]).alias("dates"),
        *[F.transform("_rows", _field(v)).alias(v) for v in values],
    )


def equal_sizes(arrays: Sequence[str]):
    first = F.size(arrays[0])
    cond = F.lit(True)
    for a in arrays[1:]:
        cond = cond & (F.size(a) == first)
    return cond


def unequal_series(df: DataFrame, keys: Sequence[str], arrays: Sequence[str]) -> DataFrame:
    """Regions whose lists differ in size, with each list's size: the rows ``unpack_series`` rejects."""
    return df.where(~equal_sizes(arrays)).select(*keys, *[F.size(a).alias(f"{a}_size") for a in arrays])


def unpack_series(df: DataFrame, keys: Sequence[str], arrays: Sequence[str]) -> DataFrame:
    """One row per list position.  A region whose lists differ in size gives no rows."""
    zipped = F.arrays_zip(*[F.col(a) for a in arrays])
    return df.where(equal_sizes(arrays)).select(*keys, F.inline(zipped))


def day_columns(columns: Sequence[str]) -> dict[str, dt.date]:
    """The wide day columns of a schema and the date each one stands for."""
    out = {}
    for c in columns:
        m = DAY_COLUMN.match(c)
        if m:
            out[c] = dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    return out


def unpivot_days(df: DataFrame, ids: Sequence[str], value: str = "value") -> DataFrame:
    """Wide one-column-per-day rows to one row per row and day; NULL cells are kept.

    The dates come from the column names (schema metadata), so no value is
    parsed per row.  The reshape is one ``stack`` generator with no shuffle:
    with hundreds of day columns it compiles to far smaller code than an
    array of structs or an ``unpivot`` expand, which dominated the run time.
    """
    days = day_columns(df.columns)
    if not days:
        raise ValueError("no day_YYYY_MM_DD columns")
    cells = []
    for c, d in days.items():
        cells += [F.lit(d), F.col(c).cast("double")]
    return df.select(*ids, F.stack(F.lit(len(days)), *cells).alias("date", value))
