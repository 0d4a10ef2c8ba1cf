"""Packed series as text: one line per region with bracketed lists.

Format: ``['2020-02-15', '2020-02-16']`` for dates and ``[1.0, nan, -3.0]``
for numbers; a missing value is written ``nan`` and keeps its position.
Writing and reading are column expressions, so both run inside the tasks
that hold the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SEPARATOR = ", "
MISSING = "nan"


def _bracket(items: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(items, SEPARATOR), F.lit("]"))


def date_list_text(col: str) -> Column:
    """``['yyyy-MM-dd', ...]``; a NULL date is written ``nan``."""
    return _bracket(
        F.transform(col, lambda d: F.coalesce(F.concat(F.lit("'"), F.date_format(d, "yyyy-MM-dd"), F.lit("'")), F.lit(MISSING)))
    )


def number_list_text(col: str) -> Column:
    """``[1.0, nan, ...]``; NULL and NaN are written ``nan``."""
    return _bracket(
        F.transform(col, lambda x: F.coalesce(F.when(~F.isnan(x), x.cast("double").cast("string")), F.lit(MISSING)))
    )


def to_packed_text(df: DataFrame, arrays: Sequence[str], date_lists: Sequence[str] = ()) -> DataFrame:
    """Replace each list column by its bracketed text."""
    return df.withColumns(
        {c: (date_list_text(c) if c in date_lists else number_list_text(c)) for c in arrays}
    )


def write_packed_csv(df: DataFrame, path: str) -> None:
    """One CSV line per region, with a header; list cells are quoted text."""
    df.write.mode("overwrite").option("header", True).csv(path)


def _items(text: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(text, r"^\s*\[", ""), r"\]\s*$", "")
    return F.when(F.trim(inner) == "", F.array().cast("array<string>")).otherwise(F.split(inner, ",\\s*"))


def parse_date_list(text: Column | str) -> Column:
    """Bracketed date text to ``array<date>``; an unparseable item becomes NULL in place."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(
        _items(t), lambda s: F.try_to_date(F.regexp_replace(F.trim(s), "^['\"]|['\"]$", ""), "yyyy-MM-dd")
    )


def parse_number_list(text: Column | str) -> Column:
    """Bracketed number text to ``array<double>``; ``nan`` or an unparseable item becomes NULL."""
    t = F.col(text) if isinstance(text, str) else text

    def one(s: Column) -> Column:
        v = F.trim(s)
        num = v.try_cast("double")
        return F.when((F.lower(v) != MISSING) & ~F.isnan(num), num)

    return F.transform(_items(t), one)


def from_packed_text(df: DataFrame, dates: Sequence[str] = (), doubles: Sequence[str] = ()) -> DataFrame:
    """Parse bracketed list text columns back into typed lists."""
    cols = {c: parse_date_list(c) for c in dates}
    cols.update({c: parse_number_list(c) for c in doubles})
    return df.withColumns(cols)


def read_packed_csv(spark, path: str, key_schema: StructType | str, dates: Sequence[str] = (), doubles: Sequence[str] = ()) -> DataFrame:
    """Read a packed CSV written by ``write_packed_csv`` and parse its lists.

    ``key_schema`` has all columns as written (lists as string).
    """
    df = spark.read.option("header", True).schema(key_schema).csv(path)
    return from_packed_text(df, dates, doubles)
