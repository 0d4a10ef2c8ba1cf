"""Removing repeated rows and choosing one row per key.

All of these are single aggregates, so Spark combines rows map-side
before the shuffle: a key, or a group of copied lines, holding a large share
of the input is reduced to one partial row per task before it moves.
:func:`distinct_in_place` alone moves the rows first, for tables kept whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("snapshot_file", "source_line")

# Wide rows that one task should sort: some hundred megabytes.
TASK_ROWS = 500_000


def distinct_lines(df: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per file line; exact repeated lines count once."""
    return df.dropDuplicates(list(keys))


def _moved(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` clustered by ``key``: in as many tasks as the session sets, or more if ``rows`` are too many for these."""
    tasks = -(-rows // TASK_ROWS)
    few = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(key) if few else df.repartition(tasks, key)


def distinct_in_place(df: DataFrame, keys: Sequence[str], rows: int, held: DataFrame | None = None) -> DataFrame:
    """One row per key, without the keys in ``held``, clustered by the first of ``keys``.

    For wide rows that are nearly all kept: combining them before the shuffle
    would sort whole input splits and save nothing.  Rows move once, to where
    a write partitioned by the first key can leave them.  One task sorts all
    rows of such a key, on disk if they are many, so each should hold a small
    share of the rows, as a day does.  ``rows`` is how many ``df`` and ``held``
    have, about: the number of tasks grows with it, and not what each must sort.
    """
    if held is None:
        return _moved(df, keys[0], rows).dropDuplicates(list(keys)).select(df.columns)
    known = held.select(*keys, F.lit(True).alias("_held"))
    both = df.withColumn("_held", F.lit(None).cast("boolean")).unionByName(known, allowMissingColumns=True)
    # The first values of a key all come from one row.
    values = [F.first(c).alias(c) for c in df.columns if c not in keys]
    merged = _moved(both, keys[0], rows).groupBy(*keys).agg(F.max("_held").alias("_held"), *values)
    return merged.where("_held IS NULL").select(df.columns)


def _order(order: str | Sequence[str]) -> Column:
    if isinstance(order, str):
        return F.col(order)
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each key, the values of the row with the greatest ``order`` (the last revision)."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), _order(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each key, the values of the row with the smallest ``order`` (the first report)."""
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), _order(order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def merged_count(count: Column, first_line: Column, last_line: Column) -> Column:
    """A key's greatest ``count``: floored at 0 when several lines gave the key, else as it is."""
    floored = F.greatest(F.coalesce(count, F.lit(0)), F.lit(0))
    return F.when(first_line != last_line, floored).otherwise(count)


def merge_duplicates(
    df: DataFrame,
    keys: Sequence[str] = ("fips", "date"),
    order: str = "source_line",
    counts: Sequence[str] = ("confirmed", "deaths", "recovered"),
    firsts: Sequence[str] = ("admin2",),
) -> DataFrame:
    """Merge a key repeated within one snapshot into one row.

    When two or more distinct lines share a key, each count takes its own
    maximum floored at 0 (all missing gives 0).  A key given by one line keeps
    its values, even negative or missing.  ``firsts`` come from the line with
    the lowest ``order``.  Exact copies of one line do not make a key repeated:
    "two or more lines" is tested as ``min(order) != max(order)``, which needs
    no distinct count and keeps the aggregate fully partial.
    """
    aggs = [F.min(order).alias("_lo"), F.max(order).alias("_hi")]
    aggs += [F.max(c).alias(f"_max_{c}") for c in counts]
    if firsts:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in firsts]), F.col(order)).alias("_first"))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    out += [merged_count(F.col(f"_max_{c}"), F.col("_lo"), F.col("_hi")).alias(c) for c in counts]
    out += [F.col(f"_first.{c}").alias(c) for c in firsts]
    return grouped.select(*out)
