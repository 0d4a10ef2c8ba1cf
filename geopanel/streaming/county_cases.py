"""Keep the stored county case panel current as snapshot files arrive.

Two tables lie under one folder, both partitioned by month, as a folder for
each day would hold little and take long to list:

* ``county_counts``: for each delivery, one row per key and date with the
  first and last line number and the greatest counts;
* ``county_cases``: the panel.

Line numbers and counts merge by minimum and maximum, so deliveries may come in
any order, in parts, or more than once, and a batch that is replayed after a
crash adds nothing.  Each delivery rewrites the panel's months that hold its own
dates, or later dates whose changes look back on them, and reads no other days
than these need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geopanel.functions import dates as D
from geopanel.operators import dedupe
from geopanel.operators import snapshots as SN
from geopanel.plans.cases import COUNTS, county_panel_of
from geopanel.streaming.snapshots import start_file_stream

# The weekly change of the weekly change reads the row 14 reports back, further than any other column.
LOOK_BACK = 14


def _month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def days_to_update(
    days: Iterable[dt.date], changed: Iterable[dt.date], look_back: int = LOOK_BACK
) -> tuple[list[dt.date], list[dt.date]]:
    """The days of all months in which ``changed`` days alter rows, and the days needed to compute them.

    ``days`` are all report days.  A row looks at most ``look_back`` report days back.
    """
    days = sorted(days)
    place = {day: i for i, day in enumerate(days)}
    months = {_month(later) for day in changed for later in days[place[day] : place[day] + look_back + 1]}
    rewritten = [i for i, day in enumerate(days) if _month(day) in months]
    needed = {j for i in rewritten for j in range(max(0, i - look_back), i + 1)}
    return [days[i] for i in rewritten], [days[i] for i in sorted(needed)]


def update_panel(batch: DataFrame, regions: DataFrame, table_dir: str) -> None:
    """Add one delivery of raw snapshot lines to the counts and bring the panel up to date.

    Lines of files without a valid date, or from before the county era, are ignored.
    """
    spark = batch.sparkSession
    lines = SN.typed_case_lines(batch).where(F.col("date") >= F.lit(D.COUNTY_ERA_START).cast("date"))
    # One value for each day, here and below: as many as the calendar has.
    changed = [row["date"] for row in SN.report_days(lines).collect()]
    if not changed:
        return
    # Lines without a key stay as one row per date, as they too make a date a report day.
    month = F.trunc("date", "month").alias("month")
    counts = lines.groupBy("fips", "date", month).agg(
        F.min("source_line").alias("first_line"),
        F.max("source_line").alias("last_line"),
        *[F.max(c).alias(c) for c in COUNTS],
    )
    counts.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(f"{table_dir}/county_counts")

    known = spark.read.schema(counts.schema).parquet(f"{table_dir}/county_counts")
    rewritten, needed = days_to_update([row["date"] for row in SN.report_days(known).collect()], changed)
    recent = known.where(F.col("month").isin(sorted(set(map(_month, needed)))) & F.col("date").isin(needed))
    first, last = F.min("first_line"), F.max("last_line")
    merged = recent.groupBy("fips", "date").agg(*[dedupe.merged_count(F.max(c), first, last).alias(c) for c in COUNTS])
    panel = county_panel_of(merged, SN.report_days(recent), regions).where(F.col("date").isin(rewritten))
    (
        panel.select("*", month)
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(f"{table_dir}/county_cases")
    )


def start_county_case_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    regions: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table_dir``/county_cases current with the snapshot lines that land in ``landing``."""
    return start_file_stream(
        spark,
        landing,
        schema,
        lambda batch: update_panel(batch, regions, table_dir),
        checkpoint_dir,
        available_now,
        max_files_per_trigger,
    )
