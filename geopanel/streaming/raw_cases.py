"""Keep the stored county case panel current from raw case files, whose headers were renamed over time.

Each file is read by its own header.  Lines that are broken are set aside, and
all others go the way of :mod:`geopanel.streaming.county_cases`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopanel.operators.snapshots import CASE_LINE_COLUMNS
from geopanel.sources import csv_feeds
from geopanel.sources.store import read_if_present
from geopanel.streaming.county_cases import update_panel
from geopanel.streaming.snapshots import start_batches

# A line is of use only if these cells are whole numbers or empty; exporters write some as 27027.0.
WHOLE_COLUMNS = ("fips", "confirmed", "deaths", "recovered")
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
BROKEN_KEY = ["snapshot_file", "source_line"]


def path_in_landing() -> Column:
    """Folder and name of a file; the folders above them may differ between deliveries."""
    return F.regexp_extract(F.col("_metadata.file_path"), "[^/]+/[^/]+$", 0)


def parted_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The unbroken lines as raw case lines, and the broken ones with path, number and text.

    All files of one date are one snapshot, so ``snapshot_file`` becomes the
    name alone, and a line is known by a hash of its path and number.
    """
    wrong = [(F.trim(c) != "") & ~F.col(c).rlike(WHOLE_NUMBER) for c in WHOLE_COLUMNS]
    broken = ~F.col("fits") | F.coalesce(wrong[0], F.lit(False))
    for one in wrong[1:]:
        broken |= F.coalesce(one, F.lit(False))
    raw = lines.where(~broken).withColumns({
        "source_line": F.xxhash64("snapshot_file", "source_line"),
        "snapshot_file": F.regexp_extract("snapshot_file", "[^/]*$", 0),
    })
    kinds = {c: csv_feeds.SNAPSHOT_TYPES[c] for c in raw.columns if c in csv_feeds.SNAPSHOT_TYPES}
    return csv_feeds.typed(raw.drop("line", "fits"), kinds), lines.where(broken).select(*BROKEN_KEY, "line")


def set_aside(broken: DataFrame, path: str) -> None:
    """Append the broken lines that ``path`` doesn't hold yet; a file delivered again adds none."""
    known = read_if_present(broken.sparkSession, path)
    if known is not None:
        broken = broken.join(known.select(*BROKEN_KEY), BROKEN_KEY, "left_anti")
    broken.dropDuplicates(BROKEN_KEY).write.mode("append").parquet(path)


def update_from_files(batch: DataFrame, regions: DataFrame, table_dir: str) -> None:
    """Bring the panel under ``table_dir`` up to date with one delivery of whole files."""
    # Several steps read the lines; what an executor loses is read from the files again.
    lines = csv_feeds.snapshot_lines(batch, ["fips", *CASE_LINE_COLUMNS]).persist()
    try:
        raw, broken = parted_lines(lines)
        set_aside(broken, f"{table_dir}/broken_lines")
        update_panel(raw, regions, table_dir)
    finally:
        lines.unpersist()


def start_raw_case_stream(
    spark: SparkSession,
    landing: str,
    regions: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    name: Column | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``table_dir``/county_cases current with the raw files that land in ``landing``, in any order.

    A file's date stands in its name.  ``name`` finds the path that makes a
    file the same when it is delivered again; by default these are its last
    folder and its name.  Broken lines go to ``table_dir``/broken_lines.  Order
    of arrival, repeated deliveries and restarts don't alter the panel.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(landing, wholetext=True).select((path_in_landing() if name is None else name).alias("snapshot_file"), "value")
    return start_batches(files, lambda batch: update_from_files(batch, regions, table_dir), checkpoint_dir, available_now)
