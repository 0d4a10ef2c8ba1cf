"""Ingest case snapshot files as they arrive.

Snapshot drops land as Parquet files in a landing folder, in any order and
possibly more than once.  A file stream picks them up; each micro-batch is
typed and deduplicated like the batch ingest, then appended to the curated
table partitioned by report date, skipping lines the table already holds.

Why this is exactly-once without unbounded stream state: the stream's
checkpoint records which landing files were processed, and the append skips
(report date, line) pairs already in the table, so a batch that is replayed
after a crash, or a file delivered twice, adds nothing twice.  The table
itself is the dedupe state, and each batch reads only the partitions of its
own report dates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geopanel.operators import snapshots as SN
from geopanel.plans.snapshots import typed_case_snapshots, write_case_snapshots
from geopanel.sources.store import read_if_present


def append_batch(batch: DataFrame, table_dir: str, quarantine_dir: str | None = None) -> None:
    """Type one batch of raw lines and append the lines the table does not hold yet.

    The batch and the keys that the table holds for its days move once, in one
    shuffle; each day's folder gets one file.
    """
    held = read_if_present(batch.sparkSession, table_dir)
    if held is not None:
        # One value for each day in the batch, so that only the folders of these days are read.
        dates = [row["date"] for row in SN.report_days(SN.with_report_date(batch.select("snapshot_file").distinct())).collect()]
        held = held.where(F.col("report_date").isin(dates))
    good, bad = typed_case_snapshots(batch, held)
    write_case_snapshots(good, table_dir, mode="append")
    if quarantine_dir:
        bad.write.mode("append").parquet(quarantine_dir)


def start_file_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    handle: Callable[[DataFrame], None],
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Give ``handle`` each batch of Parquet drops that land in ``landing`` (a folder or glob).

    ``available_now`` processes what has landed and stops; otherwise the
    stream keeps running.  Restarting with the same ``checkpoint_dir``
    resumes where it stopped, and hands an unfinished batch over again.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_batches(reader.parquet(landing), handle, checkpoint_dir, available_now)


def start_batches(
    stream: DataFrame, handle: Callable[[DataFrame], None], checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Give ``handle`` each batch of ``stream``, with progress kept in ``checkpoint_dir``."""
    writer = stream.writeStream.foreachBatch(lambda batch, _batch_id: handle(batch)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_case_snapshot_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType | str,
    table_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream from ``landing`` into ``table_dir``; see :func:`start_file_stream`."""
    return start_file_stream(
        spark,
        landing,
        schema,
        lambda batch: append_batch(batch, table_dir, quarantine_dir),
        checkpoint_dir,
        available_now,
        max_files_per_trigger,
    )


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
