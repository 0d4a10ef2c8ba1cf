"""The daily refresh: rebuild every curated table in one run.

Each run writes its tables under ``<out>/runs/<run id>/`` and then records,
in the small ``<out>/current`` table, which folder holds each feed's current
output.  A reader follows that table, so a failed or half-written run never
replaces good data.  When the hospital forecast fails to build, the feed
keeps the folder of its previous run and the run goes on; any other failure
stops the run before ``current`` changes, and cancels the builds still at
work.  Feeds are built concurrently.  Spark retries lost tasks inside each
write, and a run that dies is simply started again.

Builds leave audits beside their tables: names without a region, keys without
a county, dates that are no dates.  :data:`AUDITS` says what counts as a finding in
each.  A feed with more findings than its limit counts as failed, so it is not
published.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.plans import cases, hospital, mobility, regions, rt, snapshots
from geopanel.session import scratch_path
from geopanel.sources.store import read_if_present

STATUS_SCHEMA = (
    "feed string, status string, path string, run_id string, finished string, error string, "
    "audits array<struct<audit: string, findings: bigint, most: bigint>>"
)


class Audit(NamedTuple):
    """Rows of ``table`` under the folder of ``feed`` that meet ``finding`` are findings; ``most`` may be there."""

    feed: str
    table: str
    finding: str = "true"
    most: int | None = None


AUDITS = (
    Audit("county_cases", "county_cases_unmatched"),
    Audit("activity", "activity_audit", "NOT ok"),
    Audit("driving", "driving_audit", "NOT ok"),
    Audit("capacity", "capacity_invalid_dates"),
    Audit("forecast", "forecast_missing_states"),
)

# Feeds rebuilt by the refresh, in order: (name, builder of (spark, data_dir, out_dir), may keep previous).
FEEDS: list[tuple[str, Callable, bool]] = [
    ("regions", regions.build_regions, False),
    ("case_snapshots", snapshots.ingest_case_snapshots, False),
    ("state_snapshots", snapshots.ingest_state_snapshots, False),
    ("county_cases", cases.build_county_cases, False),
    ("state_cases", cases.build_state_cases, False),
    ("activity", mobility.build_activity, False),
    ("driving", mobility.build_driving, False),
    ("capacity", hospital.build_capacity, True),
    ("forecast", hospital.build_forecast, True),
    ("rt", rt.build_rt, False),
]


def read_current(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Where the last complete run left each feed's output, or None before the first run."""
    runs = read_if_present(spark, f"{out_dir}/current")
    return None if runs is None else runs.where(F.col("run_id") == runs.agg(F.max("run_id")).scalar())


def outdated_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``run_id`` and ``path`` of every published folder that no current table lies in, for the owner to delete."""
    runs = spark.read.parquet(f"{out_dir}/current").where("path IS NOT NULL").select("run_id", "path").distinct()
    return runs.join(read_current(spark, out_dir).select("path"), "path", "left_anti").select("run_id", "path")


def _build_one(spark: SparkSession, data_dir: str, run_dir: str, name: str, build: Callable, audits: Sequence[Audit]) -> list[tuple]:
    """Build one feed; returns its audits as (audit, findings, most), or raises if one has too many findings."""
    # Spark keeps tags by thread: every job that this build starts carries the run's tag.
    spark.sparkContext.addJobTag(os.path.basename(run_dir))
    build(spark, data_dir, f"{run_dir}/{name}")
    found = [
        (a.table, spark.read.parquet(f"{run_dir}/{name}/{a.table}").where(a.finding).count(), a.most)
        for a in audits if a.feed == name
    ]
    too_many = [f"{table} has {n} findings, {most} allowed" for table, n, most in found if most is not None and n > most]
    if too_many:
        raise ValueError("; ".join(too_many))
    return found


def _cancel(spark: SparkSession, tag: str, running: set[Future]) -> None:
    """Stop the jobs of a run until all its builds have ended; a build may start another job after one is stopped."""
    while running:
        spark.sparkContext.cancelJobsWithTag(tag)
        running = wait(running, timeout=0.5).not_done


def refresh_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    audits: Sequence[Audit] = AUDITS,
    parallel: int = 4,
    feeds: Sequence[tuple[str, Callable, bool]] = FEEDS,
) -> DataFrame:
    """Rebuild every curated table from the raw feeds under ``data_dir``.

    Returns the status table: one row per feed with ``ok`` or
    ``kept_previous``, or ``failed`` where there is nothing to keep, the folder
    now current, and the findings of its audits.  ``out_dir`` defaults to a
    fresh folder under the session's checkpoint folder.

    The feeds do not read each other's output, so up to ``parallel`` of them
    are built at once: their Spark jobs share the cluster, and small feeds
    fill the slots that a large one leaves idle between stages.  The
    ``current`` table changes only after every build has finished.
    """
    out = (out_dir or scratch_path(spark, "refresh")).rstrip("/")
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run_dir = f"{out}/runs/{run_id}"
    previous = read_current(spark, out)
    prev_paths = {}
    if previous is not None:
        prev_paths = {r["feed"]: r["path"] for r in previous.where(F.col("path").isNotNull()).select("feed", "path").collect()}

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(_build_one, spark, data_dir, run_dir, name, build, audits) for name, build, _ in feeds}
        must = {futures[name] for name, _, may_keep in feeds if not may_keep}
        done, running = wait(must, return_when=FIRST_EXCEPTION)
        failed = next((future for future in done if future.exception()), None)
        if failed:
            pool.shutdown(wait=False, cancel_futures=True)
            _cancel(spark, run_id, {future for future in futures.values() if not future.done()})
            raise failed.exception()

    status = []
    for name, future in futures.items():
        error = future.exception()
        if error is None:
            status.append((name, "ok", f"{run_dir}/{name}", run_id, _now(), None, future.result()))
        else:
            kept = "kept_previous" if name in prev_paths else "failed"
            status.append((name, kept, prev_paths.get(name), run_id, _now(), str(error), []))

    table = spark.createDataFrame(status, STATUS_SCHEMA)
    # Appending one file leaves the rows of earlier runs in place, whatever happens meanwhile.
    table.coalesce(1).write.mode("append").parquet(f"{out}/current")
    return read_current(spark, out)


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="seconds")
