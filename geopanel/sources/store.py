"""Curated tables in columnar storage (Parquet), read back with types intact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    mode: str = "overwrite",
    clustered: bool = False,
) -> None:
    """Write ``df`` as Parquet.

    With ``partition_by``, rows are clustered by the partition columns first
    so each task writes few files per partition.  The clustering is a
    rebalance: adaptive execution splits a partition value that holds a large
    share of the rows over several tasks instead of one.  Rows that are
    ``clustered`` by these columns already stay where they are.  With ``sort_by``,
    rows are sorted within each file so min/max statistics let readers skip
    row groups.  Overwrite replaces the folder as one job commit.
    """
    out = df
    if partition_by and not clustered:
        out = out.hint("rebalance", *partition_by)
    if partition_by or sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sorted(df: DataFrame, path: str, sort_by: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``df`` globally sorted by ``sort_by`` (range-partitioned files, sorted within)."""
    df.orderBy(*sort_by).write.mode(mode).parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to ``path`` and read back, so that it is computed once."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing was written yet.  Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
