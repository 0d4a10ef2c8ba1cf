"""The documents table, and results written once to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from geopanel.session import scratch_path


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files instead of repeating the work, and a lost
    executor costs no more than the tasks that ran on it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def noted() -> Iterator[list[str]]:
    """The folders that ``staged`` writes inside the block, in order."""
    folders: list[str] = []
    token = _written.set(folders)
    try:
        yield folders
    finally:
        _written.reset(token)


def remove(spark: SparkSession, folders: list[str]) -> None:
    """Remove ``folders`` that ``noted`` gave, once nothing reads them any more."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(settings).delete(path, True)
