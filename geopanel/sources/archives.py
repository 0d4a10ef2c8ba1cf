"""Read a CSV member out of zip archives of any size, on the executors.

Small archives come as rows of a ``binaryFile`` scan, which reaches every
store that Spark does.  Larger ones are opened where they lie: a zip file's
directory stands at its end, so only that and the wanted member are read, and
no archive has to fit in a row or in memory.  Either way a member is parsed in
chunks, and columns are bound by name, as headers drift.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_ROWS = 100_000
# Archives up to this size are held in memory by the task that reads them.
HELD_BYTES = 64 << 20


def first_member(names: Sequence[str], contains: str) -> str | None:
    """The first CSV member, in archive order, whose name contains ``contains``."""
    for name in names:
        if contains in name and name.lower().endswith(".csv"):
            return name
    return None


def open_archive(path: str):
    """A seekable stream of the file at ``path``, as Spark names it."""
    uri = re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path))
    store, place = fs.FileSystem.from_uri(uri)
    return store.open_input_file(place)


def _extract(columns: list[str], contains: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with open_archive(path) if content is None else io.BytesIO(content) as archive, zipfile.ZipFile(archive) as zf:
                    member = first_member(zf.namelist(), contains)
                    if member is None:
                        continue
                    with zf.open(member) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8-sig")
                        for chunk in pd.read_csv(text, dtype=str, keep_default_na=False, chunksize=CHUNK_ROWS):
                            out = pd.DataFrame({c: chunk[c] if c in chunk.columns else None for c in columns})
                            out = out.replace({"": None})
                            out.insert(0, "member", member)
                            out.insert(0, "archive", path)
                            yield out

    return run


def read_zip_member(spark: SparkSession, path: str, contains: str, columns: Sequence[str], held_bytes: int = HELD_BYTES) -> DataFrame:
    """Rows of the first CSV member of each archive under ``path`` whose name contains ``contains``.

    ``columns`` are bound by header name (a missing column is NULL); values
    are text for the caller to cast.  Output: archive, member, columns.
    Archives of over ``held_bytes`` must lie in a store that Arrow can open
    (local disks, HDFS, S3 or Google Cloud Storage).
    """
    cols = list(columns)
    schema = ", ".join(["archive string", "member string", *[f"`{c}` string" for c in cols]])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    small = files.where(F.col("length") <= held_bytes).select("path", "content")
    # Without their content, many large archives make one small partition: each gets a task of its own.
    large = files.where(F.col("length") > held_bytes).select("path", F.lit(None).cast("binary").alias("content"))
    extract = _extract(cols, contains)
    return small.mapInPandas(extract, schema).unionByName(large.repartition("path").mapInPandas(extract, schema))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the given Spark types; unparseable values become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
