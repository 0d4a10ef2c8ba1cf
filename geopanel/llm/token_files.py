"""Token ids in flat binary files for training.

A set of files holds all documents in ascending doc_id order.  Each part has

* ``.ids``: the token ids of its documents one after the other, unsigned
  integers of 2 or 4 bytes, little-endian, each document closed by an end id;
* ``.offsets``: where each document begins in the part, counted in ids, and
  the total at the end; 64-bit integers;
* ``.docs``: the doc_id of each document; 64-bit integers.

Parts are written in parallel.  The position of a part in the whole set, its
base, is the number of ids in all parts before it.  Readers map the files into
memory and touch only what they need.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.bpe import default_tokenizer, encoder
from geopanel.llm.staging import documents
from geopanel.session import scratch_path

PART_BYTES = 32 << 20
PARTS = "part: int, name: string, width: int, docs: long, ids: long"


def _location(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the name in it; Spark's s3a and s3n are the s3 of Arrow."""
    if ":" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> list[tuple[str, int, int, int, int]]:
    """Write the set under the new folder ``path``, which all executors reach.

    Returns the parts in order: name, bytes of an id, documents, ids, and base.
    A null text has only its end id.  Repeated doc_ids stay, ordered by a hash of the text;
    rows without a doc_id are left out, as nothing could find them again.  An
    empty table gives no parts.

    Part names hold the task attempt, so a task that runs twice leaves a spare
    file and not a broken one; only listed parts count.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Range bounds are sampled from the sort keys, so these must not hold the text itself.
    keys = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(size // PART_BYTES + 1, *keys).sortWithinPartitions(*keys)
    run = uuid.uuid4().hex[:8]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = encoder(tokenizer), TaskContext.get()
        width = 2 if max(own.library.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}-{run}"
        system, folder = _location(path)
        ending = np.array([end_id], f"<u{width}").tobytes()
        ids, lengths, out = [], [], None
        for batch in batches:
            if out is None:
                system.create_dir(folder, recursive=True)
                out = system.open_output_stream(f"{folder}/{name}.ids")
            ids.append(batch.column(0).to_numpy())
            for text in batch.column(1):
                codes = np.frombuffer(own.encode(text.as_py() or ""), "<u4")
                out.write(codes.astype(f"<u{width}").tobytes() + ending)
                lengths.append(len(codes) + 1)
        if out is None:
            return
        out.close()
        for suffix, numbers in (("offsets", np.cumsum([0, *lengths])), ("docs", np.concatenate(ids))):
            with system.open_output_stream(f"{folder}/{name}.{suffix}") as file:
                file.write(numbers.astype("<i8").tobytes())
        row = {"part": task.partitionId(), "name": name, "width": width, "docs": len(lengths), "ids": sum(lengths)}
        yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("docs", pa.int64()), ("ids", pa.int64())
        ]))

    parts = sorted(tuple(row) for row in ordered.mapInArrow(write, PARTS).collect())
    bases = accumulate((ids for *_, ids in parts), initial=0)
    return [(name, width, count, ids, base) for (_, name, width, count, ids), base in zip(parts, bases)]


def _mapped(path: str, kind: str) -> np.ndarray:
    """The numbers of a file: mapped into memory where the file system is local, else read."""
    system, name = _location(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(name, dtype=kind, mode="r")
    with system.open_input_file(name) as file:
        return np.frombuffer(file.read(), dtype=kind)


def read_token_files(spark: SparkSession, path: str, parts: list[tuple[str, int, int, int, int]]) -> DataFrame:
    """Each document of the set: doc_id, start (ids before it), n_tokens and ids_crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                file = f"{path}/{part['name']}"
                ids = _mapped(f"{file}.ids", f"<u{part['width']}")
                offsets = _mapped(f"{file}.offsets", "<i8")
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(_mapped(f"{file}.docs", "<i8"))),
                        pa.array(part["base"] + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    listed = spark.createDataFrame(parts, "name string, width int, docs long, ids long, base long")
    return listed.repartition(max(1, len(parts)), "name").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def encode_to_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written as token files, closed by id 2, and read back."""
    path = scratch_path(spark, "token-files")
    parts = write_token_files(documents(spark, data_dir), path, tokenizer or default_tokenizer(), end_id=2)
    return read_token_files(spark, path, parts)
