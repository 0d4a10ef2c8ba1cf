"""Substring dedup: passages that an earlier document has are cut out.

Every window of a fixed number of words gets a Rabin-Karp hash.  Documents are
dealt out in blocks of doc_id ranges, and each block sends every hash once,
however often it holds it, to the task that counts this hash.  What comes back
to a block are the hashes that an earlier block has too.  Overlapping repeated
windows merge into maximal intervals, which are removed.

Windows are taken as equal if they have equal 64-bit hashes and a second,
independent hash deals them out to the same counting task.  Among n different
windows and t tasks, n^2 / (t * 2^65) pairs can be expected to agree by
chance.  Tasks grow with the root of the input, so this stays small: some 20
pairs in 100 TB of text, where 64 bits alone would give millions.  Each such
pair in two documents cuts one window that no earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.staging import documents

WINDOW = 13
LEAST_BLOCK = 8 << 20
# Odd multipliers modulo 2^64, one over the bytes of a word and one over the words of a window.
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD1B54A32D192ED03)
DEALING_BASE = np.uint32(0x85EBCA6B)
INVERSE = np.uint64(pow(int(BYTE_BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, base)]), dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit numbers, so that sums of similar words don't agree by chance."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def window_hashes(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``window`` words, and a second one of 32 bits to deal them out by."""
    count = len(words) - window + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.uint32)
    codes = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(BYTE_BASE, len(codes)), dtype=np.uint64)])
    hashed = _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(codes))[starts])
    short = (hashed >> np.uint64(32)).astype(np.uint32)
    rolled, dealing = np.zeros(count, np.uint64), np.zeros(count, np.uint32)
    for at in range(window):
        rolled = rolled * WORD_BASE + hashed[at : at + count]
        dealing = dealing * DEALING_BASE + short[at : at + count]
    return _mixed(rolled), dealing


def _all_hashes(texts: pa.ChunkedArray, window: int, tasks: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """The hashes of all windows of ``texts``, the task that counts each, and the number of windows in each text."""
    own = [window_hashes((text.as_py() or b"").split(), window) for text in texts]
    hashes = np.concatenate([*(part for part, _ in own), np.empty(0, np.uint64)])
    dealing = np.concatenate([*(part for _, part in own), np.empty(0, np.uint32)]).astype(np.uint64)
    return hashes, (dealing * np.uint64(tasks) >> np.uint64(32)).astype(np.int32), [len(part) for part, _ in own]


def _blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with ``block``, which rises with doc_id, and the number of blocks.

    Blocks hold about the same number of bytes, wherever the long documents
    are.  Their size grows with the square root of the input, so that the
    pieces sent between blocks and counting tasks don't become tiny.
    """
    size, number = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    size = size or 0
    count = size // max(LEAST_BLOCK, isqrt(512 * size)) + 1
    shares = [k / count for k in range(1, count)]
    # Each doc_id counts once for every quarter of the mean length that its text has, and once more.
    unit = max(1, size // (4 * max(1, number)))
    weight = (F.coalesce(F.octet_length("text"), F.lit(0)) / unit).cast("int") + 1
    weighed = docs.select("doc_id", F.explode(F.sequence(F.lit(1), weight)))
    limits = weighed.agg(F.percentile_approx("doc_id", shares, max(10_000, 10 * count))).first()[0] if shares else []
    limits = np.array(limits or [], np.int64)

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, ids))

    return docs.withColumn("block", block("doc_id")), count


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words covered by a window that a smaller doc_id has too.

    Returns doc_id, text (the words kept, joined by one space), n_words,
    n_removed and removed (the maximal intervals taken out, counted in words).
    Words are runs without ASCII white space.  Windows are judged on the input,
    so what is left can hold no passage that was lost everywhere.  A document
    keeps its own repetitions, and rows that share a doc_id keep each other's.
    A null text has no words.  Rows without a doc_id come neither before nor
    after others and are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).where("doc_id IS NOT NULL")
    rows, count = _blocks(rows)

    def send(table: pa.Table) -> pa.Table:
        hashes, task, _ = _all_hashes(table["text"], window, count)
        hashes, first = np.unique(hashes, return_index=True)
        order = np.argsort(task[first], kind="stable")
        hashes = hashes[order]
        tasks, starts = np.unique(task[first][order], return_index=True)
        parts = [part.tobytes() for part in np.split(hashes, starts[1:])] if len(hashes) else []
        return pa.table({
            "task": pa.array(tasks, pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * len(tasks), pa.int32()),
            "hashes": pa.array(parts, pa.binary()),
        })

    def count_windows(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(part.as_py(), np.uint64) for part in table["hashes"]]
        hashes, blocks = np.concatenate(parts), np.repeat(table["block"].to_numpy(), [len(part) for part in parts])
        order = np.argsort(hashes, kind="stable")
        again = order[1:][hashes[order[1:]] == hashes[order[:-1]]]
        again = again[np.argsort(blocks[again], kind="stable")]
        found, starts = np.unique(blocks[again], return_index=True)
        replies = [part.tobytes() for part in np.split(hashes[again], starts[1:])] if len(again) else []
        return pa.table({
            "block": pa.array(found, pa.int32()),
            "task": pa.array([table["task"][0].as_py()] * len(found), pa.int32()),
            "earlier": pa.array(replies, pa.binary()),
        })

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        parts = [np.frombuffer(part.as_py(), np.uint64) for part in replies["earlier"]]
        earlier = np.concatenate([*parts, np.empty(0, np.uint64)])
        order = np.argsort(earlier)
        earlier, counted = earlier[order], np.repeat(replies["task"].to_numpy(), [len(part) for part in parts])[order]
        ids = table["doc_id"].to_numpy()
        hashes, task, sizes = _all_hashes(table["text"], window, count)
        owner = np.repeat(ids, sizes)
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = owner[first][place] < owner
        if len(earlier):
            at = np.minimum(np.searchsorted(earlier, hashes), len(earlier) - 1)
            repeated |= (earlier[at] == hashes) & (counted[at] == task)
        results, begin = [], 0
        for doc, text, size in zip(ids, table["text"], sizes):
            words = (text.as_py() or b"").split()
            starts = np.flatnonzero(repeated[begin : begin + size])
            begin += size
            # A window that starts beyond the end of the one before opens a new interval.
            opens = np.flatnonzero(np.diff(starts, prepend=-window - 1) > window)
            spans = [(int(starts[a]), int(starts[b - 1]) + window) for a, b in zip(opens, [*opens[1:], len(starts)])]
            kept, done = [], 0
            for start, stop in spans:
                kept += words[done:start]
                done = stop
            results.append((
                int(doc), b" ".join(kept + words[done:]).decode("utf-8", "replace"), len(words),
                sum(stop - start for start, stop in spans), [{"start": a, "stop": b} for a, b in spans],
            ))
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(zip(*results), KINDS)], names=NAMES)

    hashes = rows.groupBy("block").applyInArrow(send, "task int, block int, hashes binary")
    replies = hashes.groupBy("task").applyInArrow(count_windows, "block int, task int, earlier binary")
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, stop: long>>"
    )


NAMES = ["doc_id", "text", "n_words", "n_removed", "removed"]
KINDS = [
    pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])),
]


def dedupe_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with passages of 13 words or more that an earlier one has removed."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed"
    )
