"""The best documents for each of many questions, by words they share.

A word of a question counts the more, the fewer documents have it and the more
often the document does, for its length.  Each task sorts the words of its own
block of documents into lists by falling impact, and every question reads its
lists from the top, a stretch at a time.  Between stretches each document has
a lower limit, the sum of what was read of it, and an upper one, which adds
the next impact of every list it hasn't been seen in.  Reading ends when all
documents that can still be among the best have one exact score.  No document
leaves its task: only the best of each task are compared across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.llm.staging import documents

# Digits, letters and all bytes of characters beyond ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
# Text in one index, and text of the questions that are searched in one pass.
BLOCK_BYTES = 16 << 20
ROW_BYTES = 64
GROUP_BYTES = 4 << 20
FIRST_STRETCH = 128


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """The doc_ids and words of the documents, in blocks of about ``most`` bytes of text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py() or b"")
            size += len(texts[-1]) + ROW_BYTES
            if size >= most:
                yield ids, list(map(words, texts))
                ids, texts, size = [], [], 0
    if ids:
        yield ids, list(map(words, texts))


def occurrences(texts: list[list[bytes]], codes: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, word and count for every word of ``codes`` in every text, by document."""
    found = [[code for code in map(codes.get, text) if code is not None] for text in texts]
    place = np.repeat(np.arange(len(texts)), [len(part) for part in found])
    flat = np.fromiter((code for part in found for code in part), np.int64, len(place))
    keys, counts = np.unique(place * len(codes) + flat, return_counts=True)
    return keys // len(codes), keys % len(codes), counts


def best_of(lists: list[tuple[np.ndarray, np.ndarray]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents 0 to ``size`` whose score is ``least`` or more and among the ``k`` highest, ties included.

    ``lists`` holds documents and their impacts, highest first.  Returns the
    documents and their exact scores.
    """
    lower = np.zeros(size, np.int64)
    unseen = np.ones((size, len(lists)), bool)
    done, stretch = 0, FIRST_STRETCH
    while True:
        for number, (docs, impacts) in enumerate(lists):
            lower[docs[done : done + stretch]] += impacts[done : done + stretch]
            unseen[docs[done : done + stretch], number] = False
        done, stretch = done + stretch, 4 * stretch
        following = np.array([impacts[done] if done < len(impacts) else 0 for _, impacts in lists], np.int64)
        limit = max(least, int(np.partition(lower, -k)[-k]) if size >= k else 0)
        # Only a document whose limits meet has a known score.
        able = np.flatnonzero(lower + following.sum() >= limit)
        open_part = unseen[able] @ following
        able, open_part = able[lower[able] + open_part >= limit], open_part[lower[able] + open_part >= limit]
        if not open_part.any():
            return able, lower[able]


def count_words(docs: DataFrame, codes: dict[bytes, int], block_bytes: int) -> tuple[int, int, np.ndarray]:
    """How many documents have a word, how many words they have, and how many documents have each of ``codes``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents_, length = np.zeros(len(codes), np.int64), 0, 0
        for _, texts in blocks(batches, block_bytes):
            documents_ += sum(map(bool, texts))
            length += sum(map(len, texts))
            held += np.bincount(occurrences(texts, codes)[1], minlength=len(codes))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *some], pa.int32()), pa.array([documents_, length, *held[some]], pa.int64())], ["code", "count"]
        )

    found = dict(docs.mapInArrow(scan, "code int, count long").groupBy("code").agg(F.sum("count")).collect())
    held = np.zeros(len(codes), np.int64)
    for code, count in found.items():
        if code >= 0:
            held[code] = count
    return found.get(-2, 0), found.get(-1, 0), held


def _rank_group(docs: DataFrame, items: DataFrame, k: int, block_bytes: int) -> DataFrame:
    """The ``k`` best documents of each task for each question of ``items``, few enough for the driver."""
    kind = items.schema["item_id"].dataType.simpleString()
    asked_rows = items.select("item_id", F.col("text").cast("binary")).toArrow()
    questions: dict = {}
    for item, text in zip(*map(pa.ChunkedArray.to_pylist, asked_rows.columns)):
        questions.setdefault(item, set()).update(words(text))
    vocabulary = sorted(set().union(*questions.values()))
    codes = {word: code for code, word in enumerate(vocabulary)}
    number, length, held = count_words(docs, codes, block_bytes)
    weights = [math.floor(1000 * math.log((2 * number + 2) / (2 * int(n) + 1))) if n else 0 for n in held]
    asked = [np.array(sorted(codes[word] for word in group), np.int64) for group in questions.values()]
    names = pa.array(questions, asked_rows.schema.field(0).type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for ids, texts in blocks(batches, block_bytes):
            place, code, count = occurrences(texts, codes)
            # What a word's count must be held against grows with the document's length.
            slack = np.array([8 * (10 + 90 * len(text) * number // max(1, length)) for text in texts], np.int64)
            impact = 1_000_000_000 * count // (1000 * count + slack[place])
            order = np.lexsort((-impact, code))
            place, impact = place[order], impact[order]
            starts = np.searchsorted(code[order], np.arange(len(codes) + 1))
            for item, group in enumerate(asked):
                lists = [
                    (place[starts[c] : starts[c + 1]], weights[c] * impact[starts[c] : starts[c + 1]])
                    for c in group if weights[c] and starts[c] < starts[c + 1]
                ]
                if not lists:
                    continue
                least = -best[item][k - 1][0] if len(best[item]) == k else 1
                found, scores = best_of(lists, len(ids), k, least)
                best[item] = sorted([*best[item], *((-int(s), ids[d]) for d, s in zip(found, scores))])[:k]
        rows = [(item, doc, -score) for item, pairs in enumerate(best) for score, doc in pairs]
        items, found_docs, scores = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(items, pa.int32())), pa.array(found_docs, pa.int64()), pa.array(scores, pa.int64())],
            ["item_id", "doc_id", "score"],
        )

    return docs.mapInArrow(search, f"item_id {kind}, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, group_bytes: int = GROUP_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``items``, those without any score left out.

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked
    by doc_id.  ``items`` has item_id and text.  Rows that share an item_id are
    one question with the words of all.  Null and empty texts have no words:
    as questions they find nothing, as documents they are never found.  Each
    row of ``docs`` is a document, also where rows repeat a doc_id; rows
    without a doc_id can't be named and are left out.

    Questions are searched in groups of about ``group_bytes`` of text, whose
    words every task holds.  The documents are read twice for each group,
    which is little work beside the group's searches.  An index covers about
    ``block_bytes`` of text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).where("doc_id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // group_bytes + 1
    found = None
    for group in range(groups):
        ranked = _rank_group(rows, items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group), k, block_bytes)
        found = ranked if found is None else found.unionByName(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
