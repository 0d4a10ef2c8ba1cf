"""Sharding: contiguous shards whose largest one is as small as possible.

Documents are ordered by a hash of their text, and the hash range is cut into
a fixed number of groups.  Equal texts share a hash, so a group is never
smaller than a whole set of copies.  The smallest feasible shard capacity over
the ordered group sizes is found by binary search, with a greedy check of each
candidate, and the shards are cut there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.llm.staging import documents, staged

GROUP_BITS = 16
OVERHEAD_BYTES = 8


def shards_needed(ends: list[int], capacity: int) -> int:
    """How many shards of ``capacity`` the ordered groups fill, taken greedily.

    ``ends`` are running totals that start with 0; no group is above ``capacity``.
    """
    at, count = 0, 0
    while at < len(ends) - 1:
        at = bisect_right(ends, ends[at] + capacity) - 1
        count += 1
    return count


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous shards hold all groups."""
    ends = [0, *accumulate(sizes)]
    low, high = max([0, *sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of each shard after the first.

    No shard is above the smallest capacity.  Within that bound each cut lies
    as near as it can to an even share of what is left, so that the last
    shards are not left short.
    """
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    earliest.reverse()
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        aim = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, aim)
        if near > 0 and aim - ends[near - 1] < ends[min(near, len(sizes))] - aim:
            near -= 1
        furthest = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(near, earliest[shards - left], at), furthest)
        cuts.append(at)
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = OVERHEAD_BYTES) -> DataFrame:
    """Every document with its shard and its slot, the position within the shard.

    Returns doc_id, size (UTF-8 bytes of the text plus ``overhead``),
    text_crc32, shard and slot.  A null text counts as an empty one.  Equal
    texts, repeated rows included, land in one shard.  With fewer groups than
    shards the last shards stay empty; an empty table gives no rows.

    One sort of the narrow rows gives each its rank; the text itself is not
    shuffled.  A set of copies is spread over sort partitions by doc_id.
    Driver memory holds 2^16 group sizes, whatever the input.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("place"),
    )
    ranked = staged(
        staged(narrow, "shard-sizes")
        .orderBy("place", "text_crc32", "doc_id")
        .withColumn("part", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        "shard-order",
    )
    group = F.shiftright("place", 64 - GROUP_BITS)
    sizes = ranked.groupBy(group.alias("group")).agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    groups = sorted(tuple(r) for r in sizes.collect())
    cuts = cut_points([size for _, size, _ in groups], shards)
    firsts = [0, *accumulate(rows for _, _, rows in groups)]

    ranks = [F.lit(0).cast("long"), *[F.lit(firsts[cut]).cast("long") for cut in cuts]]
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    rank = F.col("offset") + F.col("row")
    shard = sum((F.when(rank >= first, 1).otherwise(0) for first in ranks[1:]), F.lit(0))
    return (
        ranked.join(offsets, "part")
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", rank - F.element_at(F.array(*ranks), F.col("shard") + 1))
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    sharded = shard_by_bytes(documents(spark, data_dir), 24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
