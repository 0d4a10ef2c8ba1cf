"""SimHash near-duplicates, found by multi-index hashing.

An index holds each 64-bit fingerprint once for each of its two segments, in
the bucket of that segment's value.  Two fingerprints at most r bits apart
differ in at most r/2 bits of one segment, or in fewer of the other.  So each
fingerprint looks into the buckets of the small Hamming ball around its own
segments, and complete distances are checked for what lies there.

A bucket that is too full for this is split by a segment of the remaining
bits, half as long, which is searched in the same way with the bits that the
first left over.  After two splits 56 bits are fixed, so no bucket can hold
more than 256 fingerprints, whatever the data.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.components import connected_components
from geopanel.llm.staging import documents, staged

# More fingerprints than this make a bucket be split.
FULL_BUCKET = 256
LEAST_SEGMENT = 8
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of the word shingles of ``text``.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words is one shingle; a text of none, or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK]
        counts += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Columns doc_id and fingerprint (long), one row for each row of ``docs``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def _mask(start: int, stop: int) -> int:
    return (1 << stop) - (1 << start)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _halves(start: int, stop: int) -> list[tuple[tuple[int, int], tuple[int, int]]]:
    """Each half of the bits from ``start`` to ``stop``, with the other half."""
    low, high = (start, (start + stop) // 2), ((start + stop) // 2, stop)
    return [(high, low), (low, high)]


def _balls(fixed: int, start: int, stop: int, max_bits: int) -> Iterator[tuple[int, ...]]:
    """The changes to try in both halves of the bits from ``start`` to ``stop``, where the bits ``fixed`` are searched.

    Each has the bits fixed before and after, the half, the bits changed, the
    highest of them, their number, and how many bits must be left to try it.
    """
    for later, (half, _) in enumerate(_halves(start, stop)):
        for size in range((max_bits - later) // 2 + 1):
            for bits in combinations(range(*half), size):
                changed, highest = sum(1 << bit for bit in bits), 1 << bits[-1] if bits else 0
                masks = (fixed, fixed | _mask(*half), _mask(*half), changed, highest)
                yield *map(_signed, masks), size, 2 * size + later


def _each(names: str, rows: list[tuple[int, ...]]) -> Column:
    """Every row of a small constant table beside the row at hand."""
    columns = names.split()
    table = json.dumps([dict(zip(columns, row)) for row in rows])
    return F.inline(F.from_json(F.lit(table), f"array<struct<{', '.join(f'{name}: long' for name in columns)}>>"))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the rows ``first`` of fingerprints at most ``max_bits`` apart.

    ``prints`` has one row for each distinct ``fingerprint``.  Every such pair
    is linked, in one direction or both.  A fingerprint has 64 neighbours at
    one bit and 2,016 at two, so links grow with the fingerprints and not with
    the square of a group.  The balls hold 33 values for two or three bits and
    529 for four or five.
    """
    nothing = F.lit(0).cast("long")
    members = prints.select("first", "fingerprint", nothing.alias("fixed"))
    probes = members.withColumns({"key": nothing, "bits_left": F.lit(max_bits).cast("long")})
    links, parts = None, [(0, 0, 64)]
    while True:
        tries = [row for part in parts for row in _balls(*part, max_bits)]
        balls = _each("searched then_fixed half changed highest size needed", tries)
        halves = _each("searched then_fixed", sorted({row[:2] for row in tries}))
        members = members.select("*", halves).where("searched = fixed").select(
            "first", "fingerprint", F.col("then_fixed").alias("fixed"), F.expr("fingerprint & then_fixed").alias("key")
        )
        # At first, of two that differ in the half, only the one that lacks the highest such bit looks for the other.
        one_way = F.expr("fixed <> 0 OR fingerprint & highest = 0")
        probes = probes.select("*", balls).where("searched = fixed AND needed <= bits_left").where(one_way).select(
            "first", "fingerprint", F.col("then_fixed").alias("fixed"),
            F.expr("key | ((fingerprint ^ changed) & half)").alias("key"), F.expr("bits_left - size").alias("bits_left"),
        )
        full = None
        if (parts[0][2] - parts[0][1]) // 2 > LEAST_SEGMENT:
            sizes = members.groupBy("fixed", "key").agg(F.count("*").alias("n"))
            full = staged(sizes.where(F.col("n") > FULL_BUCKET).select("fixed", "key"), "full-buckets")
            full = None if full.isEmpty() else full
        looking = probes if full is None else probes.join(full, ["fixed", "key"], "left_anti")
        found = looking.select("fixed", "key", F.col("first").alias("a"), F.col("fingerprint").alias("own")).join(
            members, ["fixed", "key"]
        ).where(F.col("a") != F.col("first")).where(F.bit_count(F.expr("own ^ fingerprint")) <= max_bits)
        found = found.select("a", F.col("first").alias("b"))
        links = found if links is None else links.unionAll(found)
        if full is None:
            return links
        members = members.join(full, ["fixed", "key"], "left_semi").select("first", "fingerprint", "fixed")
        probes = probes.join(full, ["fixed", "key"], "left_semi")
        parts = [(fixed | _mask(*half), *rest) for fixed, *bits in parts for half, rest in _halves(*bits)]


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every document with its fingerprint and the component of near-duplicates it is in.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    that links of at most ``max_bits`` bits reach.  Documents without words are
    linked like any other; repeated rows stay, each with the same component;
    rows without a doc_id are left out.

    Copies are reduced to one row for each fingerprint before any search.
    """
    prints = staged(fingerprints(docs.where("doc_id IS NOT NULL"), shingle), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    components = connected_components(near_links(distinct, max_bits))
    labels = distinct.join(components, distinct["first"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without those that have a near-duplicate of smaller doc_id.

    Rows that repeat a doc_id are one document and stay together; rows without
    a doc_id have no order among copies and stay.
    """
    dropped = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, two bits."""
    found = near_duplicates(documents(spark, data_dir), shingle=3, max_bits=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
