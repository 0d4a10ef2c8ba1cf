"""Benchmark decontamination with Aho-Corasick automata.

Test questions and answers are cut into words, lower-cased, and every window
of consecutive words becomes a pattern of an automaton.  One automaton holds
some megabytes of test items, and each document is scanned once for each.  Hits
are given as positions in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.staging import documents, staged

WINDOW = 13
GROUP_BYTES = 8_000_000
WORD = re.compile(rb"[^ ]+")
# ASCII letters in lower case and digits stay, as do all bytes of other characters; the rest parts words.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

FOUND = (
    "doc_id long, digest binary, n_words long, items array<string>, "
    "runs array<struct<first: long, last: long, start: long, stop: long>>"
)


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class Windows:
    """The benchmark's word windows; the automaton is built once in each process that scans."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.ids: dict[bytes, int] = {}
        self.patterns: dict[tuple[int, ...], set[str]] = {}
        for name, text in items:
            codes = [self.ids.setdefault(word, len(self.ids) + 1) for word in words_of(text)]
            for start in range(max(1, len(codes) - window + 1) if codes else 0):
                self.patterns.setdefault(tuple(codes[start : start + window]), set()).update([name] if name else [])

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, names in self.patterns.items():
            found.add_word(pattern, (len(pattern), names))
        found.make_automaton()
        return found

    def scan(self, text: bytes | None) -> tuple[int, list[str], list[tuple[int, int, int, int]]]:
        """Words, names of the items found, and the stretches hit, in words and in characters of ``text``."""
        words = words_of(text)
        codes = tuple(self.ids.get(word, 0) for word in words)
        if not self.patterns or not any(codes):
            return len(words), [], []
        names: set[str] = set()
        runs: list[list[int]] = []
        for last, (length, found) in self.automaton.iter(codes):
            names |= found
            first = last - length + 1
            # A longer window that ends here may begin before runs found earlier.
            while runs and first <= runs[-1][1]:
                first = min(first, runs.pop()[0])
            runs.append([first, last + 1])
        if not runs:
            return len(words), [], []
        places = [match.span() for match in WORD.finditer(text.translate(FOLD))]
        at = lambda byte: len(text[:byte].decode("utf-8", "replace"))
        spans = [(first, last, at(places[first][0]), at(places[last - 1][1])) for first, last in runs]
        return len(words), sorted(names), spans


def _merged(found: DataFrame, groups: int) -> DataFrame:
    """One row for each document from the rows that each of ``groups`` automata gave; stretches that meet become one."""
    # Rows with the same doc_id and text have the same hits, and come back as often as they were there.
    merged = found.groupBy("doc_id", "digest").agg(
        F.first("n_words").alias("n_words"), (F.count("*") / groups).cast("int").alias("copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_set("runs"))).alias("runs"),
    )
    joined = F.expr("""aggregate(runs, slice(runs, 1, 0), (done, run) -> CASE
        WHEN size(done) = 0 OR element_at(done, -1).last < run.first THEN concat(done, array(run))
        ELSE concat(slice(done, 1, size(done) - 1), array(named_struct(
            'first', element_at(done, -1).first, 'last', greatest(element_at(done, -1).last, run.last),
            'start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, run.stop)))) END)""")
    return merged.withColumn("runs", joined).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is made of benchmark text.

    A benchmark item of fewer words than ``window`` is one pattern as a whole;
    one without words is none.  Returns doc_id, n_words, n_hit (words inside
    any pattern), items (ids of the items found, sorted as strings) and spans
    (merged stretches in characters of the original text).  Every row of
    ``docs`` gives one row; a null text has no words.  Items without an id are
    matched but not named, and items that share an id count as one.

    The benchmark may have any size.  It is dealt out in groups of about
    ``GROUP_BYTES``, an item as a whole, and ``docs`` is read once for each.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).distinct()
    groups = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES + 1
    found = [_scan(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k), window) for k in range(groups)]
    merged = found[0] if groups == 1 else _merged(reduce(DataFrame.unionAll, found), groups)
    return merged.select(
        "doc_id", "n_words", F.expr("aggregate(runs, 0L, (n, run) -> n + run.last - run.first)").alias("n_hit"), "items",
        F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["stop"].alias("stop"))).alias("spans"),
    )


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """What one automaton of all ``items`` finds in each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(Windows([(r[0], r[1] and bytes(r[1])) for r in items.collect()], window))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, places = shared.value, ["first", "last", "start", "stop"]
        kinds = [pa.binary(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct([(name, pa.int64()) for name in places]))]
        for batch in batches:
            texts = [text.as_py() for text in batch.column(1)]
            found = [(text and hashlib.blake2b(text, digest_size=16).digest(), *windows.scan(text)) for text in texts]
            columns = list(zip(*found)) if found else [[]] * 4
            columns[3] = [[dict(zip(places, run)) for run in runs] for runs in columns[3]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "digest", "n_words", "items", "runs"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, FOUND)


def with_verdict(found: DataFrame) -> DataFrame:
    """A document is contaminated when at least a twentieth of its words are benchmark text."""
    return found.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated ones.  Rows that share a doc_id go together; those without one stay."""
    found = staged(with_verdict(find_benchmark(docs, benchmark)).where("contaminated").select("doc_id"), "contaminated")
    return docs.join(found.distinct(), "doc_id", "left_anti").select(docs.columns)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages in every document, and which documents they contaminate."""
    found = find_benchmark(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return with_verdict(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items", "spans",
    )
