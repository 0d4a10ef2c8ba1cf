"""Quality by perplexity under an interpolated modified Kneser-Ney model.

The model is over runs of up to four characters, in any script and as they
stand.  Text that reads like the trusted text has a low perplexity; symbol runs,
shouting, code, noise and misspelt words have a high one.  Word order counts
as far as four characters reach across the gap between words.

Each task counts the n-grams of its own texts, the counts are summed by
n-gram, and the probabilities of each order come from joins of counts, context
totals and the order below.  The model grows with the trusted text, so it is
never gathered in one place: documents are dealt out in blocks, and each block
sends every distinct n-gram once, as a 64-bit hash, to the task that holds its
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.staging import documents, staged

ORDER = 4
CHARACTERS = 0x110000
BEGIN = " " * (ORDER - 1)
BLOCK = 8 << 20
QUANTILE = 0.99
BASE = np.uint64(0x9E3779B97F4A7C15)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hashes(codes: np.ndarray, ends: np.ndarray, size: int, before: int = 0) -> np.ndarray:
    """The hash of the ``size`` characters whose last one stands ``before`` places ahead of each of ``ends``."""
    found = np.full(len(ends), size + 1, np.uint64)
    for back in range(size - 1 + before, before - 1, -1):
        found = found * BASE + codes[ends - back]
    return found


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """All characters, each text's after a run of spaces; the places of the texts' own; and the texts' lengths."""
    # numpy drops zeros at the end of strings.
    own = [(text.as_py() or b"").decode("utf-8", "replace").replace("\0", "\ufffd") for text in texts]
    codes, sizes = _codes("".join(BEGIN + text for text in own)), [len(text) for text in own]
    inside = np.ones(len(codes), bool)
    begins = np.cumsum([0, *sizes[:-1]]) + len(BEGIN) * np.arange(len(sizes))
    inside[(begins[:, None] + np.arange(len(BEGIN))).ravel()] = False
    return codes, np.flatnonzero(inside), sizes


def _distinct(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct n-gram of the highest order ends once, and for each of ``ends`` which one it is."""
    # A hash table of the few distinct ones is several times as fast as sorting them all.
    place, found = pd.factorize(_hashes(codes, ends, ORDER))
    once = np.empty(len(found), np.int64)
    once[place] = ends
    return once, place


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Columns gram and n over the column ``text``: one n-gram for each character, with those before it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                codes, ends, _ = _characters(batch.column(0).slice(start, 1000))
                once, place = _distinct(codes, ends)
                n, grams = np.bincount(place, minlength=len(once)), codes[once[:, None] + np.arange(1 - ORDER, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(f"<U{ORDER}").ravel(), pa.string()), pa.array(n, pa.int64())], ["gram", "n"]
                )

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "gram string, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off n-grams seen once, twice, and three times or more."""
    ones, twos, threes, fours = (
        counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    )
    if not (ones and twos and threes):
        return [0.5, 0.5, 0.5]
    part = ones / (ones + 2 * twos)
    found = [1 - 2 * part * twos / ones, 2 - 3 * part * threes / twos, 3 - 4 * part * fours / threes]
    return [min(max(d, 0.0), float(k)) for k, d in enumerate(found, 1)]


def probabilities(counts: DataFrame) -> DataFrame:
    """Columns gram, p and backoff, for the n-grams of every order that were seen.

    p is the probability of the last character after the others.  Where an
    n-gram was not seen, it is p without the first character times ``backoff``
    of the characters before the last, which is 1 where it is null or missing.
    Orders below the highest count in how many contexts an n-gram stands, not
    how often.  The n-gram without characters stands for any of Unicode's.
    """
    by_order = [counts]
    for _ in range(ORDER - 1):
        suffix = F.expr("substring(gram, 2)")
        by_order.insert(0, staged(by_order[0].groupBy(suffix.alias("gram")).agg(F.count("*").alias("n")), "ngram-contexts"))
    below = counts.sparkSession.range(1).select(F.lit("").alias("gram"), F.lit(1.0 / CHARACTERS).alias("p"))
    nothing = F.lit(None).cast("double")
    found = below.withColumn("backoff", nothing)
    for order, seen in enumerate(by_order, 1):
        once, twice, more = _discounts(seen)
        discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        context = F.substring("gram", 1, order - 1).alias("context")
        totals = seen.groupBy(context).agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("backoff"))
        # All single characters have the same context, that without characters.
        totals = F.broadcast(totals) if order == 1 else staged(totals, "ngram-totals")
        shorter = below.select(F.col("gram").alias("shorter"), F.col("p").alias("p_shorter"))
        below = staged(
            seen.select("gram", "n", context, F.expr("substring(gram, 2)").alias("shorter"))
            .join(totals, "context").join(F.broadcast(shorter) if order == 1 else shorter, "shorter")
            .select("gram", ((F.col("n") - discount) / F.col("total") + F.col("backoff") * F.col("p_shorter")).alias("p")),
            "ngram-probabilities",
        )
        found = found.unionByName(below.withColumn("backoff", nothing)).unionByName(
            totals.select(F.col("context").alias("gram"), nothing.alias("p"), "backoff")
        )
    return found.groupBy("gram").agg(F.max("p").alias("p"), F.max("backoff").alias("backoff"))


def train(trusted: DataFrame) -> DataFrame:
    """Columns key (the hash of an n-gram), p and backoff (natural logs), learned from all texts of ``trusted``.

    Without any text all characters are equally likely.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.array(batch.column(0).to_pylist(), object)
            sizes, keys = np.array([len(gram) for gram in grams], np.int64), np.empty(len(grams), np.uint64)
            for size in np.unique(sizes):
                ends = size * np.arange(np.count_nonzero(sizes == size)) + size - 1
                keys[sizes == size] = _hashes(_codes("".join(grams[sizes == size])), ends, int(size))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *batch.columns[1:]], ["key", "p", "backoff"])

    log = lambda name: F.log(F.greatest(name, F.lit(1e-12))).cast("float").alias(name)
    table = probabilities(staged(count_ngrams(trusted), "ngram-counts"))
    known = table.select("gram", F.when(F.col("p").isNotNull(), log("p")).alias("p"),
                         F.when(F.col("backoff").isNotNull(), log("backoff")).alias("backoff"))
    return staged(known.mapInArrow(keyed, "key long, p float, backoff float"), "language-model")


def _asked(codes: np.ndarray, ends: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The hashes of the n-grams of each order that end at ``ends``, and those of the characters before the last."""
    return [_hashes(codes, ends, size) for size in range(ORDER + 1)], [_hashes(codes, ends, size, 1) for size in range(ORDER)]


def perplexity(docs: DataFrame, model: DataFrame, *carried: str) -> DataFrame:
    """Columns doc_id, ``carried`` and perplexity, by character; null where a text is empty or null."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK + 1
    rows = docs.select(F.col("text").cast("binary"), F.col("doc_id").cast("long"), *carried)
    schema = rows.drop("text").schema.add("perplexity", "double")
    names = schema.names
    rows = rows.select(F.expr(f"cast(pmod(xxhash64(doc_id, text), {count}) AS int)").alias("to_block"), "*")

    def ask(table: pa.Table) -> pa.Table:
        codes, ends, _ = _characters(table["text"])
        own, before = _asked(codes, _distinct(codes, ends)[0])
        keys = np.unique(np.concatenate(own + before))
        tasks, starts = np.unique((keys >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), return_index=True)
        parts = [part.tobytes() for part in np.split(keys, starts[1:])] if len(keys) else []
        return pa.table({
            "task": pa.array(tasks, pa.int32()),
            "to_block": pa.array([table["to_block"][0].as_py()] * len(tasks), pa.int32()),
            "keys": pa.array(parts, pa.binary()),
        })

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        known = known.sort_by("key")
        keys = np.append(known["key"].to_numpy(), 0)
        logs = [np.append(known[name].to_numpy(), np.nan).astype(np.float32) for name in ("p", "backoff")]
        replies = []
        for part in asked["keys"]:
            wanted = np.frombuffer(part.as_py(), np.int64)
            at = np.searchsorted(keys[:-1], wanted)
            at[keys[at] != wanted] = len(keys) - 1
            replies.append(np.concatenate([log[at] for log in logs]).tobytes())
        return pa.table({"to_block": asked["to_block"], "task": asked["task"], "logs": pa.array(replies, pa.binary())})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        codes, ends, sizes = _characters(table["text"])
        once, place = _distinct(codes, ends)
        own, before = _asked(codes, once)
        keys = np.unique(np.concatenate(own + before))
        parts = [np.frombuffer(part.as_py(), np.float32).reshape(2, -1) for part in replies.sort_by("task")["logs"]]
        p, backoff = np.concatenate([*parts, np.empty((2, 0), np.float32)], axis=1).astype(np.float64)
        logs = p[np.searchsorted(keys, own[0])]
        for grams, contexts in zip(own[1:], before):
            seen = p[np.searchsorted(keys, grams)]
            logs = np.where(np.isnan(seen), logs + np.nan_to_num(backoff[np.searchsorted(keys, contexts)]), seen)
        by_doc = np.split(logs[place], np.cumsum(sizes)[:-1])
        found = [float(np.exp(-part.mean())) if len(part) else None for part in by_doc]
        return table.drop_columns(["to_block", "text"]).append_column("perplexity", pa.array(found, pa.float64())).select(names)

    task = F.expr(f"cast(shiftright(shiftrightunsigned(key, 32) * {count}L, 32) AS int)").alias("task")
    asked = rows.groupBy("to_block").applyInArrow(ask, "task int, to_block int, keys binary")
    replies = model.select(task, "*").groupBy("task").cogroup(asked.groupBy("task")).applyInArrow(
        answer, "to_block int, task int, logs binary"
    )
    return rows.groupBy("to_block").cogroup(replies.groupBy("to_block")).applyInArrow(score, schema)


def judged(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Every document with its perplexity, the threshold of its language, and whether it is kept.

    ``docs`` has ``lang`` beside doc_id and text; ``trusted_ids`` names the
    documents to learn from.  The threshold of a language is the ``quantile``
    of its trusted documents.  A language without any, null included, has the
    threshold over all trusted documents.  An empty or null text has no
    perplexity and is not kept.  Every row of ``docs`` gives one row.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    # The trusted documents grow with the corpus, so they are never sent to every executor.
    model = train(docs.select("doc_id", "text").join(trusted_ids.hint("merge"), "doc_id", "left_semi"))
    scored = staged(perplexity(docs, model, "lang"), "perplexity")
    trusted = scored.join(trusted_ids, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    overall = trusted.agg(limit).first()[0]
    # Written first, so that Spark knows how few rows these are before it chooses the join: lang is a key with hot values.
    limits = staged(trusted.where("lang IS NOT NULL").groupBy("lang").agg(limit.alias("own_limit")), "language-limits")
    threshold = F.coalesce("own_limit", F.lit(overall).cast("double"))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"),
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good."""
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return judged(documents(spark, data_dir), good)
