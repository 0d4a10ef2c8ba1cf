"""Toxicity score: a linear classifier over character n-grams.

A feature says that a text holds a character n-gram, hashed to one of 2^18
values.  It is scaled by its naive Bayes log-count ratio, the log of how much
more often toxic texts have it than others, and a logistic regression weighs
the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.bpe import slices
from geopanel.llm.staging import documents

FEATURE_BITS = 18
LENGTHS = (5, 6, 7)
MAX_TRAINING_ROWS = 10_000
LEAST_TEXTS = 3
LEAST_RATIO = 1.0
PENALTY = 0.01
STEPS = 150


def features(text: bytes | None) -> np.ndarray:
    """The distinct hashed n-grams of ``text``, lower-cased, with single spaces around words."""
    codes = np.frombuffer(b" " + b" ".join((text or b"").lower().split()) + b" ", np.uint8).astype(np.uint32)
    found = np.zeros(1 << FEATURE_BITS, bool)
    for length in LENGTHS:
        count = len(codes) - length + 1
        if count > 0:
            hashed = np.full(count, length, np.uint32)
            for at in range(length):
                hashed = hashed * np.uint32(0x01000193) + codes[at : at + count]
            hashed ^= hashed >> np.uint32(15)
            found[hashed * np.uint32(0x85EBCA6B) >> np.uint32(32 - FEATURE_BITS)] = True
    return np.flatnonzero(found)


def log_count_ratios(training: DataFrame) -> np.ndarray:
    """For each feature, the log of its share in toxic texts over its share in others; 0 where that says little."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic, features(text.as_py())] += 1
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, seen[:, used])], ["feature", "clean", "toxic"])

    counts = training.select("text", "toxic").mapInArrow(count, "feature long, clean long, toxic long")
    totals = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rows = totals.where(F.col("clean") + F.col("toxic") >= LEAST_TEXTS).toArrow()
    toxic = training.agg(F.count("*"), F.sum("toxic")).first()
    ratios = np.zeros(1 << FEATURE_BITS)
    if len(rows):
        share = lambda seen, all_texts: (seen.to_numpy() + 1) / (all_texts + 2)
        found = np.log(share(rows["toxic"], toxic[1]) / share(rows["clean"], toxic[0] - toxic[1]))
        ratios[rows["feature"].to_numpy()] = np.where(np.abs(found) >= LEAST_RATIO, found, 0)
    return ratios


def fit(ratios: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the features, ratios included, and the intercept.

    Both classes weigh the same, however few texts are toxic.  With no text of
    one class there is nothing to learn, and every score is one half.
    """
    weights, intercept, steps = np.zeros(len(ratios)), 0.0, np.full(len(ratios), 1e-12)
    if len(set(toxic.tolist())) < 2:
        return weights, intercept
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    feature = np.concatenate(texts)
    value = ratios[feature]
    weight_of = len(toxic) / 2 / np.bincount(toxic, minlength=2)[toxic]
    for _ in range(STEPS):
        odds = np.bincount(row, value * weights[feature], len(texts)) + intercept
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * weight_of
        slope = np.bincount(feature, value * error[row], len(ratios)) / len(texts) + PENALTY * weights
        steps += slope * slope
        weights -= 0.5 * slope / np.sqrt(steps)
        intercept -= error.mean()
    return weights * ratios, float(intercept)


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit the classifier on ``labels`` (doc_id, toxic 0 or 1).

    At most ``MAX_TRAINING_ROWS`` labelled rows are used, picked by a hash of
    doc_id, so that the training set fits in memory at any size.
    """
    picked = (
        labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_TRAINING_ROWS)
    )
    training = docs.select("doc_id", F.col("text").cast("binary")).join(F.broadcast(picked), "doc_id")
    ratios = log_count_ratios(training)
    telling = training.sparkSession.sparkContext.broadcast(ratios != 0)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (features(text.as_py()) for text in batch.column(0))
            own = [grams[telling.value[grams]].astype("<i4").tobytes() for grams in found]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), batch.column(1)], ["found", "toxic"])

    rows = training.select("text", "toxic").mapInArrow(select, "found binary, toxic int").collect()
    return fit(ratios, [np.frombuffer(r["found"], "<i4") for r in rows], np.array([r["toxic"] for r in rows], int))


def score(docs: DataFrame, weights: np.ndarray, intercept: float) -> DataFrame:
    """Columns doc_id and score, from 0 to 1, for every row of ``docs``.

    The whole text counts, and only the text.  An empty or null text has the
    score of one without telling n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                odds = np.array([shared.value[features(text.as_py())].sum() + intercept for text in part.column(1)])
                scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(scan, "doc_id long, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out to measure it."""
    docs, held_out = documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return score(docs, *train(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
