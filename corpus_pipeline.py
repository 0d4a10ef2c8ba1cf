"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept, as a table written to
the shared folder.  Once a stage has written its own table, the one that it
read is removed, with all that it staged on the way.

An empty table goes through all stages and stays empty.  Null and empty texts
have too few words for the quality rules and go in the first stage.  Rows that
repeat a doc_id are one document: they stay or go together as duplicates and
as benchmark text.  Other columns stay as they are until the last stage.

    from corpus_pipeline import run
    encoded = run(spark, "/data/raw")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm import bpe, contamination, quality_rules, simhash, surrogates
from geopanel.llm.staging import documents, noted, remove, staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't made of benchmark text."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def replace_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets; n_chars follows the new text."""
    replaced = surrogates.replace_private(docs, surrogates.surrogate_key())
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        replaced = replaced.withColumn("n_chars", F.length("text").cast(kind))
    return replaced.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and digests of them and of the text decoded from them."""
    encoded = bpe.encode(docs, bpe.default_tokenizer())
    return bpe.digests(encoded, "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one gives."""
    docs, before = documents(spark, data_dir), []
    for name, stage in STAGES:
        with noted() as folders:
            docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
        *steps, result = folders
        remove(spark, [*before, *steps])
        before = [result]
    return docs
