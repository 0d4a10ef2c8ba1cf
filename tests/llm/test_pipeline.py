"""The stages from raw documents to token ids, one after the other.

All texts are made up for these tests, personal data included.
"""

from __future__ import annotations

import os
import pathlib
import random

from tokenizers import Tokenizer

import corpus_pipeline
from geopanel.session import checkpoint_root, scratch_path

COMMON = "the of and to in is it was for on with as at by".split()
RARE = [a + b + c for a in ("ka", "ro", "mi", "ten") for b in ("su", "lor", "ne", "vi") for c in ("da", "pel", "rin", "gos")]


def prose(rng: random.Random, count: int = 80) -> str:
    return " ".join(rng.choice(COMMON if rng.random() < 0.4 else RARE) for _ in range(count)) + "."


def folders(spark) -> set[pathlib.Path]:
    return set(pathlib.Path(checkpoint_root(spark)).iterdir())


def write_tables(spark, rows: list[tuple], items: list[tuple]) -> str:
    path = scratch_path(spark, "raw")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, block int").write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_only_the_result_stays(spark):
    rng = random.Random(3)
    good, question = [prose(rng) for _ in range(60)], prose(rng, 30)
    private = f"{prose(rng)} Write to anna.muster@firm.test today. {prose(rng)}"
    texts = [*good, good[0], good[1], "# $ % " * 40, "", None, f"{prose(rng, 20)} {question} {prose(rng, 20)}", private]
    data = write_tables(
        spark, [(i, text, "en", None, len(text or ""), None) for i, text in enumerate(texts)], [("q", question), ("n", None)]
    )
    before = folders(spark)
    result = corpus_pipeline.run(spark, data)
    found = {row["doc_id"]: row for row in result.collect()}
    assert [path.name.rsplit("-", 1)[0] for path in folders(spark) - before] == ["encoding"]
    # Copies, junk, texts without words and the one with a test question are gone.
    assert set(found) == {*range(60), len(texts) - 1}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(found[i]["ids"] == library.encode(text, add_special_tokens=False).ids for i, text in enumerate(good))
    shown = library.decode(found[len(texts) - 1]["ids"])
    assert "anna.muster" not in shown and shown.startswith(private[:100])


def test_empty_tables_go_through(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [], [])).count() == 0
