"""SentencePiece encoding, ranked search and spelling variants on small rows, against plain versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from geopanel.llm import ranked_search, sentence_pieces, spelling

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
CLASHING = "rank int, score long, word string, n long, item_id string, ids string"


def table(spark, rows, kind="doc_id long, text string"):
    more = [None] * 6
    return spark.createDataFrame([(*row, *more) for row in rows], f"{kind}, {CLASHING}").repartition(3)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# ---------------------------------------------------------------- SentencePiece

def odd_pieces() -> list[str | None]:
    rng = random.Random(3)
    letters = "aaaeiou nrst  \n\t,.'▁éßžш漢字カ한😀\x00​　½ﬁ<>0127"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(400)]
    texts += ["", None, " ", "   ", "▁", "a ", " a", "<s></s><unk><0x0A>", "x" * 5000, "the " * 3000, "ab" * 20_000]
    return texts + texts[:20]


def test_pieces_equal_those_of_the_library(spark, model):
    rows = list(enumerate(odd_pieces()))
    library = SentencePieceProcessor(model_file=model)
    found = {r["doc_id"]: r for r in sentence_pieces.encode(table(spark, rows), model).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        assert found[doc]["ids"] == library.encode(text or "")
        assert found[doc]["decoded"] == library.decode(found[doc]["ids"])
        assert found[doc]["n_corrected"] == 0


def test_agenda_alone_gives_the_codes_of_the_library(model):
    own = sentence_pieces.PieceEncoder(model)
    for text in odd_pieces():
        words = sentence_pieces.WORD.findall(own.library.normalize(text or ""))
        codes = np.frombuffer(b"".join(map(own.encode_word, words)), "<u4").tolist()
        assert codes == own.library.encode(text or "")


def test_kept_words_are_bounded(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KEPT_CHARS", 100)
    own = sentence_pieces.PieceEncoder(model)
    for start in range(0, 2000, 10):
        texts = [f"common word{i} again" for i in range(start, start + 10)]
        codes, disagreed = own.encode_batch(texts)
        assert not disagreed and [np.frombuffer(c, "<u4").tolist() for c in codes] == own.library.encode(texts)
    assert sum(map(len, own.words)) < 300


# ---------------------------------------------------------------- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plainly_ranked(docs, items, k=10):
    """Every document scored for every question."""
    held = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs if doc is not None]
    number, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    spread = Counter(word for _, c in held for word in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = []
    for item, group in asked.items():
        scores = []
        for doc, counts in held:
            slack = 8 * (10 + 90 * counts.total() * number // max(1, length))
            scores.append((-sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * spread[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + slack))
                for w in group & counts.keys()
            ), doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return rows


def searched_rows():
    rng = random.Random(11)
    common = ["the", "of", "ähre", "K2", "über", "漢字"]
    rare = [f"w{i}" for i in range(300)]

    def text(count):
        return " ".join(rng.choice(common) if rng.random() < 0.5 else rng.choice(rare) for _ in range(count))

    docs = [(i, text(rng.choice([1, 5, 20, 80]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, " -- "), (None, "the w1"), (2003, "THE Of w1-w2_w3" * 300), (3, "w5 w6"), (3, "w5 w6")]
    items = [(i, text(rng.choice([1, 3, 30]))) for i in range(25)] + [(30, docs[7][1]), (31, None), (32, "nowhere"), (None, "w9 w10"), (1, "w77")]
    return docs, items


@pytest.mark.parametrize("block,group", [(16 << 20, 4 << 20), (3000, 300)])
def test_search_ranks_as_scoring_everything_does(spark, block, group):
    docs, items = searched_rows()
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = ranked_search.rank_documents(table(spark, docs), asked, group_bytes=group, block_bytes=block)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plainly_ranked(docs, items), key=str)


def test_reading_stops_early_and_keeps_ties():
    rng = np.random.default_rng(5)
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice):
                reads.append(at.stop)
            return super().__getitem__(at)

    docs = rng.permutation(20_000)
    impacts = np.sort(rng.integers(1, 10**6, 20_000))[::-1]
    impacts[5:15] = impacts[5]
    found, scores = ranked_search.best_of([(docs.view(Watched), impacts)], 20_000, 10, 1)
    assert set(docs[:15]) <= set(found.tolist()) and max(reads) < 2000
    assert dict(zip(found.tolist(), scores.tolist()))[int(docs[0])] == impacts[0]


def test_search_in_empty_tables_finds_nothing(spark):
    docs, items = searched_rows()
    full, asked = table(spark, docs), spark.createDataFrame(items, "item_id int, text string")
    assert ranked_search.rank_documents(full.limit(0), asked).isEmpty()
    assert ranked_search.rank_documents(full, asked.limit(0)).isEmpty()


# ---------------------------------------------------------------- spelling variants

def plain_variants(texts, least_length=6, least_count=5, ratio=5):
    counts = Counter(w.translate(LOWER) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    known = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    forms, rows = {}, {}
    for word, n in known.items():
        others = [(-known[other], other) for other in known if near(word, other)]
        best = min(others, default=(0, None))
        forms[word] = best[1] if -best[0] >= ratio * n else None
        rows[word] = (forms[word], n, len(others), -best[0] if forms[word] else None)
    for word, (form, *rest) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (form, root, *rest)
    return rows


def misspelt_texts():
    rng = random.Random(2)
    words = ["banana", "bananas", "straße", "Élégant", "ÿÿÿÿÿÿ", "aaaaaa", "aaaaaaa", "abcdefghij" * 12, "planet", "plane"]
    counts = [700, 130, 90, 60, 40, 8, 300, 60, 5, 900]
    slips = []
    for word, n in list(zip(words, counts)):
        for _ in range(12):
            place = rng.randrange(len(word))
            slips.append(word[:place] + rng.choice(["", "x", "é", word[place] * 2]) + word[place + 1 :])
    counts += [rng.choice([4, 5, 6, 26, 130]) for _ in slips]
    # A chain in which each word is five times as frequent as the one before.
    words += [*slips, "chainaa", "chainab", "chaincb", "chaincd"]
    counts += [5, 25, 125, 625]
    flat = [w for w, n in zip(words, counts) for _ in range(n)]
    rng.shuffle(flat)
    return [", ".join(flat[i : i + 50]) for i in range(0, len(flat), 50)] + [None, "", "12 漢字 --", "BANANA banana"] * 2


@pytest.mark.parametrize("pass_blocks", [8 << 20, 3])
def test_variants_equal_those_of_comparing_all_words(spark, pass_blocks):
    texts = misspelt_texts()
    found = spelling.spelling_variants(table(spark, list(enumerate(texts))), pass_blocks=pass_blocks).collect()
    expected = plain_variants(texts)
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert len(found) == len(expected)
    assert {r["word"]: r["root"] for r in found}["chainaa"] == "chaincd"


def test_texts_without_words_have_no_variants(spark):
    assert spelling.spelling_variants(table(spark, [(1, None), (2, "a b c")])).isEmpty()
    assert spelling.spelling_variants(table(spark, [(1, "a")]).limit(0)).isEmpty()
