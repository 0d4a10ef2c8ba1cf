"""Spelling variants: each rare word is led to the frequent word that it is a slip of.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Comparing all words with each other is out of the question,
and so is sending every possible edit of every word through a shuffle.
Instead Bloom filters of the vocabulary, one or more for each length of word,
go to all tasks.  Every word's edits are generated and looked up there, and
only those that a filter holds are shuffled, to a join with the vocabulary
that drops what the filters let through by chance.

Filters are read in passes of bounded size, so that a vocabulary of any size
can be searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopanel.llm.staging import staged

# Words are runs of Latin letters; only A-Z are lower-cased.  In Latin-1 each character is one byte.
LETTER_BYTES = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
# Words that a task counts before it hands them on, and words whose edits are generated at once.
HELD_WORDS = 500_000
PROBED_WORDS = 10_000
# Filter bits for each word, bits that a word sets, and blocks of 64 bits that one pass may broadcast.
BITS = 16
PROBES = 4
PASS_BLOCKS = 8 << 20
# A word's hash is the sum of its characters, each times a power of this odd number, modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, least_length: int) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``least_length`` characters or more."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            for text in batch.column(0):
                for word in (text.as_py() or "").encode("latin-1", "replace").translate(LETTER_BYTES).split():
                    if len(word) >= least_length:
                        held[word] = held.get(word, 0) + 1
                if len(held) >= HELD_WORDS:
                    yield counted(held)
                    held = {}
        yield counted(held)

    def counted(held: dict[bytes, int]) -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in held], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(scan, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


# ---------------------------------------------------------------- filters

def powers(length: int) -> np.ndarray:
    """``FACTOR`` to the power 0 to ``length``."""
    return np.cumprod(np.array([1, *[FACTOR] * length], np.uint64))


def letters(words: list[str], length: int) -> np.ndarray:
    """The characters of words of one ``length``, a row for each word."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length).astype(np.uint64)


def bits_of(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``blocks`` blocks each hash belongs to, and the bits that it sets there."""
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    mask = np.zeros_like(mixed)
    for probe in range(PROBES):
        mask |= np.uint64(1) << (mixed >> np.uint64(6 * probe) & np.uint64(63))
    return ((mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), mask


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[str], list[int]]]:
    """Words of one length at a time, with their counts."""
    for batch in batches:
        for start in range(0, len(batch), PROBED_WORDS):
            groups: dict[int, tuple[list[str], list[int]]] = {}
            part = batch.slice(start, PROBED_WORDS)
            for word, n in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words, counts = groups.setdefault(len(word), ([], []))
                words.append(word)
                counts.append(n)
            for length, (words, counts) in groups.items():
                yield length, words, counts


def filter_blocks(vocabulary: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """The Bloom filter of each length of word: ``length``, ``block`` and ``bits``, for blocks with a bit set.

    ``sizes`` has the number of blocks of each filter.  All bits of a word lie in one block.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, words, _ in by_length(batches):
            block, mask = bits_of(letters(words, length) @ powers(length)[:length], sizes[length])
            lengths = pa.array(np.full(len(words), length, np.int32))
            yield pa.RecordBatch.from_arrays([lengths, pa.array(block), pa.array(mask.view(np.int64))], ["length", "block", "bits"])

    own = vocabulary.select("word", "n").mapInArrow(scan, "length int, block long, bits long")
    return own.groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))


def filter_passes(sizes: dict[int, int], most: int) -> list[dict[int, tuple[int, int]]]:
    """Ranges of blocks by length that together have ``most`` blocks at most, until all of ``sizes`` are covered."""
    passes, room = [{}], most
    for length, blocks in sorted(sizes.items()):
        start = 0
        while start < blocks:
            if not room:
                passes.append({})
                room = most
            stop = min(blocks, start + room)
            passes[-1][length] = (start, stop)
            room, start = room - (stop - start), stop
    return passes


# ---------------------------------------------------------------- near words

def edits(words: list[str], length: int, alphabet: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray | None]]:
    """The edits of words of one ``length``, by place: place, edited length, word numbers, hashes, new characters.

    An insertion is a deletion seen from the other word, and a replacement by
    a smaller character is one by a greater character.  So deletions and
    replacements by greater characters find every near pair once.
    """
    chars, power = letters(words, length), powers(length)
    whole = chars @ power[:length]
    before = np.zeros(len(words), np.uint64)
    # What follows a deleted character moves one place to the left.
    after = chars[:, 1:] @ power[: length - 1]
    for place in range(length):
        own = chars[:, place]
        # Deleting either of two equal neighbours gives the same word.
        numbers = np.flatnonzero(own != chars[:, place - 1]) if place else np.arange(len(words))
        yield place, length - 1, numbers, (before + after)[numbers], None
        numbers, greater = np.nonzero(alphabet > own[:, None])
        new = alphabet[greater]
        yield place, length, numbers, whole[numbers] + (new - own[numbers]) * power[place], new
        before = before + own * power[place]
        if place + 1 < length:
            after = after - chars[:, place + 1] * power[place]


def probe(vocabulary: DataFrame, held: dict[int, tuple[int, np.ndarray]], sizes: dict[int, int], alphabet: np.ndarray) -> DataFrame:
    """``edited``, ``word`` and ``n`` for each edit of a word that the filters hold.

    ``held`` has, by length, the first block and the bits of a range of blocks.
    """
    shared = vocabulary.sparkSession.sparkContext.broadcast(held)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, words, counts in by_length(batches):
            edited, found = [], []
            for place, size, numbers, hashes, new in edits(words, length, alphabet):
                if size not in shared.value:
                    continue
                start, bits = shared.value[size]
                block, mask = bits_of(hashes, sizes[size])
                inside = (block >= start) & (block < start + len(bits))
                hit = np.flatnonzero(inside & (bits[np.where(inside, block - start, 0)] & mask == mask))
                for number, char in zip(numbers[hit].tolist(), [""] * len(hit) if new is None else map(chr, new[hit].tolist())):
                    found.append(number)
                    edited.append(words[number][:place] + char + words[number][place + 1 :])
            yield pa.RecordBatch.from_arrays(
                [pa.array(edited, pa.string()), pa.array([words[i] for i in found], pa.string()), pa.array([counts[i] for i in found], pa.int64())],
                ["edited", "word", "n"],
            )

    return vocabulary.select("word", "n").mapInArrow(scan, "edited string, word string, n long")


def near_words(vocabulary: DataFrame, pass_blocks: int) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``vocabulary`` that are one edit apart, each pair both ways."""
    counts = vocabulary.groupBy(F.length("word")).count().collect()
    sizes = {length: count * BITS // 64 + 1 for length, count in counts}
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("char")).distinct()
    alphabet = np.array(sorted(ord(row["char"]) for row in used.collect() if row["char"]), np.uint64)
    filters = staged(filter_blocks(vocabulary, sizes), "word-filters")
    candidates = None
    for ranges in filter_passes(sizes, pass_blocks):
        held = {length: (start, np.zeros(stop - start, np.uint64)) for length, (start, stop) in ranges.items()}
        wanted = [(F.col("length") == n) & F.col("block").between(a, b - 1) for n, (a, b) in ranges.items()]
        rows = filters.where(reduce(or_, wanted, F.lit(False))).toArrow()
        lengths, blocks = rows["length"].to_numpy(), rows["block"].to_numpy()
        for length, (start, bits) in held.items():
            bits[blocks[lengths == length] - start] = rows["bits"].to_numpy()[lengths == length].view(np.uint64)
        found = probe(vocabulary, held, sizes, alphabet)
        candidates = found if candidates is None else candidates.unionByName(found)
    known = vocabulary.select(F.col("word").alias("edited"), F.col("n").alias("edited_n"))
    one, other = (F.struct(F.col(a).alias("word"), F.col(b).alias("near"), F.col(c).alias("near_n"))
                  for a, b, c in (("word", "edited", "edited_n"), ("edited", "word", "n")))
    return candidates.join(known, "edited").select(F.explode(F.array(one, other)).alias("pair")).select("pair.*")


def spelling_variants(
    docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, pass_blocks: int = PASS_BLOCKS
) -> DataFrame:
    """Every word of the texts with the near word that it is a variant of, and the root of its group.

    Returns word, form, root, n, n_near and form_n.  Words are runs of Latin
    letters, with A-Z lower-cased, that have ``least_length`` characters or
    more and occur ``least_count`` times or more in all texts; ``n`` is that
    count, and ``n_near`` the number of words one edit away.  ``form`` is the
    near word of the highest count, the first in code-point order on ties, if
    it is at least ``ratio`` times as frequent.  ``root`` is what forms lead
    to in the end, the word itself if it has none.

    Each pass over the words broadcasts at most ``pass_blocks`` filter blocks of
    8 bytes.  Null and empty texts have no words.  Every row counts, also where
    rows or doc_ids are repeated.
    """
    counts = count_words(docs, least_length).where(F.col("n") >= least_count)
    vocabulary = staged(counts, "vocabulary")
    # The smallest struct has the highest count, then the smallest word.
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    nearest = near_words(vocabulary, pass_blocks).groupBy("word").agg(F.count("*").alias("n_near"), best)
    forms = vocabulary.join(nearest, "word", "left").withColumn("is_variant", -F.col("best.n") >= ratio * F.col("n"))
    forms = staged(
        forms.select(
            "word",
            F.when(F.col("is_variant"), F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(F.col("is_variant"), -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    # Each form is ``ratio`` times as frequent as the word before it, which limits the steps to a root.
    steps = int(math.log(most) / math.log(ratio)) + 1 if ratio > 1 else most
    return with_roots(forms, steps).select("word", "form", "root", "n", "n_near", "form_n")


def with_roots(forms: DataFrame, steps: int) -> DataFrame:
    """``forms`` with ``root``, what up to ``steps`` forms in a row lead to.  Each join doubles the way gone."""
    led = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        further = led.select(F.col("word").alias("root"), F.col("root").alias("further"))
        led = staged(led.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return forms.join(led, "word", "left").withColumn("root", F.coalesce("root", "word"))
