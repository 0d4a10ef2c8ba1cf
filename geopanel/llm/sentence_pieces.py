"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is encoded by merging adjacent symbols, at first its characters.  An
agenda holds each adjacent pair that forms a piece of the vocabulary; the pair
of the highest score is merged first, the leftmost on ties, and the pairs that
the merged symbol forms with its neighbours join the agenda.  No piece reaches
from a word into the next or into the marks beside it, so words and marks are
merged one by one and kept for when they come again.  The sentencepiece
library checks the new ones of each Arrow batch.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from geopanel.llm.bpe import digests, slices
from geopanel.llm.staging import documents

# The character that stands for a space in pieces, and words or runs of marks with the spaces before them.
SPACE = "▁"
MARKS = r"\x00-/:-@\[-`{-¿\u2000-\u206F"
WORD = re.compile(f"{SPACE}*(?:[^{SPACE}{MARKS}]+|[{MARKS}]+)|{SPACE}+")
# Put before a word, it keeps the word apart from the space that the library begins with.
APART = "\n"
# Characters of words that a worker keeps with their codes.
KEPT_CHARS = 8 << 20


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does with the model file at ``path``.

    Codes are little-endian unsigned 32-bit integers in a bytes object.  The
    model must put a space before each text and must have no piece that
    ``WORD`` cuts.
    """

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        names = self.library.id_to_piece(list(range(size)))
        reserved = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(size)]
        self.codes = {name: i for i, name in enumerate(names) if not reserved[i]}
        cut = any(len(WORD.findall(name)) > 1 or APART in name[:-1] or APART in name[1:] for name in self.codes)
        if cut or self.library.normalize(APART) != SPACE + APART:
            raise ValueError(f"{path} doesn't keep words apart")
        self.lead = len(self.library.encode(APART))
        self.costs = {name: -self.library.get_score(i) for name, i in self.codes.items()}
        self.bytes = {int(name[1:-1], 16): i for i, name in enumerate(names) if self.library.is_byte(i)}
        self.unknown = self.library.unk_id()
        self.words: dict[str, bytes] = {}
        self.kept = 0

    def merge(self, word: str) -> list[str]:
        """``word`` as the pieces that are left when no adjacent pair forms one any more."""
        symbols, costs, end = list(word), self.costs, len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            # One of the two may have been merged with another symbol meanwhile.
            if not symbols[left] or right == end or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < end:
                before[following] = left
                if (pair := piece + symbols[following]) in costs:
                    heappush(agenda, (costs[pair], left, pair))
            if previous >= 0 and (pair := symbols[previous] + piece) in costs:
                heappush(agenda, (costs[pair], previous, pair))
        return [symbol for symbol in symbols if symbol]

    def encode_word(self, word: str) -> bytes:
        """The codes of ``word``; a character without a piece has one for each of its bytes."""
        found = array("I")
        for piece in self.merge(word):
            if piece in self.codes:
                found.append(self.codes[piece])
            elif self.bytes:
                found.extend(map(self.bytes.get, piece.encode()))
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
        return found.tobytes()

    def learn(self, words: set[str]) -> set[str]:
        """Encode ``words`` and keep their codes; returns those where the library disagreed, whose codes it gives."""
        new = [word for word in words if word not in self.words]
        self.kept += sum(map(len, new))
        if self.kept > KEPT_CHARS:
            self.words = {word: self.words[word] for word in words if word in self.words}
            self.kept = sum(map(len, words))
        own = list(map(self.encode_word, new))
        checked = self.library.encode([APART + word for word in new], num_threads=1)
        checked = [array("I", codes[self.lead :]).tobytes() for codes in checked]
        self.words.update(zip(new, checked))
        return {word for word, mine, codes in zip(new, own, checked) if mine != codes}

    def encode_batch(self, texts: list[str]) -> tuple[list[bytes], set[str]]:
        """The codes of each text, and the new words on which the library disagreed."""
        split = list(map(WORD.findall, self.library.normalize(texts))) if texts else []
        disagreed = self.learn(set().union(*split))
        return [b"".join(map(self.words.__getitem__, words)) for words in split], disagreed


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each process, so that later tasks find the words that earlier ones kept."""
    return PieceEncoder(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Columns doc_id, ids (array of int), decoded (string) and n_corrected, one row for each document.

    ``model`` is a SentencePiece model file of the merge type that every
    executor can read.  No begin or end ids are added.  ``n_corrected`` counts
    the words first seen in the document's batch on which the library
    disagreed; their ids are the library's.  It is 0 unless the model has
    pieces of unusual kinds.  A null text is encoded as an empty one, which
    has no ids.  Repeated rows and rows without a doc_id are encoded like any
    other.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_encoder(model)
        for batch in batches:
            for part in slices(batch):
                codes, disagreed = own.encode_batch([text or "" for text in part.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, codes)]) // 4
                flat = np.frombuffer(b"".join(codes), "<i4")
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                decoded = own.library.decode([flat[a:b].tolist() for a, b in zip(ends, ends[1:])], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(decoded, pa.string()), pa.array([len(disagreed)] * len(part), pa.int32())],
                    ["doc_id", "ids", "decoded", "n_corrected"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, ids array<int>, decoded string, n_corrected int"
    )


def encode_and_decode(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text decoded from them."""
    return digests(encode(documents(spark, data_dir), model or default_model()))
