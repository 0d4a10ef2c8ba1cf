"""Byte-pair encoding and decoding that encodes shared text once.

Texts are cut where a rolling hash of the last characters says so, so that the
same passage is cut into the same chunks wherever it stands.  The codes of a
chunk are kept and used again for every document that has it.  Where two
chunks join, the text is encoded anew until a piece begins where a piece of
the next chunk does; from there on both agree, and the kept codes hold.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_right
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geopanel.llm.staging import documents

# The pieces that a byte-level tokenizer splits text into before it merges bytes.
PIECE = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters on whose class Python and the tokenizers library agree; other texts go to the library whole.
USUAL = re.compile(
    "[\t-\r -~\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-ɏЀ-ҁҊ-ԯ‐-‧‰-⁞"
    "ぁ-ゖァ-ヺ一-龥가-힣]*"
)
# The character that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one.
_PRINTS = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTS]
BYTE_CHARS = "".join(chr(b if b in _PRINTS else 256 + _OTHERS.index(b)) for b in range(256))

# How far beyond its end a piece depends on the text: a quote is part of 're if two letters follow.
AHEAD = 2
KEPT_PIECES = 400_000
KEPT_CHUNKS = 10_000
WINDOW = 16
CHUNK_BITS = 10


def cut(text: str) -> list[str]:
    """``text`` in chunks of about a thousand characters, cut by a rolling hash of 16 characters."""
    if len(text) <= WINDOW:
        return [text]
    rolled = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").copy()
    factor, width = 0x9E3779B1, 1
    while width < WINDOW:
        rolled[width:] += rolled[:-width] * np.uint32(factor)
        factor, width = factor * factor & 0xFFFFFFFF, 2 * width
    mixed = rolled * np.uint32(0x85EBCA6B) >> np.uint32(32 - CHUNK_BITS)
    ends = np.flatnonzero(mixed[WINDOW:-1] == 0) + WINDOW + 1
    return [text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])]


class Encoder:
    """Encodes and decodes as the tokenizers library does with the file at ``path``.

    ``add_special_tokens`` is off, and so are truncation and padding.  Codes
    are little-endian unsigned 32-bit integers in a bytes object.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(self.library.to_str())
        splitter, model = config["pre_tokenizer"] or {}, config["model"]
        self.added = [token["content"] for token in config["added_tokens"]]
        self.by_piece = (
            splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space")
            and model["type"] == "BPE" and not model.get("dropout") and not config["normalizer"]
        )
        self.merge = self.library.model.tokenize
        self.pieces: dict[str, bytes] = {}
        self.chunk = lru_cache(KEPT_CHUNKS)(self._chunk)
        to_byte = {char: byte for byte, char in enumerate(BYTE_CHARS)}
        size = self.library.get_vocab_size(with_added_tokens=True)
        names = [self.library.id_to_token(code) or "" for code in range(size)]
        self.bytes_of = [
            name.encode() if name in self.added or not set(name) <= to_byte.keys() else bytes(map(to_byte.get, name))
            for name in names
        ]

    def piece(self, piece: str) -> bytes:
        codes = self.pieces.get(piece)
        if codes is None:
            if len(self.pieces) >= KEPT_PIECES:
                self.pieces.clear()
            tokens = self.merge(charmap_decode(piece.encode(), "strict", BYTE_CHARS)[0])
            codes = self.pieces[piece] = array("I", [token.id for token in tokens]).tobytes()
        return codes

    def _usual(self, text: str) -> bool:
        return self.by_piece and USUAL.fullmatch(text) is not None and not any(token in text for token in self.added)

    def _library(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The codes of ``text``, piece by piece."""
        return self._pieces(text) if self._usual(text) else self._library(text)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece, PIECE.findall(text)))

    def _chunk(self, text: str) -> tuple[bytes, dict[int, int], str]:
        """The codes of ``text`` up to its open end, where each piece begins in text and codes, and the open end.

        What follows can change a piece that ends within ``AHEAD`` characters of the chunk's end.
        """
        pieces = PIECE.findall(text)
        ends = [0, *accumulate(map(len, pieces))]
        closed = bisect_right(ends, max(0, len(text) - AHEAD)) - 1
        codes = [self.piece(piece) for piece in pieces[:closed]]
        starts = dict(zip(ends, accumulate(map(len, codes), initial=0)))
        return b"".join(codes), starts, text[ends[closed]:]

    def encode_chunks(self, text: str) -> bytes:
        """The codes of ``text``, with chunks that were seen before taken as they were encoded then."""
        if not text or not self._usual(text):
            return self._library(text)
        out, open_end = [], ""
        for chunk in cut(text):
            codes, starts, rest = self.chunk(chunk)
            joined, at = open_end + chunk, 0
            while (begin := starts.get(at - len(open_end))) is None:
                end = PIECE.match(joined, at).end() if at < len(joined) else at
                if end > len(joined) - AHEAD:
                    rest = joined[at:]
                    break
                out.append(self.piece(joined[at:end]))
                at = end
            else:
                out.append(codes[begin:])
            open_end = rest
        return b"".join([*out, self._pieces(open_end)])

    def decode(self, codes: bytes) -> str:
        """The text of ``codes``, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, array("I", codes))).decode("utf-8", "replace")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def slices(batch: pa.RecordBatch, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most`` bytes of text, so that results stay small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *np.flatnonzero(np.diff(ends // most)) + 1, len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """One encoder for each process, so that later tasks find what earlier ones kept."""
    return Encoder(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Columns doc_id, ids (array of int) and decoded (string), one row for each document.

    ``tokenizer`` is a tokenizers JSON file that every executor can read.  A
    null text is encoded as an empty one, which has no ids.  Repeated rows and
    rows without a doc_id are encoded like any other.

    Chunks are kept by each Python worker, as many as fit in bounded memory,
    so the text is never shuffled; passages that many documents share are
    encoded once in each worker.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                codes = [own.encode_chunks(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, codes)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
                decoded = pa.array(map(own.decode, codes), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, ids array<int>, decoded string"
    )


def encode_and_decode(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them."""
    encoded = encode(documents(spark, data_dir), tokenizer or default_tokenizer())
    return digests(encoded)


def digests(encoded: DataFrame, *carried: str) -> DataFrame:
    """Columns doc_id, n_tokens, ids_sha256, decoded_sha256 and ``carried``."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *carried,
    )
