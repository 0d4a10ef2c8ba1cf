"""Plain single-machine versions of the operators, for comparison."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def simhash(text: str | None, size: int = 3) -> int:
    words = WORD.findall(ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_components(docs: list[tuple[int, str | None]], bits: int = 2) -> dict[int, tuple[int, int]]:
    prints = {doc: simhash(text) for doc, text in docs}
    values = sorted(set(prints.values()))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    smallest: dict[int, int] = {}
    for doc, value in prints.items():
        key = find(value)
        smallest[key] = min(doc, smallest.get(key, doc))
    return {doc: (value, smallest[find(value)]) for doc, value in prints.items()}


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
    )


def contamination(text: str | None, items: list[tuple[object, str | None]], size: int = 13):
    """n_words, n_hit and the ids of the items found."""
    patterns: dict[tuple, set[str]] = {}
    for name, item in items:
        words = BENCHMARK_WORD.findall(ascii_lower(item or ""))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            patterns.setdefault(tuple(words[i : i + size]), set()).update([] if name is None else [str(name)])
    words = BENCHMARK_WORD.findall(ascii_lower(text or ""))
    hit, found = set(), set()
    for length in {len(p) for p in patterns}:
        for i in range(len(words) - length + 1):
            if (names := patterns.get(tuple(words[i : i + length]))) is not None:
                hit |= set(range(i, i + length))
                found |= names
    return len(words), len(hit), sorted(found)


def without_repeats(docs: list[tuple[int, str | None]], size: int = 13) -> dict[int, tuple[int, int, str]]:
    """For each document its words, the words removed and the text kept."""
    words = {doc: WORD.findall(text or "") for doc, text in docs}
    first: dict[tuple, int] = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - size + 1):
            first.setdefault(tuple(words[doc][i : i + size]), doc)
    out = {}
    for doc, own in words.items():
        gone = {
            i + k for i in range(len(own) - size + 1) if first[tuple(own[i : i + size])] < doc for k in range(size)
        }
        out[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
