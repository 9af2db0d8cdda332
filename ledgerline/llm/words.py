"""Words, their hashes and word shingles, for the operators that compare texts.

Texts are compared by their lower-cased words (letters, digits and underscores),
so case, punctuation and line breaks never tell two texts apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class WordTable(dict):
    """Row numbers of distinct words, whose values are worked out once per word.

    A text repeats its words many times; looking a word up costs far less than
    describing it again.  The table starts anew when it holds ``capacity``
    words, so its memory is bounded whatever the vocabulary.
    """

    def __init__(self, describe: Callable[[str], object], width: int, dtype, capacity: int = 400_000):
        super().__init__()
        self.describe, self.capacity = describe, capacity
        self.values = np.zeros((1024, width), dtype)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[row] = self.describe(word)
        self[word] = row
        return row

    def rows(self, words: Sequence[str]) -> np.ndarray:
        """The values of each word, one row per word in order."""
        if len(self) > self.capacity:
            self.clear()
            self.values = self.values[: self.capacity]
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.values[at]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode())


def hash_table() -> WordTable:
    return WordTable(word_hash, 1, np.uint64)


def word_hashes(text: str | None, table: WordTable) -> np.ndarray:
    """A 64-bit hash per word of the text, in order; none for a null or wordless text."""
    return table.rows(WORD.findall((text or "").lower()))[:, 0]


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one shingle of all its words."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * _GOLDEN + hashes[k : k + n]
        out ^= out >> np.uint64(29)
    return mix(out)


def shingle_bag(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles in ascending order and how often each occurs."""
    return np.unique(shingles(hashes, size), return_counts=True)


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two shingle bags: shared occurrences over all occurrences."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0
