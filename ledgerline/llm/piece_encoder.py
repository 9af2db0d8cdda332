"""Encoding texts with a byte-level BPE tokenizer, each distinct word only once.

A byte-level tokenizer first cuts a text into words, runs of signs and white
space, and never merges across such a cut.  Most cuts show from two neighbouring
bytes, so many texts are cut there at once.  Most of the pieces come up again and
again: Arrow finds the distinct ones, and keeping their ids makes encoding many times
as fast as encoding whole texts, with the same result.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: The cut pattern of byte-level BPE vocabularies.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Byte-level vocabularies write these bytes as the character of the same number, all others from 256 on.
_SAME = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _SAME]
BYTE_CHARACTERS = {b: chr(b) if b in _SAME else chr(256 + _OTHERS.index(b)) for b in range(256)}

#: Kinds of bytes.  OTHER are control characters and bytes of characters beyond ASCII, except that
#: LEAD starts such a character that is surely not white space.
OTHER, LETTER, DIGIT, SIGN, APOSTROPHE, SPACE, BREAK, LEAD = range(8)

#: Bytes of texts that are cut and looked up at a time.
GROUP_BYTES = 8_000_000


def _kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    kinds[33:127] = SIGN
    for kind, characters in ((APOSTROPHE, b"'"), (SPACE, b" "), (BREAK, b"\t\n\v\f\r"), (DIGIT, b"0123456789")):
        kinds[list(characters)] = kind
    kinds[65:91] = kinds[97:123] = LETTER
    kinds[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = LEAD  # white space beyond ASCII starts with C2, E1, E2 or E3
    return kinds


def _cuts() -> tuple[np.ndarray, np.ndarray]:
    """For every two kinds in a row: is there surely a cut between them, and one before the first?"""
    between, before = np.zeros((8, 8), bool), np.zeros((8, 8), bool)
    signs, visible = (SIGN, APOSTROPHE), (LETTER, DIGIT, SIGN, APOSTROPHE)
    for a in visible:
        for b in (*visible, SPACE, BREAK):
            one_word = a == b or (a in signs and b in signs) or (a == APOSTROPHE and b == LETTER)
            between[a, b] = not one_word
    for b in (*visible, LEAD):
        between[BREAK, b] = True
        before[[SPACE, BREAK], b] = True  # the last white space before a word is cut off from the rest
    return between.ravel(), before.ravel()


_KINDS = _kinds()
_BETWEEN, _BEFORE = _cuts()


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces start in the bytes of texts that lie between ``bounds``; no word is cut apart."""
    kinds = _KINDS[data]
    pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    pairs[inner - 1] = 0  # neighbours in different texts
    starts = np.zeros(len(data), bool)
    starts[1:] = _BETWEEN[pairs]
    starts[:-1] |= _BEFORE[pairs]
    starts[inner] = starts[:1] = True
    return np.flatnonzero(starts)


class PieceEncoder(dict):
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    Holds the ids of about ``capacity`` distinct pieces at a time, some 200 bytes each.
    """

    def __init__(self, tokenizer_file: str, capacity: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.capacity = capacity

    def __missing__(self, piece: bytes) -> bytes:
        if piece.isalpha() or (piece[:1] == b" " and piece[1:].isalpha()):
            out = self._ids(piece.decode().replace(" ", BYTE_CHARACTERS[32]))
        else:
            words = PARTS.findall(piece.decode())
            out = b"".join(self._ids(w.encode().decode("latin-1").translate(BYTE_CHARACTERS)) for w in words)
        self[piece] = out
        return out

    def _ids(self, written: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text, in order; none for a null or empty one."""
        texts = texts.fill_null("").cast(pa.large_binary())
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, "right")) - 1)
            last = min(last, len(texts))
            ids, ends = self._group(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            for k in range(first, last):
                if whole[k]:
                    found = self.tokenizer.encode(texts[k].as_py().decode(), add_special_tokens=False)
                    yield np.array(found.ids, "<u4").tobytes()
                else:
                    yield ids[ends[k - first] : ends[k - first + 1]].tobytes()
            first = last

    def _group(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of neighbouring texts as bytes, and where those of each text end."""
        if not len(data):
            return data, bounds
        if len(self) > self.capacity:
            self.clear()
        starts = np.append(piece_starts(data, bounds), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        _, at, words = coded.dictionary.buffers()
        at, words = np.frombuffer(at, np.int64)[: len(coded.dictionary) + 1].tolist(), words.to_pybytes()
        known = pa.array([self[words[a:b]] for a, b in pairwise(at)], pa.large_binary())
        _, ends, ids = known.take(coded.indices).buffers()
        return np.frombuffer(ids, np.uint8), np.frombuffer(ends, np.int64)[np.searchsorted(starts, bounds)]


def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder of a tokenizer file; a Python process keeps it, and the pieces it knows, for its next tasks."""
    return _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, changed: int) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)
