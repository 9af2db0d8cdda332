"""Removing passages that repeat across documents, by windows of three lines.

Every run of three consecutive lines is hashed.  Of windows that occur more than
once in the corpus, the first occurrence (by doc_id, then position) stays and the
lines that later occurrences cover are removed; overlapping windows merge, so a
copied passage goes as a whole, however short its lines are.  A single common line,
such as a greeting or a licence notice between different neighbours, stays.

A passage may also stand inside a long line, so lines of more than ``LINE_WORDS``
words count as several: they are cut after sentences, and long sentences where the
words themselves say so.  Equal passages thus get equal pieces wherever they start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix
from ledgerline.session import materialize

WINDOW = 3
LINE_WORDS = 16
#: A few very short lines can meet by chance; a repeated passage has this many characters of text.
PASSAGE_CHARS = 40

#: A cut inside a sentence depends on this many words on either side and on the characters before each.
REACH_WORDS, REACH_CHARS = 8, 12
#: Characters of long sentences that are cut at once.
CHARS_AT_ONCE = 1 << 20

_LINE = re.compile(r"[^\n]*\n|[^\n]+")
#: Marks that end a sentence before white space, and those of other scripts, which need none.
_STOP, _OTHER_STOP = ".!?", "։؟۔܀܁܂।॥။།።፧។៕᠃᠉。！？｡"
_SENTENCE = re.compile(
    rf"\s++|(?=\S)(?:[^{_STOP}{_OTHER_STOP}]++|[{_STOP}]++(?![\s{_OTHER_STOP}]|\Z))*+(?:[{_STOP}{_OTHER_STOP}]++\s*|\Z)"
)
#: Thai to Myanmar, Khmer, kana and Chinese characters: written without spaces, each counts as a word.
_UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
_SINGLE = "".join(f"{chr(lo)}-{chr(hi)}" for lo, hi in _UNSPACED)
_WORD = re.compile(rf"[{_SINGLE}]|[^\s{_SINGLE}]+")

_IS_SPACE, _IS_WORD = np.zeros(0x110000, bool), np.zeros(0x110000, bool)
_IS_SPACE[[0, *(i for i in range(0x3001) if chr(i).isspace())]] = True
for _lo, _hi in _UNSPACED:
    _IS_WORD[_lo : _hi + 1] = True


def _is_long(text: str) -> bool:
    """Whether a text may have more than ``LINE_WORDS`` words; one with few spaces can be in a script without them."""
    return text.count(" ") >= LINE_WORDS or (len(text) > 6 * LINE_WORDS and len(_WORD.findall(text)) > LINE_WORDS)


def cut_sentences(sentences: list[str]) -> list[list[str]]:
    """Each sentence in pieces of at most ``LINE_WORDS`` words.

    A cut is made before a word if the hash of the characters before it is less than
    those of the ``REACH_WORDS`` words on either side, and where a piece would get too
    long.  Sentences don't affect each other.
    """
    gap = "\0" * REACH_CHARS
    text = gap + gap.join(sentences) + gap
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(s) + REACH_CHARS for s in sentences])
    begins = np.concatenate([[0], ends[:-1]]) + REACH_CHARS
    space = _IS_SPACE[chars]
    starts = ~space
    starts[1:] &= space[:-1] | _IS_WORD[chars[1:]]
    starts[begins] = True
    word = np.flatnonzero(starts)
    hashes = np.zeros(len(word), np.uint64)
    for k in range(1, REACH_CHARS + 1):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + chars[word - k]
    hashes = mix(hashes)

    first = np.searchsorted(word, begins)
    cut = np.zeros(len(word), bool)
    if len(word) > 2 * REACH_WORDS:
        middle = hashes[REACH_WORDS:-REACH_WORDS]
        least = np.ones(len(middle), bool)
        for k in range(1, REACH_WORDS + 1):
            least &= (middle < hashes[REACH_WORDS - k : -REACH_WORDS - k]) & (middle < hashes[REACH_WORDS + k :][: len(middle)])
        cut[REACH_WORDS:-REACH_WORDS] = least
        # Words whose reach would leave their sentence.
        cut[np.clip(first[:, None] + np.arange(-REACH_WORDS, REACH_WORDS), 0, len(word) - 1)] = False
    cut[first] = True
    place = np.arange(len(word))
    cut |= (place - np.maximum.accumulate(np.where(cut, place, 0))) % LINE_WORDS == 0
    at = word[cut]
    of = np.searchsorted(ends, at, side="right")
    stop = np.minimum(np.append(at[1:], len(text)), ends[of])
    pieces: list[list[str]] = [[] for _ in sentences]
    for n, i, j in zip(of.tolist(), at.tolist(), stop.tolist(), strict=True):
        pieces[n].append(text[i:j])
    return pieces


def split_lines(texts: list[str | None]) -> Iterator[list[str]]:
    """The lines of each text, long ones in pieces; joined again they are the text."""
    held: list[list[str]] = []
    long: list[tuple[int, int]] = []
    size = 0

    def cut() -> Iterator[list[str]]:
        for (n, i), pieces in zip(reversed(long), reversed(cut_sentences([held[n][i] for n, i in long]) if long else [])):
            held[n][i : i + 1] = pieces
        yield from held

    for text in texts:
        lines = []
        for line in _LINE.findall(text or ""):
            lines += _SENTENCE.findall(line) if _is_long(line) else [line]
        for i, line in enumerate(lines):
            if _is_long(line):
                long.append((len(held), i))
                size += len(line)
        held.append(lines)
        if size >= CHARS_AT_ONCE:
            yield from cut()
            held, long, size = [], [], 0
    yield from cut()


def filled(lines: list[str]) -> list[int]:
    """Positions of the lines that hold more than white space; blank lines don't part a passage."""
    return [i for i, line in enumerate(lines) if not line.isspace()]


def _first_places(windows: np.ndarray) -> np.ndarray:
    """For each window of a text, the place where the text first has it."""
    if len(set(windows.tolist())) == len(windows):
        return np.arange(len(windows))
    _, first, which = np.unique(windows, return_index=True, return_inverse=True)
    return first[which]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, places, firsts, windows = [], [], [], []
        for doc, parts in zip(batch.column(0).to_pylist(), split_lines(batch.column(1).to_pylist()), strict=True):
            lines = [line.strip() for line in parts]
            lines = [line for line in lines if line]
            n = len(lines) - WINDOW + 1
            if doc is None or n < 1:
                continue
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(x.encode()) for x in lines), np.uint64, len(lines))
            window = np.zeros(n, np.uint64)
            for k in range(WINDOW):
                window = mix(window * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n])
            docs.append(np.full(n, doc))
            places.append(np.arange(n))
            firsts.append(_first_places(window))
            windows.append(window.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *x]), pa.int64()) for x in (windows, docs, places, firsts)],
            ["line_window", "doc_id", "place", "first_place"],
        )


def passages(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans of lines merged, in order."""
    merged: list[tuple[int, int]] = []
    for lo, hi in sorted(spans):
        if merged and lo < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
        else:
            merged.append((lo, hi))
    return merged


def _without(lines_of: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the repeated lines that the last column lists."""
    for batch in lines_of:
        texts, removed = [], []
        all_texts, repeats = batch.column("text").to_pylist(), batch.columns[-1].to_pylist()
        split = split_lines([text for text, spans in zip(all_texts, repeats, strict=True) if spans])
        for text, spans in zip(all_texts, repeats, strict=True):
            gone: set[int] = set()
            if spans:
                lines = next(split)
                places = filled(lines)
                for lo, hi in passages([(span["lo"], span["hi"]) for span in spans]):
                    if sum(len(lines[i].strip()) for i in places[lo:hi]) >= PASSAGE_CHARS:
                        gone.update(places[lo:hi])
                text = "".join(line for i, line in enumerate(lines) if i not in gone)
            texts.append(text)
            removed.append(len(gone))
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield batch.set_column(batch.num_columns - 1, "n_removed", pa.array(removed, pa.int64()))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lo`` and ``hi``: the lines (from 0, blank ones not counted) of each later occurrence."""
    windows = materialize(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .mapInArrow(_windows, "line_window bigint, doc_id bigint, place bigint, first_place bigint")
    )
    # Stored, so that the join can split a window of many copies, or need not shuffle windows at all.
    firsts = materialize(
        windows.groupBy("line_window").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")).where("n > 1").drop("n")
    )
    later = windows.join(firsts, "line_window").where("doc_id > first_doc OR place > first_place")
    # Where a window overlaps its own first occurrence, the lines of that one stay.
    own = F.when(F.col("doc_id") == F.col("first_doc"), F.col("first_place") + WINDOW).otherwise(0)
    return later.select("doc_id", F.greatest("place", own).alias("lo"), (F.col("place") + WINDOW).alias("hi"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed from ``text``, and ``n_removed``, the lines removed.

    All other columns and rows stay, also documents whose text becomes empty.  Null
    texts stay null and rows without a doc_id are neither searched nor changed; of
    repeated rows, each is cleaned in the same way.
    """
    docs = docs.drop("n_removed")
    repeats = "repeats" + "_" * max(map(len, docs.columns))  # a name that no column has
    found = repeated_windows(docs).groupBy("doc_id").agg(F.collect_set(F.struct("lo", "hi")).alias(repeats))
    joined = docs.join(found, "doc_id", "left").select(*(F.col(f"`{c}`") for c in docs.columns), repeats)
    schema = joined.drop(repeats).withColumn("n_removed", F.lit(0).cast("bigint")).schema
    return joined.mapInArrow(_without, schema)
