"""Finding benchmark items inside documents, also where a few words were changed.

Every item is compared with document windows of its own size.  Windows and items
have 64-bit SimHash fingerprints of their word pairs; an index over four 16-bit
blocks finds every window within the Hamming radius of an item, since two
fingerprints at most ``RADIUS`` bits apart differ by at most a quarter of that in
one of the blocks.  The five-word shingles of each candidate then decide, weighted
by how rare they are among all items, so that phrases which many items share
count little.

Documents stay where they are read: items are stored in blocks of bounded size,
which the tasks read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.token_files import open_store
from ledgerline.llm.words import SHINGLE_WORDS, hash_table, mix, shingles, word_hashes
from ledgerline.session import materialize

RADIUS = 15
#: Items held in a task's memory at once; a larger benchmark is searched block by block.
ITEMS_PER_PASS = 20_000
#: Document words whose fingerprints are worked out at once.
WORDS_AT_ONCE = 1 << 17

FOUND = ["doc_id", "item_id", "similarity", "first_word", "n_words"]

_BLOCKS = 4
_VALUES = np.arange(1 << 16, dtype=np.uint16)


def word_pair_signs(hashes: np.ndarray) -> np.ndarray:
    """For each word but the last, 64 signs (-1 or 1) drawn from the hash of it and the next word."""
    pairs = mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:])
    return np.unpackbits(pairs.view(np.uint8)).reshape(-1, 64).astype(np.int8) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHash of each column of summed signs."""
    return np.ascontiguousarray(np.packbits(sums > 0, axis=0).T).view(np.uint64)[:, 0]


class ItemGroup:
    """Items of about one size and the block index over their fingerprints."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]):
        self.size, self.step = size, max(1, size // 10)
        self.items = np.array([i for i, _ in items])
        self.prints = np.concatenate([fingerprints(word_pair_signs(h).sum(axis=0, dtype=np.int32)[:, None]) for _, h in items])
        parts = self.prints.view(np.uint16).reshape(-1, _BLOCKS)
        self.starts, self.members = [], []
        for b in range(_BLOCKS):
            near = [np.flatnonzero(np.bitwise_count(_VALUES ^ x) <= RADIUS // _BLOCKS) for x in parts[:, b]]
            value = np.concatenate(near)
            order = np.argsort(value, kind="stable")
            self.members.append(np.repeat(np.arange(len(near)), [len(x) for x in near])[order])
            self.starts.append(np.searchsorted(value[order], np.arange((1 << 16) + 1)))

    def within_radius(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every pair (window, item) whose fingerprints are within the radius."""
        at, item = [], []
        for b, part in enumerate(windows.view(np.uint16).reshape(-1, _BLOCKS).T):
            lo = self.starts[b][part]
            n = self.starts[b][part.astype(np.int64) + 1] - lo
            window = np.repeat(np.arange(len(windows)), n)
            member = self.members[b][np.arange(len(window)) + np.repeat(lo - np.cumsum(n) + n, n)]
            near = np.bitwise_count(windows[window] ^ self.prints[member]) <= RADIUS
            at.append(window[near])
            item.append(member[near])
        found = np.unique(np.stack([np.concatenate(at), np.concatenate(item)]), axis=1)
        return found[0], self.items[found[1]]


class ItemIndex:
    """The items of one pass: their shingles with weights, grouped by size.

    ``common`` lists, for each item, its shingles that other items have too and how
    many items have them; a shingle weighs 1 over that number.
    """

    def __init__(self, texts: list[str], common: list[dict[int, int]]):
        table = hash_table()
        hashes = [word_hashes(t, table) for t in texts]
        self.length = [len(h) for h in hashes]
        self.bags = [np.unique(shingles(h), return_counts=True) for h in hashes]
        keys = np.concatenate([np.zeros(0, np.uint64), *(b[0] for b in self.bags)])
        self.known = np.unique(keys)
        self.weights = [
            1.0 / np.array([shared.get(k, 1) for k in bag[0].view(np.int64).tolist()])
            for bag, shared in zip(self.bags, common, strict=True)
        ]
        sizes: dict[int, list] = {}
        for i, h in enumerate(hashes):
            if len(h) >= SHINGLE_WORDS:
                sizes.setdefault(round(np.log(len(h)) / np.log(1.15)), []).append((i, h))
        self.groups = [ItemGroup(round(1.15**n), items) for n, items in sorted(sizes.items())]

    def similarity(self, item: int, words: np.ndarray) -> tuple[float, int, int]:
        """Weighted Jaccard similarity of an item and the stretch of ``words`` with most of it.

        Shingles that only the stretch has weigh as much as those of the item that they
        replace do on average.  Returns the similarity, the stretch's first word and its
        number of words.
        """
        if len(words) < SHINGLE_WORDS:
            return 0.0, 0, 0
        (keys, counts), weights = self.bags[item], self.weights[item]
        own = shingles(words)
        hits = np.flatnonzero(np.isin(own, keys))
        if not len(hits):
            return 0.0, 0, 0
        reach = hits + self.length[item] - SHINGLE_WORDS + 2
        ends = np.searchsorted(hits, reach, side="right")
        start = int(np.argmax(ends - np.arange(len(hits))))
        first, last = int(hits[start]), int(hits[ends[start] - 1])
        seen, times = np.unique(own[first : last + 1], return_counts=True)
        _, i, j = np.intersect1d(keys, seen, assume_unique=True, return_indices=True)
        both = np.minimum(counts[i], times[j])
        shared, whole = (both * weights[i]).sum(), (counts * weights).sum()
        missing, added = counts.sum() - both.sum(), times.sum() - both.sum()
        each = (whole - shared) / missing if missing else whole / counts.sum()
        return float(shared / (whole + added * each)), first, last + SHINGLE_WORDS - first

    def search(self, texts: list[np.ndarray]) -> dict[tuple[int, int], tuple[float, int, int]]:
        """For each text and item found in it: similarity, first word and number of words.

        Few texts share a shingle with any item; only these are searched for windows.
        """
        sharing = [t for t, words in enumerate(texts) if len(words) >= SHINGLE_WORDS and self._holds(shingles(words)).any()]
        found = self._search_windows([texts[t] for t in sharing]) if sharing else {}
        return {(sharing[t], item): match for (t, item), match in found.items()}

    def _holds(self, keys: np.ndarray) -> np.ndarray:
        return self.known[np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)] == keys

    def _search_windows(self, texts: list[np.ndarray]) -> dict[tuple[int, int], tuple[float, int, int]]:
        ends = np.cumsum([len(t) for t in texts])
        words = np.concatenate(texts)
        # Running sums may wrap around; their differences over a window that the type can count are right all the same.
        kind = np.int16 if self.groups[-1].size < 1 << 15 else np.int32
        sums = np.zeros((64, len(words)), kind)
        np.cumsum(np.ascontiguousarray(word_pair_signs(words).T), axis=1, dtype=kind, out=sums[:, 1:])
        # Shingles of items up to each word: a window without any need not be compared.
        known = np.zeros(len(words) + 1, np.int64)
        own = shingles(words)
        known[1 : len(own) + 1] = np.cumsum(self._holds(own))
        known[len(own) + 1 :] = known[len(own)]
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for group in self.groups:
            start, end = window_bounds(ends, group.size, group.step)
            shares = known[end] > known[start]
            start, end = start[shares], end[shares]
            at, items = group.within_radius(fingerprints(sums.take(end - 1, axis=1) - sums.take(start, axis=1)))
            text = np.searchsorted(ends, start[at], side="right")
            for w, item, t in zip(at.tolist(), items.tolist(), text.tolist(), strict=True):
                begin, margin = int(ends[t]) - len(texts[t]), 2 * group.step + 2
                lo = max(begin, int(start[w]) - margin)
                score, first, n = self.similarity(item, words[lo : min(int(ends[t]), int(end[w]) + margin)])
                if score > best.get((t, item), (0.0,))[0]:
                    best[t, item] = (score, lo - begin + first, n)
        return best


def window_bounds(ends: np.ndarray, size: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of windows over non-empty texts laid end to end.

    Windows start every ``step`` words and never cross texts; the last one ends
    with its text, and a text shorter than ``size`` is one window.
    """
    begins = np.concatenate([[0], ends[:-1]])
    n = np.maximum(0, ends - begins - size + step - 1) // step + 1
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin, end = np.repeat(begins, n), np.repeat(ends, n)
    start = np.maximum(np.minimum(begin + k * step, end - size), begin)
    return start, np.minimum(start + size, end)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = hash_table()
    for batch in batches:
        rows = []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = word_hashes(text, table)
            if len(words) >= SHINGLE_WORDS:
                rows.append((item, text, xxhash.xxh3_128_digest(words.tobytes()), np.unique(shingles(words)).view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [()] * 4
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["item_id", "text", "words_key", "shingles"]
        )


def item_blocks(benchmark: DataFrame) -> list[str]:
    """Store the distinct items in Parquet files of about ``ITEMS_PER_PASS`` at most; returns the files.

    Items with the same words are one, with all their ids.  ``common`` holds the
    shingles that other items have too and the number of items that have them.
    """
    described = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").mapInArrow(
        _described, "item_id bigint, text string, words_key binary, shingles array<bigint>"
    )
    items = materialize(
        described.groupBy("words_key").agg(
            F.collect_set(F.struct("item_id")).alias("ids"), F.any_value("text").alias("text"), F.any_value("shingles").alias("shingles")
        )
    )
    held = items.select("words_key", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    common = held.join(counts, "shingle").groupBy("words_key").agg(F.collect_list(F.struct("shingle", "n")).alias("common"))
    blocks = items.join(common, "words_key", "left").select("ids", "text", "common")
    return sorted(materialize(blocks.repartition(max(1, -(-items.count() // ITEMS_PER_PASS)))).inputFiles())


def _finder(block: str, threshold: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(block)
        with store.open_input_file(path) as file:
            ids, texts, common = (c.to_pylist() for c in pq.read_table(file, columns=["ids", "text", "common"]).columns)
        index = ItemIndex(texts, [{x["shingle"]: x["n"] for x in shared or ()} for shared in common])
        table = hash_table()
        overlap = 2 * max(index.length, default=0)
        held: list[tuple[object, int, np.ndarray]] = []

        def found() -> pa.RecordBatch:
            rows = []
            hits = index.search([words for _, _, words in held]) if held and index.groups else {}
            for (t, item), (score, first, n) in hits.items():
                if score >= threshold:
                    rows += [(held[t][0], same["item_id"], score, held[t][1] + first, n) for same in ids[item]]
            held.clear()
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], FOUND)

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = word_hashes(text, table)
                for at in range(0, max(1, len(words) - overlap), WORDS_AT_ONCE):
                    piece = words[at : at + WORDS_AT_ONCE + overlap]
                    if len(piece) > 1:
                        held.append((doc, at, piece))
                        size += len(piece)
                    if size >= WORDS_AT_ONCE:
                        yield found()
                        size = 0
        yield found()

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    Returns ``doc_id``, ``item_id``, ``similarity`` (weighted Jaccard of the five-word
    shingles), ``first_word`` and ``n_words`` of the best match, counted in words of
    the document from 0; a repeated item is reported once, at its best match.  Case and
    punctuation don't matter.  Items of fewer than
    five words have no shingle that tells them from common phrases and are never
    found; null and empty texts match nothing.  Repeated documents count once; items
    with the same words count as one and are all reported.  Other columns of either
    table are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"
    matches = [docs.mapInArrow(_finder(block, threshold), schema) for block in item_blocks(benchmark)]
    found = reduce(DataFrame.unionByName, matches)
    # A document longer than one piece can meet an item where two pieces overlap.
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("similarity", "first_word", "n_words"), F.struct("similarity", -F.col("first_word"))).alias("m")
    ).select("doc_id", "item_id", "m.*")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents in which no benchmark item is found; rows without a doc_id stay."""
    found = benchmark_matches(docs, benchmark, threshold).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")
