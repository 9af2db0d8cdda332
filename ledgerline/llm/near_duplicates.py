"""Near-duplicate documents by BagMinHash signatures of word-shingle bags.

A document is the bag of its five-word shingles; two documents are near
duplicates when their weighted Jaccard similarity (shared occurrences over all
occurrences) reaches the threshold.  BagMinHash (Ertl, 2018) draws, for every
shingle, a Poisson process over the levels its count covers, so that two
signatures agree in a slot with exactly the probability of that similarity.
Bands of slots bring candidates together and the shingle bags decide.

Work is kept in proportion to the input.  Documents with the same words are one text
from the start.  The texts of a bucket are compared with its most central one, which a
family of copies mostly stems from.  What this leaves apart is compared only where two
texts share one of their rarest shingles: similar texts always do, while texts of a
family that differ too much to be duplicates have rare shingles of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.words import bag_similarity, hash_table, mix, shingle_bag, word_hashes
from ledgerline.session import materialize

#: 24 bands of 6 slots: a pair at similarity 0.8 shares a band with probability 0.9993.
BANDS, BAND_SLOTS = 24, 6

#: Shingles are ordered by the number of occurrences in their slot of a table of this size.
RARITY_SLOTS = 1 << 20

#: Partners of a text are grouped by size; sizes of a group differ by this factor.
SIZE_STEP = 1.08

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS = np.uint64(0x7FF)
_LEVEL = np.uint64(0xA0761D6478BD642F)


def bag_minhash(keys: np.ndarray, weights: np.ndarray, slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """The BagMinHash signature of a non-empty bag: per slot, the time of its first point.

    The levels 0, 1, 2, ... of a key are grouped in ranges that double in size
    (0; 1; 2-3; 4-7; ...).  Every range of every key has a Poisson process of its
    own whose rate is the range's size; each point carries a level and a slot and
    counts if the key's weight covers the level.  A process is followed only as
    long as its points could still be the first of a slot.
    """
    if slots > int(_LOW_BITS) + 1:
        raise ValueError(f"a signature has at most {int(_LOW_BITS) + 1} slots")
    ranges = np.zeros(len(weights), np.int64) + np.ceil(np.log2(weights)).astype(np.int64) + 1
    key = np.repeat(np.arange(len(keys)), ranges)
    order = np.arange(len(key)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    size = np.where(order == 0, 1, 1 << np.maximum(order - 1, 0)).astype(np.uint64)
    first = np.where(order == 0, np.uint64(0), size)
    weight = weights.astype(np.uint64)[key]
    seed = mix(keys[key] + _LEVEL * order.astype(np.uint64))
    time, drawn = np.zeros(len(key)), 0
    best = np.full(slots, np.inf)
    while len(seed):
        n = 1 + 2 * slots // len(seed)
        draw = mix(seed[:, None] + _STEP * np.arange(drawn + 1, drawn + n + 1, dtype=np.uint64))
        uniform = (draw >> np.uint64(11)).astype(np.float64) * 2.0**-53
        times = time[:, None] + np.cumsum(-np.log1p(-uniform), axis=1) / size[:, None]
        slot = ((draw & _LOW_BITS) % np.uint64(slots)).astype(np.int64)  # bits that the time doesn't use
        if size.max() > 1:
            covered = first[:, None] + mix(draw ^ _LEVEL) % size[:, None] < weight[:, None]
            slot, counted = slot[covered], times[covered]
        else:
            slot, counted = slot.ravel(), times.ravel()
        np.minimum.at(best, slot, counted)
        drawn, time = drawn + n, times[:, -1]
        alive = time < best.max()
        seed, time, size, first, weight = (x[alive] for x in (seed, time, size, first, weight))
    return best.astype(np.float32)  # sums of the same draws can differ in their last bits


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal slots in the same band."""
    bits = signature.view(np.uint32).astype(np.uint64).reshape(BANDS, BAND_SLOTS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_SLOTS):
        out = mix(out * _STEP + bits[:, k])
    return out.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = hash_table()
    for batch in batches:
        ids, same, bands = [], [], []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            hashes = word_hashes(text, table)
            ids.append(doc)
            same.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
            bands.append(band_keys(bag_minhash(*shingle_bag(hashes))) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "words_key", "bands"],
        )


def _similar(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = hash_table()
        bag = lru_cache(maxsize=16)(lambda text: shingle_bag(word_hashes(text, table)))
        for batch in batches:
            a, b, left, right = (batch.column(i).to_pylist() for i in range(4))
            score = [bag_similarity(bag(x), bag(y)) for x, y in zip(left, right, strict=True)]
            found = pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(score, pa.float64())], ["a", "b", "similarity"]
            )
            yield found.filter(pa.array([x >= threshold for x in score], pa.bool_()))

    return keep


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts reach the threshold, with their exact similarity."""
    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_similar(threshold), "a bigint, b bigint, similarity double")
    )


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id`` and ``class_id``.

    ``class_id`` is the smallest doc_id among the documents that a chain of near
    duplicates joins; a document without any has its own.  Texts without a word
    (null, empty, punctuation only) are nobody's duplicates.  Repeated rows give
    repeated results; a null doc_id has a class of null.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = materialize(docs.mapInArrow(_sketch, "doc_id bigint, words_key binary, bands array<bigint>"))
    texts_of = materialize(
        sketches.where("words_key IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("words_key")
        .agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands"))
    )
    buckets = texts_of.select("rep", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(buckets.join(sizes, "bucket"))
    weights = shared.groupBy("rep").agg(F.sum("n").alias("weight"))
    central = F.max_by("rep", F.struct("weight", -F.col("rep"))).alias("pivot")
    pivots = shared.join(weights, "rep").groupBy("bucket").agg(central)
    members = weights.select(F.col("rep").alias("doc_id"))
    texts = materialize(docs.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    stars = materialize(shared.join(pivots, "bucket").where("rep <> pivot").select("bucket", "pivot", "rep"))
    met = materialize(stars.select(F.col("pivot").alias("a"), F.col("rep").alias("b")).distinct())
    links = materialize(similar_pairs(met, texts, threshold))
    joined = materialize(connected_components(links))
    # A pivot has met its whole bucket, so only the bucket's other texts can still be unknown to each other.
    apart = _in_mixed_buckets(stars.select("bucket", "rep"), joined).select(F.col("rep").alias("doc_id")).distinct()
    rest = _pairs_across(_rare_shingles(texts.join(apart, "doc_id", "left_semi"), threshold), joined)
    links = links.unionByName(materialize(similar_pairs(rest, texts, threshold)))
    joined = connected_components(links.select("a", "b"))

    classes = (
        texts_of.drop("bands")
        .join(joined.withColumnRenamed("node", "rep"), "rep", "left")
        .select("words_key", F.coalesce("component", "rep").alias("class_id"))
    )
    return (
        sketches.drop("bands")
        .join(classes, "words_key", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )


def _in_mixed_buckets(buckets: DataFrame, joined: DataFrame) -> DataFrame:
    """The texts, with their component, of all buckets that hold more than one component."""
    member = buckets.join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "bucket", "rep", F.coalesce("component", "rep").alias("component")
    )
    mixed = member.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    return materialize(member.join(mixed.select("bucket"), "bucket", "left_semi"))


def _pairs_across(buckets: DataFrame, joined: DataFrame) -> DataFrame:
    """Pairs of texts that share a bucket but are not yet in one component, each once.

    A text first meets the other components of its bucket, then their members,
    so pairs within a component are never formed.
    """
    member = _in_mixed_buckets(buckets, joined)
    others = member.select("bucket", F.col("component").alias("other")).distinct()
    return materialize(
        member.join(others, "bucket")
        .where("component < other")
        .select("bucket", "other", F.col("rep").alias("x"))
        .join(member.select("bucket", F.col("component").alias("other"), F.col("rep").alias("y")), ["bucket", "other"])
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of the texts fall into each slot, per batch."""
    table = hash_table()
    for batch in batches:
        counts = np.zeros(RARITY_SLOTS, np.int64)
        for text in batch.column(0):
            keys, n = shingle_bag(word_hashes(text.as_py(), table))
            np.add.at(counts, (keys % np.uint64(RARITY_SLOTS)).astype(np.int64), n)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "n"])


def rare_keys(bag: tuple[np.ndarray, np.ndarray], counts: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two bags share at least one if their similarity reaches the threshold, and their sides.

    Bags of ``n`` and ``m`` shingles that similar share at least ``t (n + m) / (1 + t)``
    of them, so each has one of those among its rarest, whatever order of rarity both
    follow.  How many must be looked at depends on the other's size, so every pair of
    size groups has keys of its own.  Their side is 0 for the smaller bag, 1 for the
    larger one and 2 within a group; a key on one side only says nothing.
    """
    keys, weights = bag
    n = int(weights.sum())
    each = np.repeat(keys, weights)
    copy = np.arange(n) - np.repeat(np.cumsum(weights) - weights, weights)
    each_key = mix(each + _STEP * copy.astype(np.uint64))
    order = np.lexsort((each_key, counts[(each % np.uint64(RARITY_SLOTS)).astype(np.int64)]))
    sizes = np.arange(int(np.ceil(threshold * n - 1e-9)), int(n / threshold + 1e-9) + 1)
    groups, first = np.unique((np.log(sizes) / np.log(SIZE_STEP)).astype(np.int64), return_index=True)
    own = int(np.log(n) / np.log(SIZE_STEP))
    out, sides = [], []
    for group, size in zip(groups.tolist(), sizes[first].tolist(), strict=True):
        looked_at = n - int(np.ceil(threshold * (n + size) / (1 + threshold) - 1e-9)) + 1
        both = mix(np.array([(min(own, group) << 20) + max(own, group)], np.uint64))
        out.append(mix(each_key[order[:looked_at]] ^ both))
        sides.append(np.full(len(out[-1]), 2 if group == own else int(own > group), np.int8))
    return np.concatenate(out).view(np.int64), np.concatenate(sides)


def _rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """``bucket`` and ``rep``: the keys of every text's rarest shingles (see ``rare_keys``)."""
    texts = materialize(texts.select("doc_id", "text"))
    slots = texts.select("text").mapInArrow(_slots, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(RARITY_SLOTS, np.int64)
    filled = slots.toArrow()  # RARITY_SLOTS rows at most
    counts[filled["slot"].to_numpy()] = filled["n"].to_numpy()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = hash_table()
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                own, sides = rare_keys(shingle_bag(word_hashes(text.as_py(), table)), counts, threshold)
                columns = [pa.array(own), pa.array(np.full(len(own), doc.as_py())), pa.array(sides)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "rep", "side"])

    found = materialize(texts.mapInArrow(keys, "bucket bigint, rep bigint, side tinyint"))
    met = found.groupBy("bucket").agg(F.count("*").alias("n"), F.min("side").alias("lo"), F.max("side").alias("hi"))
    return found.join(met.where("n > 1 AND (lo = 2 OR lo <> hi)").select("bucket"), "bucket", "left_semi").select("bucket", "rep")


def keep_one_per_class(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without their later near duplicates: the smallest doc_id of a class stays.

    Repeated rows of a kept document are reduced to one; rows without a doc_id stay.
    """
    classes = materialize(near_duplicates(docs, threshold))
    removed = classes.where("class_id <> doc_id").select("doc_id")
    repeated = classes.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(removed.distinct(), "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)
