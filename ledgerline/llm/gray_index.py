"""SimHash near duplicates through a hierarchical index in Gray-code order.

A text's fingerprint has one bit per position of its shingle hashes: 1 where most
hashes have a 1.  Similar texts get fingerprints that differ in few bits.

The index sorts the distinct fingerprints by their rank in the Gray code, where
neighbours differ in single bits, and cuts them into leaves of equal size.  A node
keeps the bits that everything below it shares.  Two nodes whose shared bits already
differ in more places than the radius cannot hold a link, so both groups are dropped
at once; the others are opened level by level down to single fingerprints.  Leaves are
cut by position and not by a key, so families of copies never make a large group, and
no link within the radius is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.operators.positions import number_rows
from ledgerline.session import materialize

SHINGLE_WORDS, SEED, RADIUS = 3, 42, 2

#: Fingerprints of a leaf, nodes below an inner node, and fingerprints of the groups within a leaf.
LEAF, FANOUT, GROUP = 1024, 16, 32

_HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer; 0 for a text without a word.

    Words stand between ASCII white space, A-Z count as a-z, and every run of three
    words is a shingle, repeats included; a shorter text is one shingle.
    """
    words = (text or b"").lower().split()  # of bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    width = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    ones = np.zeros(64, np.int64)
    for part in batched(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), _HASHES_AT_ONCE):
        hashes = np.array(part, "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = ones * 2 > len(words) - width + 1
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([simhash(t.as_py()) for t in batch.column(1)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])


def gray_rank(fingerprint: Column) -> Column:
    """The place of a bit pattern in the Gray code.

    Ranks are signed, so the order starts in the middle of the code; the code is a
    cycle, so neighbours stay neighbours.
    """
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(F.shiftrightunsigned(fingerprint, shift))
    return fingerprint


def _close_leaves(leaves: DataFrame, n_leaves: int, radius: int) -> DataFrame:
    """Pairs of leaves (``a`` <= ``b``) whose shared bits differ in ``radius`` places at most."""
    levels = [leaves.select("node", "ones", "zeros")]
    while n_leaves > 1:
        up = levels[-1].groupBy(F.expr(f"node div {FANOUT}").alias("node"))
        levels.append(up.agg(F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros")))
        n_leaves = -(-n_leaves // FANOUT)
    pairs = levels.pop().select(F.col("node").alias("a"), F.col("node").alias("b"))
    for level in reversed(levels):
        left, right = (
            level.select(
                F.expr(f"node div {FANOUT}").alias(side), F.col("node").alias(f"{side}_node"),
                F.col("ones").alias(f"{side}_ones"), F.col("zeros").alias(f"{side}_zeros"),
            )
            for side in "ab"
        )
        differing = "bit_count((a_ones & b_zeros) | (a_zeros & b_ones))"
        pairs = pairs.join(left, "a").join(right, "b").where(f"a_node <= b_node AND {differing} <= {radius}")
        pairs = materialize(pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    return pairs


def _shared_bits(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.bitwise_and.reduce(groups, axis=1), np.bitwise_and.reduce(~groups, axis=1)


def _in_groups(prints: np.ndarray) -> np.ndarray:
    """Fingerprints in rows of ``GROUP``; the last one is repeated to fill its row."""
    return np.pad(prints, (0, -len(prints) % GROUP), "edge").reshape(-1, GROUP)


def links_between(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two leaves which chains within the radius join.

    A family of copies is joined by one link per fingerprint, not by all its pairs.
    """
    x, y = _in_groups(a), _in_groups(b)
    (x1, x0), (y1, y0) = _shared_bits(x), _shared_bits(y)
    near = np.bitwise_count((x1[:, None] & y0) | (x0[:, None] & y1)) <= radius
    prints, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x_place, y_place = _in_groups(place[: len(a)]), _in_groups(place[len(a) :])
    joined = np.arange(len(prints))
    starts, ends = [], []
    for i, j in zip(*np.nonzero(near)):
        p, q = np.nonzero(np.bitwise_count(x[i][:, None] ^ y[j]) <= radius)
        starts.append(x_place[i][p])
        ends.append(y_place[j][q])
    if starts:
        start, end = np.concatenate(starts), np.concatenate(ends)
        while len(start):
            least = np.minimum(joined[start], joined[end])
            np.minimum.at(joined, joined[start], least)
            np.minimum.at(joined, joined[end], least)
            joined = joined[joined]
            apart = joined[start] != joined[end]
            start, end = start[apart], end[apart]
        while (joined != joined[joined]).any():
            joined = joined[joined]
    moved = np.flatnonzero(joined != np.arange(len(prints)))
    return prints[moved], prints[joined[moved]]


def _search(radius: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                found = links_between(*(s.values.to_numpy().view(np.uint64) for s in (a, b)), radius)
                yield pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in found], ["a", "b"])

    return search


def linked_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that join what chains of fingerprints within ``radius`` bits join.

    ``fingerprints`` has one row per distinct ``fingerprint``.
    """
    ranked = number_rows(fingerprints.select("fingerprint", gray_rank(F.col("fingerprint")).alias("rank")), ["rank"], "place")
    leaves = materialize(
        ranked.groupBy(F.expr(f"(place - 1) div {LEAF}").alias("node")).agg(
            F.bit_and("fingerprint").alias("ones"),
            F.bit_and(F.bitwise_not("fingerprint")).alias("zeros"),
            F.collect_list("fingerprint").alias("prints"),  # LEAF at most
        )
    )
    pairs = _close_leaves(leaves, leaves.count(), radius)
    return (
        pairs.join(leaves.select(F.col("node").alias("a"), F.sort_array("prints").alias("of_a")), "a")
        .join(leaves.select(F.col("node").alias("b"), F.sort_array("prints").alias("of_b")), "b")
        .select("of_a", "of_b")
        .mapInArrow(_search(radius), "a bigint, b bigint")
    )


def simhash_components(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached through fingerprints
    which differ in at most ``radius`` bits.  Null and blank texts have fingerprint 0 and
    are linked like any other.  Repeated rows give repeated results; a row without a
    doc_id takes part and gets the component of its fingerprint.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    prints = materialize(texts.mapInArrow(_fingerprints, "doc_id bigint, fingerprint bigint"))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    joined = connected_components(materialize(linked_fingerprints(distinct, radius).distinct()))
    groups = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
