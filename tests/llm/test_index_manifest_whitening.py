"""SimHash groups, Merkle manifests and whitening against plain calculations on small tables."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import gray_index, merkle, whitening

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, extra string"

#: Texts made up for the tests: empty, blank, signs only, white space of all kinds, very long.
ODD_TEXTS = [None, "", " \t\n", "...", "a", "a B", "a b", "x  y\t z \n\n q", "\x1c a\x85b　c\x0bd", "É é ß 中文 字", "the " * 30_000]


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest key that chains of near fingerprints reach, by comparing all pairs."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice((3, 40, 200)))]
        for changes in (0, 0, 1, 2, 5):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i + 1, t, "en", "s", 1, "x") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in gray_index.simhash_components(docs).collect()}
    expected = {i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == expected
    assert {k: r.component_id for k, r in found.items()} == plain_components(expected, 2)


def test_index_loses_no_link_of_a_large_family(spark, monkeypatch):
    # Small leaves, so that a few hundred fingerprints fill several levels.
    monkeypatch.setattr(gray_index, "LEAF", 8)
    monkeypatch.setattr(gray_index, "FANOUT", 3)
    rng = random.Random(9)
    base = rng.getrandbits(64)
    prints = {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 2, 3, 4) for _ in range(60)}
    prints |= {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    signed = {p - 2**64 if p >> 63 else p: p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint bigint")
    links = [(r.a, r.b) for r in gray_index.linked_fingerprints(table).collect()]
    joined = {s: s for s in signed}
    for _ in range(len(signed)):
        before = dict(joined)
        for a, b in links:
            joined[a] = joined[b] = min(joined[a], joined[b])
        if joined == before:
            break
    assert joined == plain_components(signed, 2)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root of a list of digests, and per leaf its siblings from the leaf's run upwards."""
    proofs, spans, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(level) > 1:
        runs = [range(k, min(k + 16, len(level))) for k in range(0, len(level), 16)]
        for run in runs:
            for node in run:
                for leaf in spans[node]:
                    proofs[leaf] += [level[other] for other in run if other != node]
        spans = [[leaf for node in run for leaf in spans[node]] for run in runs]
        level = [sha("".join(level[node] for node in run)) for run in runs]
    return level[0], proofs


def test_manifest_matches_plain_hashing(spark):
    rng = random.Random(1)
    sizes = {None: 3, "one": 1, "zwölf": 16, "Many": 300, "seventeen": 17, **{f"s{k:02}": 1 for k in range(15)}}
    texts = [*ODD_TEXTS, "repeated", "repeated"]
    rows = [(source, rng.choice(texts)) for source, n in sizes.items() for _ in range(n)]
    rows = [(i, t, None if i % 5 else "en", s, None if t is None else len(t), "x") for i, (s, t) in enumerate(rows)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    leaf = merkle.leaf_hash([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("leaf")
    proved = merkle.merkle_manifest(docs.select("doc_id", "source", leaf))
    wrong = merkle.fold(F.sha2(F.lit(b"another text"), 256), F.col("steps"))
    found = proved.select("*", merkle.siblings(F.col("steps")).alias("proof"), merkle.fold(F.col("leaf"), F.col("steps")).alias("folded"), wrong.alias("wrong"))

    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for doc, text, lang, source, n, _ in rows:
        groups.setdefault(source, []).append((doc, sha("".join(map(written, (doc, source, lang, n, text))))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([d for _, d in groups[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    expected = {}
    for place, s in enumerate(names):
        for (doc, digest), own in zip(groups[s], trees[s][1], strict=True):
            expected[doc] = (digest, trees[s][0], root, "".join(own + above[place]))
    result = found.collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in result} == expected
    assert len(result) == len(rows) and all(r.folded == root != r.wrong for r in result)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_manifest_of_few_rows(spark, n):
    # Rows made up for the test: no doc_id, equal rows.
    rows = spark.createDataFrame([(None, None, sha("same"))] * n, "doc_id bigint, source string, leaf string")
    found = merkle.merkle_manifest(rows).select("*", merkle.fold(F.col("leaf"), F.col("steps")).alias("folded")).collect()
    root = sha("same") if n == 1 else sha(sha("same") * n)
    assert [(r.subroot, r.root, r.folded) for r in found] == [(root, root, root)] * n


def test_whitening_matches_the_covariance(spark):
    rng = np.random.default_rng(4)
    spread = rng.standard_normal((40, 40)) * np.geomspace(300, 3, 40)
    table = np.floor(rng.standard_normal((3000, 40)) @ spread).astype(int) + 100_000
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(table)], "vec_id bigint, vector array<bigint>")
    fitted = whitening.fit_whitening(vectors, components=8)
    centred = table - table.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(table))
    variances, directions = variances[::-1][:8], directions[:, ::-1][:, :8]
    assert np.allclose(fitted.variances, variances, rtol=1e-10)
    assert np.isclose(fitted.total_variance, centred.var(axis=0).sum()) and fitted.identity_error < 1e-9
    found = np.zeros((3000, 8))
    for r in whitening.whiten(vectors, fitted).collect():
        found[r.vec_id, r.component - 1] = r.whitened
    expected = centred @ directions / np.sqrt(variances)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    assert np.allclose(found.T @ found / 3000, np.eye(8), atol=1e-9)


def test_whitening_of_odd_vectors(spark):
    # Vectors made up for the test: missing, broken, all alike, in one line.
    rows = [(1, None), (2, [1.0, None]), (3, [float("nan"), 0.0]), (4, [float("inf"), 0.0]), (5, [1.0, 2.0]), (6, [3.0, 4.0]), (7, []), (8, [9.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").where(whitening.finite(F.col("vector")))
    vectors = table.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    line = whitening.whiten(vectors, whitening.fit_whitening(vectors)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in line] == [(5, 1), (5, 2), (6, 1), (6, 2)]
    assert np.isclose(abs(line[0].whitened), 1) and line[0].whitened == -line[2].whitened and line[1].whitened is None
    alike = vectors.where("vec_id = 5")
    assert [r.whitened for r in whitening.whiten(alike, whitening.fit_whitening(alike)).collect()] == [None, None]
    nothing = vectors.where("vec_id < 0")
    assert whitening.whiten(nothing, whitening.fit_whitening(nothing)).count() == 0
