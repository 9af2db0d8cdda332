"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The words that mark toxic texts are learned from labelled documents: words and
word stems that occur in toxic documents far more often than chance allows.  The
features are how many of them a text has and how densely, how near they stand to
words for "you", and its rates of capitals, punctuation and obfuscated words
(``id1ot``, ``st*pid``), which are also looked up in their plain spelling.  Trees
fitted on the features give a margin, and isotonic regression on documents that
neither the words nor the trees were fitted on turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labels import MAX_LABELLED, labelled_sample
from ledgerline.llm.words import WORD, WordTable
from ledgerline.session import materialize

FEATURES = (
    "log_hits", "total_weight", "hit_density", "top_weight", "log_hidden_hits",
    "second_person", "nearness", "capitals", "punctuation", "obfuscated", "log_words",
)

#: Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)

#: Characters that stand for letters in obfuscated words, and those letters.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

#: Signs around words that hide nothing.
EDGES = ".,;:!?\"'()"

STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_TERMS = 1000

_HIDDEN = re.compile(r"[^\W\d_][\d@$*!#_.\-]+[^\W\d_]")


def _terms(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] for w in words for n in STEM_LENGTHS if len(w) > n}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def counted() -> pa.RecordBatch:
        terms = list(counts[0] | counts[1])
        columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)]
        for c in counts:
            c.clear()
        return pa.RecordBatch.from_arrays(columns, ["term", "clean", "toxic"])

    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
            counts[int(label)].update(_terms(text))
        if sum(map(len, counts)) > 500_000:
            yield counted()
    yield counted()


def learn_terms(labelled: DataFrame, min_evidence: float = 12.0) -> dict[str, float]:
    """Words and stems that mark toxic texts, with their log-odds.

    ``labelled`` has ``text`` and ``label``.  A term's evidence is the log-likelihood
    gain of its own toxic share over the common one, so rare terms need a clean record.
    At most ``MAX_TERMS`` terms with the most evidence are returned.
    """
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    clean, toxic = totals.get(0.0, 0), totals.get(1.0, 0)
    if not clean or not toxic:
        return {}
    rate, n = toxic / (clean + toxic), F.col("toxic") + F.col("clean")
    gain = F.when(F.col("toxic") > 0, F.col("toxic") * F.log(F.col("toxic") / n / rate)).otherwise(0.0) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / n / (1 - rate))
    ).otherwise(0.0)
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (
        labelled.select("text", "label")
        .mapInArrow(_count_terms, "term string, clean bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select("term", gain.alias("evidence"), odds.alias("weight"))
        .where(F.col("evidence") >= min_evidence)
        .where("weight >= 2.0")
        .orderBy(F.desc("evidence"), "term")
        .limit(MAX_TERMS)
    )
    return {r["term"]: r["weight"] for r in found.collect()}


def _describe(terms: dict[str, float]):
    def weight(word: str) -> float:
        return max(terms.get(word, 0.0), *(terms.get(word[:n], 0.0) for n in STEM_LENGTHS))

    def describe(token: str) -> tuple[float, ...]:
        """Weight, hidden weight, word for "you", capitals, punctuation marks, obfuscated."""
        lower = token.lower()
        word = lower.strip(EDGES)
        hidden, obfuscated, words = 0.0, False, [word]
        if not word.isalpha():
            words, obfuscated = WORD.findall(lower), bool(_HIDDEN.search(word))
        found = max(map(weight, words), default=0.0)
        if obfuscated and not found:
            hidden = weight("".join(WORD.findall(word.translate(LOOKALIKES))))
        signs = len(token) - len(word) if word.isalpha() else sum(not c.isalnum() for c in token)
        you = not SECOND_PERSON.isdisjoint(words)
        return found, hidden, you, token.isupper() and len(token) > 1, signs, obfuscated

    return describe


def _features(terms: dict[str, float]):
    def text_features(text: str | None, table: WordTable) -> list[float]:
        tokens = (text or "").split()
        if not tokens:
            return [0.0] * len(FEATURES)
        rows = table.rows(tokens)
        n, sums = len(tokens), (rows > 0).sum(axis=0)
        weights = np.maximum(rows[:, 0], rows[:, 1])
        hits, you = np.flatnonzero(weights), np.flatnonzero(rows[:, 2])
        nearness = 0.0
        if len(hits) and len(you):
            after = np.minimum(np.searchsorted(you, hits), len(you) - 1)
            gaps = np.minimum(abs(you[after] - hits), abs(you[np.maximum(after - 1, 0)] - hits))
            nearness = 1.0 / (1.0 + float(gaps.min()))
        return [
            float(np.log1p(len(hits))), float(weights.sum()), len(hits) / n, float(weights.max()), float(np.log1p(sums[1])),
            sums[2] / n, nearness, sums[3] / n, float(rows[:, 4].sum()) / n, sums[5] / n, float(np.log1p(n)),
        ]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_describe(terms), 6, np.float32)
        for batch in batches:
            rows = np.array([text_features(t, table) for t in batch.column(1).to_pylist()]).reshape(-1, len(FEATURES))
            columns = [batch.column(0), *(pa.array(c, pa.float64()) for c in rows.T)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *FEATURES])

    return compute


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MAX_LABELLED) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, the probability that it is toxic.

    Learns from about ``most`` rows of ``labels`` (``doc_id`` and the 0/1 ``label``).
    Null and empty texts are scored like any text without a sign of toxicity.  Without
    labels of both kinds, every score is the share of toxic labels, or 0 without any.
    Repeated rows give repeated results; a null doc_id stays null; other columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Bounded by ``most`` rows of an id, a label and a mark.
    sample = F.broadcast(materialize(labelled_sample(labels, label, most)))
    terms = learn_terms(docs.join(sample.where("NOT calibrates"), "doc_id"))
    features = materialize(docs.mapInArrow(_features(terms), "doc_id bigint, " + ", ".join(f"{f} double" for f in FEATURES)))
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features.join(sample, "doc_id"))
    known = materialize(known.select("features", "label", "calibrates").repartition(4))
    kinds = {(r["calibrates"], r["label"]): r["count"] for r in known.groupBy("calibrates", "label").count().collect()}
    if not kinds.get((False, 0.0)) or not kinds.get((False, 1.0)):
        toxic = sum(n for (_, y), n in kinds.items() if y == 1.0)
        return features.select("doc_id", F.lit(toxic / max(1, sum(kinds.values()))).alias("score"))
    trees = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.3, seed=7, labelCol="label").fit(known.where("NOT calibrates"))

    def margin(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("margin", vector_to_array("probability")[1]).drop("prediction")

    marked = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    if not kinds.get((True, 0.0)) or not kinds.get((True, 1.0)):
        return margin(marked).select("doc_id", F.col("margin").alias("score"))
    steps = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margin(known.where("calibrates")))
    scored = steps.transform(margin(marked))
    return scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
