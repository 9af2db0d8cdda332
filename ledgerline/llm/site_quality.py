"""Document quality from a text classifier and the record of the document's site.

A logistic regression over the shape of the text gives each document's own
evidence.  Sites add what is known about their other documents: the mean quality of
every host and of every path on it, each shrunk towards the level above.  A host
with few documents stays near the global mean, a path near its host; how strongly
is estimated from how much hosts (and paths) really differ.  Both meet on the log-odds scale: the
document's evidence moves the expectation that its site sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.labels import MAX_LABELLED, labelled_sample
from ledgerline.llm.words import WordTable
from ledgerline.session import materialize

FEATURES = (
    "log_words", "word_length", "capitals", "signs", "loose_signs", "repeats",
    "distinct", "has_capitals", "has_signs", "has_loose_signs", "has_repeats",
)

#: Bounds of the strength with which a site is drawn to the level above, in documents.
WEAKEST, STRONGEST = 5.0, 1000.0


def _describe(token: str) -> tuple[float, ...]:
    """Length, all capitals, several signs, neither letter nor digit, a number that tells words apart."""
    letters = len(token) if token.isalnum() else sum(map(str.isalnum, token))
    return len(token), letters > 1 and token.isupper(), len(token) - letters > 1, letters == 0, crc32(token.encode())


def text_shape(text: str | None, table: WordTable) -> list[float]:
    """The features of a text; zeros for a null or empty one."""
    tokens = (text or "").split()
    if not tokens:
        return [0.0] * len(FEATURES)
    rows, n = table.rows(tokens), len(tokens)
    capitals, signs, loose = rows[:, 1:4].sum(axis=0) / n
    repeats = float((rows[1:, 4] == rows[:-1, 4]).mean()) if n > 1 else 0.0
    distinct = len(set(tokens)) / n**0.9
    high = [float(np.sqrt(x)) for x in (capitals, signs, loose, repeats)]
    return [float(np.log1p(n)), float(rows[:, 0].mean()), capitals, signs, loose, repeats, distinct, *high]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = WordTable(_describe, 5, np.float64)
    for batch in batches:
        rows = np.array([text_shape(t, table) for t in batch.column("text").to_pylist()]).reshape(-1, len(FEATURES))
        columns = [batch.column(c) for c in ("doc_id", "host", "path")]
        names = ["doc_id", "host", "path", *FEATURES]
        yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, pa.float64()) for c in rows.T)], names)


def log_odds(p: Column) -> Column:
    safe = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(safe / (1 - safe))


def strength(level: DataFrame, above: str) -> float:
    """How many documents' worth a level's mean is drawn to the one above, by the method of moments.

    ``level`` has ``n`` documents and the sum ``good`` of their probabilities per site.
    The less the means of sites differ beyond what chance explains, the stronger.
    """
    mean = F.col("good") / F.col("n")
    r = level.where("n > 1").agg(
        F.sum(F.col("n") * (mean - F.col(above)) ** 2).alias("spread"),
        F.sum(F.col(above) * (1 - F.col(above))).alias("chance"),
        F.sum(F.col("n") * F.col(above) * (1 - F.col(above))).alias("unit"),
    ).first()
    if not r["unit"]:
        return WEAKEST
    extra = max(0.0, (r["spread"] - r["chance"]) / r["unit"])
    return STRONGEST if extra <= 1 / STRONGEST else max(WEAKEST, min(STRONGEST, 1 / extra - 1))


def quality_scores(
    docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", label: str = "quality", most: int = MAX_LABELLED
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_score``, ``site_score`` and ``score``, all from 0 to 1.

    ``host`` and ``path`` name the columns with a document's site and its part of the
    site; null is a value like any other.  Learns from about ``most`` rows of
    ``labels``.  Null and empty texts are scored like others, as texts without words.
    Without labels of both kinds every ``text_score`` is the share of good labels, or 1
    without any.  Repeated rows give repeated results; other columns are ignored.
    """
    docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col(host).cast("string").alias("host"),
        F.col(path).cast("string").alias("path"),
        "text",
    )
    schema = "doc_id bigint, host string, path string, " + ", ".join(f"{f} double" for f in FEATURES)
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        materialize(docs.mapInArrow(_features, schema))
    )
    # Bounded by ``most`` rows of an id, a label and a mark.
    known = materialize(features.join(F.broadcast(labelled_sample(labels, label, most)), "doc_id").select("features", "label"))
    kinds = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    base = kinds.get(1.0, 0) / sum(kinds.values()) if kinds else 1.0
    if len(kinds) == 2:
        model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=60).fit(known)
        text_score = vector_to_array("probability")[1]
        scored = model.transform(features).select("doc_id", "host", "path", text_score.alias("text_score"))
    else:
        scored = features.select("doc_id", "host", "path", F.lit(base).alias("text_score"))
    scored = materialize(scored)

    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_score").alias("good")))
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    hosts = hosts.withColumn("all", F.lit(total if total is not None else base))
    host_pull = strength(hosts, "all")
    hosts = hosts.select(
        F.col("host").alias("h"),
        F.col("n").alias("host_n"),
        F.col("good").alias("host_good"),
        "all",
        ((F.col("good") + host_pull * F.col("all")) / (F.col("n") + host_pull)).alias("host_score"),
    )
    paths = materialize(paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h"))
    path_pull = strength(paths, "host_score")
    paths = paths.withColumnsRenamed({"host": "h", "path": "p"})
    joined = scored.join(paths, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    # What the site's other documents say: a document's own score counts once, as its text's.
    own = F.col("text_score")
    host_score = (F.col("host_good") - own + host_pull * F.col("all")) / (F.col("host_n") - 1 + host_pull)
    site_score = (F.col("good") - own + path_pull * host_score) / (F.col("n") - 1 + path_pull)
    joined = joined.select("doc_id", "text_score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), site_score)).alias("site_score"))
    odds = log_odds(F.col("text_score")) - log_odds(F.lit(base)) + log_odds(F.col("site_score"))
    return joined.select("doc_id", "text_score", "site_score", (1 / (1 + F.exp(-odds))).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **columns: str) -> DataFrame:
    """The documents whose quality score reaches the threshold; rows without a doc_id stay."""
    rejected = quality_scores(docs, labels, **columns).where(F.col("score") < threshold).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
