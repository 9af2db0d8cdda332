"""Labelled rows for the classifiers, bounded and split in a repeatable way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most.
MAX_LABELLED = 20_000


def share(key: str, salt: str) -> Column:
    """A number in [0, 1) that depends only on the key and the salt."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(key)), F.lit(1_000_000)) / 1_000_000


def labelled_sample(labels: DataFrame, label: str, most: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``label`` (0.0 or 1.0) and ``calibrates`` of about ``most`` labelled documents.

    Documents are drawn by a hash of their id.  A quarter of them, drawn by another
    hash, are marked to calibrate what is fitted on the others.  Null ids and labels
    are left out, and of several labels of a document the largest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(label).cast("double")).alias("label")
    )
    n = known.count()
    return known.where(share("doc_id", "drawn") < min(1.0, most / max(n, 1))).withColumn(
        "calibrates", share("doc_id", "calibrates") < 0.25
    )
