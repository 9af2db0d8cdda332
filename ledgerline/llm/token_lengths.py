"""Exact token counts of a corpus for every context length, from one length histogram.

Documents are encoded once and counted by length.  Sums from the long end of the
histogram then answer, for any limit, how many documents are longer, how many
tokens they hold and what truncating them would leave, without looking at a
document again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.piece_encoder import piece_encoder


def _lengths(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        for batch in batches:
            lengths = [len(ids) // 4 for ids in encoder.encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return count


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``n_tokens`` and ``n_docs``: how many documents encode to each length.

    Null and empty texts have length 0; repeated rows all count.
    """
    return docs.select("text").mapInArrow(_lengths(tokenizer_file), "n_tokens bigint").groupBy("n_tokens").agg(
        F.count("*").alias("n_docs")
    )


def context_totals(histogram: DataFrame) -> DataFrame:
    """The histogram with the answers for a context limit equal to each length.

    ``docs_longer`` and ``tokens_longer`` describe the documents over the limit,
    ``tokens_truncated`` is what all documents hold when cut to the limit, and
    ``quantile`` is the share of documents within it.  The last row has the totals.
    An empty table has no rows.  The histogram has one row per distinct length, so
    its running sums fit in one task whatever the number of documents.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (
        histogram.withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .withColumn("all_docs", F.sum("n_docs").over(everything))
        .withColumn("all_tokens", F.sum(tokens).over(everything))
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_truncated"),
            ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("quantile"),
        )
    )


def totals_for_limits(totals: DataFrame, limits: list[int]) -> DataFrame:
    """``context_totals`` for any limits: one row per limit, also between the lengths that occur.

    ``docs_longer``, ``tokens_longer`` and ``tokens_truncated`` as there; no rows for an
    empty table.
    """
    asked = totals.select(F.explode(F.array(*[F.lit(x).cast("bigint") for x in limits])).alias("context"), "*")
    tokens, over = F.col("n_tokens") * F.col("n_docs"), F.col("n_tokens") > F.col("context")
    return asked.groupBy("context").agg(
        F.sum(F.when(over, F.col("n_docs")).otherwise(0)).alias("docs_longer"),
        F.sum(F.when(over, tokens).otherwise(0)).alias("tokens_longer"),
        F.sum(F.least("n_tokens", "context") * F.col("n_docs")).alias("tokens_truncated"),
    )
