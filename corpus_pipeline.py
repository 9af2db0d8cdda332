"""From raw documents to a clean training corpus, in stages that each store their result.

``run(spark, tables_dir)`` applies the stages to the table ``documents`` in order.
Every stage takes all documents that the one before kept and returns documents with
the same columns; the last one returns their token ids and decoded text.  Stages are
stored as Parquet under ``spark.checkpoint.dir``, so none is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, line_repeats, near_duplicates, queries, site_quality, word_bpe
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return site_quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; documents left without text go."""
    cleaned = line_repeats.remove_repeated_lines(docs)
    emptied = "n_removed > 0 AND btrim(text, ' \\t\\n\\r') = ''"
    return cleaned.where(f"NOT coalesce({emptied}, false)").selectExpr(
        *(f"cast(char_length(text) AS bigint) AS {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_class(docs).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark_items(docs, read_table(spark, tables_dir, "benchmark")).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them."""
    return word_bpe.encode_and_decode(docs, queries.tokenizer_file(queries.WORD_BASED))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("token encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents`` and return what the last one made."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
