"""The operators applied to whole tables of a folder, each as a function of (spark, tables folder).

Tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    gray_index,
    licenses,
    line_repeats,
    merkle,
    near_duplicates,
    site_quality,
    token_files,
    token_lengths,
    toxicity,
    weak_rules,
    whitening,
    word_bpe,
)
from ledgerline.session import scratch_path
from ledgerline.sources.tables import read_table

BYTE_LEVEL, WORD_BASED = "byte_bpe_50k.json", "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the third of documents held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    learned = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), learned)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the place and similarity of the match."""
    return decontamination.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and the record of its source and language section."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return site_quality.quality_scores(documents, labels).withColumn("kept", F.col("score") >= 0.5)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, read these back and describe each document's ids."""
    folder = scratch_path(spark, "token-files")
    manifest = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), folder, tokenizer_file(BYTE_LEVEL), end_id=0
    )
    return token_files.read_token_files(manifest, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_repeats.remove_repeated_lines(read_table(spark, tables_dir, "documents"))


def context_length_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, tokens and truncated tokens for every encoded length that occurs."""
    documents = read_table(spark, tables_dir, "documents")
    return token_lengths.context_totals(token_lengths.length_histogram(documents, tokenizer_file(BYTE_LEVEL)))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    verdicts = weak_rules.quality_verdicts(read_table(spark, tables_dir, "documents"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good"
    )


def _digests(coded: pa.RecordBatch) -> pa.RecordBatch:
    """Number of ids and digests of ids and decoded text, for the rows of ``word_bpe.encode_and_decode``."""
    ids = coded.column("ids")
    listed = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string())), " ")
    ids_sha, decoded_sha = (
        pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in texts], pa.string()) for texts in (listed, coded.column("decoded"))
    )
    columns = [coded.column("doc_id"), pc.list_value_length(ids).cast(pa.int64()), ids_sha, decoded_sha]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return word_bpe.encode_and_decode(
        read_table(spark, tables_dir, "documents"),
        tokenizer_file(WORD_BASED),
        summary=_digests,
        schema="doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, by plain phrases and by notices."""
    return licenses.licence_labels(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest document linked to it."""
    found = gray_index.simhash_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def manifest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A manifest of all documents, and whether each still matches it after some texts lost their capitals.

    The changed copy is made for the audit: documents whose checksum of the doc_id is
    divisible by 5 have A-Z in lower case.
    """
    documents = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = documents.select(
        "doc_id",
        "source",
        merkle.leaf_hash([*fields, F.col("text")]).alias("leaf"),
        F.when(picked, merkle.leaf_hash([*fields, changed])).alias("changed_leaf"),
    )
    proved = merkle.merkle_manifest(rows)
    folded = merkle.fold(F.coalesce("changed_leaf", "leaf"), F.col("steps"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(merkle.siblings(F.col("steps")).cast("binary"), 256).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first eight principal components, scaled to variance 1.

    Entries are taken in steps of 1/1024 above -100000, so that all sums are exact.
    """
    table = read_table(spark, tables_dir, "embeddings").withColumn("vector", F.col("embedding").cast("array<double>"))
    steps = F.transform("vector", lambda c: F.floor(c * 1024) + 100_000)
    vectors = table.where(whitening.finite(F.col("vector"))).select("vec_id", steps.alias("vector"))
    fitted = whitening.fit_whitening(vectors, components=8)
    sums = F.array(*[F.lit(int(s)) for s in fitted.sums]).cast("array<bigint>")
    apart = F.zip_with("vector", sums, lambda x, s: x * F.lit(fitted.n).cast("bigint") - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d)
    shares = [float(v / fitted.total_variance) if fitted.total_variance else None for v in fitted.variances]
    explained = F.element_at(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component")) if shares else F.lit(None)
    return whitening.whiten(vectors.withColumn("deviation", deviation), fitted).select(
        "vec_id",
        "component",
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained.cast("double").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
