"""Data-quality reports over the clean ledger and the built warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import CREDIT, DEBIT
from ledgerline.operators.joins import checked_broadcast


def _category_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy(F.col("category").alias("category_name")).agg(F.count(F.lit(1)).alias("row_count"))


def unknown_categories(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Clean category names missing from the master, with counts and a case-insensitive match."""
    master_b = checked_broadcast(master.select("category_name"))
    folded = checked_broadcast(
        master.groupBy(F.lower("category_name").alias("_folded")).agg(F.min("category_name").alias("master_match"))
    )
    return (
        _category_counts(clean)
        .join(master_b, "category_name", "left_anti")
        .withColumn("_folded", F.lower("category_name"))
        .join(folded, "_folded", "left")
        .select("category_name", F.col("row_count").cast("bigint"), "master_match")
    )


def category_case_variants(clean: DataFrame) -> DataFrame:
    """Category names that differ only in letter case, grouped by their lower-case form.

    Each group collects distinct names only, so its list is as small as the
    number of spellings of one name.
    """
    return (
        _category_counts(clean)
        .groupBy(F.lower("category_name").alias("folded"))
        .agg(
            F.array_sort(F.collect_list("category_name")).alias("names"),
            F.sum("row_count").cast("bigint").alias("row_count"),
        )
        .filter(F.size("names") >= 2)
    )


def sign_mismatches(clean: DataFrame) -> DataFrame:
    """Clean rows whose amount sign disagrees with their type (positive debits, negative credits)."""
    return clean.filter(
        ((F.col("type") == F.lit(DEBIT)) & (F.col("amount") > F.lit(0)))
        | ((F.col("type") == F.lit(CREDIT)) & (F.col("amount") < F.lit(0)))
    ).select("src_file", "src_line", "type", "amount")


def _duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null key occurs more than once, counted per key and summed."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("v"))
    )


def _count_where(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).cast("bigint").alias("v"))


def _orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Facts with a non-null key absent from the dimension (anti join)."""
    return (
        fact.select(key)
        .filter(F.col(key).isNotNull())
        .join(dim.select(key).distinct(), key, "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint").alias("v"))
    )


def constraint_checks(dim_cat: DataFrame, dim_dt: DataFrame, fact: DataFrame) -> DataFrame:
    """Nine rows of (table_name, check_name, violations) over the three tables.

    Keys, not-null columns and references are checked with aggregates and
    anti joins before anything is written; Parquet tables do not enforce them.
    """
    parts = [
        ("dim_category", "duplicate_key", _duplicate_rows(dim_cat, "category_id")),
        ("dim_category", "null_key", _count_where(dim_cat, F.col("category_id").isNull())),
        (
            "dim_category",
            "null_value",
            _count_where(dim_cat, F.col("category_name").isNull() | F.col("category_type").isNull()),
        ),
        ("dim_date", "duplicate_key", _duplicate_rows(dim_dt, "date_id")),
        ("dim_date", "null_key", _count_where(dim_dt, F.col("date_id").isNull())),
        ("fact_transactions", "duplicate_key", _duplicate_rows(fact, "transaction_id")),
        ("fact_transactions", "null_key", _count_where(fact, F.col("transaction_id").isNull())),
        ("fact_transactions", "unknown_date", _orphans(fact, dim_dt, "date_id")),
        ("fact_transactions", "unknown_category", _orphans(fact, dim_cat, "category_id")),
    ]
    out = None
    for table, check, df in parts:
        row = df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("v").alias("violations"))
        out = row if out is None else out.unionByName(row)
    return out


def load_checks(dim_cat: DataFrame, dim_dt: DataFrame, totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Key, not-null and reference checks of a load, with one pass over the stored facts.

    ``totals`` has the number of facts (``txns``) per date and category name, which
    shows every key the facts refer to.  Transaction ids are marked in bitmaps of
    32,768 ids, so that repeated ones are counted without shuffling the ids.

    Columns: table_name, check_name, violations.
    """
    named = totals.groupBy("date_id", "category_name").agg(F.sum("txns").alias("txns"))
    ids = facts.groupBy(F.bitmap_bucket_number("transaction_id").alias("_block")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("transaction_id"))).alias("_ids"),
    )
    n = F.coalesce(F.sum("txns"), F.lit(0)).cast("bigint").alias("v")
    repeated = F.coalesce(F.sum(F.when(F.col("_block").isNull(), F.lit(0)).otherwise(F.col("_n") - F.col("_ids"))), F.lit(0))
    missing = F.coalesce(F.sum(F.when(F.col("_block").isNull(), F.col("_n"))), F.lit(0))
    found = ids.agg(repeated.cast("bigint").alias("repeated"), missing.cast("bigint").alias("missing"))
    fact_keys = F.inline(F.array(*[
        F.struct(F.lit("fact_transactions").alias("table_name"), F.lit(check).alias("check_name"), F.col(c).alias("violations"))
        for check, c in (("duplicate_key", "repeated"), ("null_key", "missing"))
    ]))
    parts = [
        ("dim_category", "duplicate_key", _duplicate_rows(dim_cat, "category_id")),
        ("dim_category", "duplicate_name", _duplicate_rows(dim_cat, "category_name")),
        ("dim_category", "null_value", _count_where(dim_cat, F.greatest(*[F.col(c).isNull() for c in dim_cat.columns]))),
        ("dim_date", "duplicate_key", _duplicate_rows(dim_dt, "date_id")),
        ("dim_date", "null_key", _count_where(dim_dt, F.col("date_id").isNull())),
        ("fact_transactions", "unknown_date", named.join(dim_dt, "date_id", "left_anti").agg(n)),
        ("fact_transactions", "unknown_category", named.join(dim_cat, "category_name", "left_anti").agg(n)),
    ]
    out = found.select(fact_keys)
    for table, check, df in parts:
        out = out.unionByName(df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.col("v").alias("violations")))
    return out


class ConstraintViolation(ValueError):
    """Raised when a warehouse table would break a key, not-null or reference rule."""


def assert_constraints(checks: DataFrame) -> None:
    """Raise ``ConstraintViolation`` listing every check with violations (nine rows at most)."""
    failing = [r for r in checks.filter(F.col("violations") > 0).collect()]
    if failing:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.violations}" for r in failing)
        raise ConstraintViolation(f"warehouse constraints violated: {detail}")
