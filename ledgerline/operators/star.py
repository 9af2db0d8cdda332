"""Dimensional model: category and date dimensions, transaction ids and facts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_name, weekday_name, year_month
from ledgerline.operators.joins import broadcast_limit, checked_broadcast
from ledgerline.operators.positions import number_rows
from ledgerline.session import materialize


def category_classification(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Each distinct clean category with the master's type, or expense when unlisted.

    Matching is exact and case-sensitive.  The master is a small, fixed table
    and is broadcast after a size check.
    """
    names = clean.select(F.col("category").alias("category_name")).distinct()
    return (
        names.join(checked_broadcast(master), "category_name", "left")
        .select("category_name", F.coalesce("category_type", F.lit("expense")).alias("category_type"))
    )


def dim_category(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct clean categories numbered 1..K in code-point order, classified.

    Spark orders strings by their UTF-8 bytes, which is code-point order, so
    capitals sort before lower case.  A dimension under the broadcast limit is
    numbered by one ordered window; a larger one by range partitioning.
    """
    classified = category_classification(clean, master)
    numbered = number_rows(
        classified, ["category_name"], "category_id", id_type="int", small_rows=broadcast_limit(clean)
    )
    return numbered.select("category_id", "category_name", "category_type")


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per distinct clean date with calendar attributes; no gaps filled."""
    d = F.col("date_id")
    return (
        clean.select(F.col("date").alias("date_id"))
        .filter(d.isNotNull())
        .distinct()
        .select(
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            month_name(d).alias("month_name"),
            F.quarter(d).alias("quarter"),
            F.dayofmonth(d).alias("day"),
            weekday_name(d).alias("weekday"),
        )
    )


def number_transactions(clean_with_arrival: DataFrame) -> DataFrame:
    """Clean rows with ``transaction_id``: files by arrival then name, lines by number."""
    return number_rows(
        clean_with_arrival,
        ["received_at", "src_file", "src_line"],
        "transaction_id",
    )


def fact_transactions(numbered: DataFrame, dim_cat: DataFrame) -> DataFrame:
    """One fact per numbered clean row: keys, unsigned amount, type from the line.

    The category dimension is one row per distinct name; it is broadcast
    after a size check, otherwise joined by shuffle.
    """
    return numbered.join(
        checked_broadcast(dim_cat.select("category_id", F.col("category_name").alias("category"))),
        "category",
        "left",
    ).select(
        "transaction_id",
        F.col("date").alias("date_id"),
        "category_id",
        "description",
        F.abs("amount").cast("decimal(12,2)").alias("amount"),
        F.col("type").alias("transaction_type"),
    )


def ledger_facts(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Clean rows as the reports read facts, without positional ids.

    Each fact carries its clean row's date, description (where ``clean`` has it),
    unsigned amount and type, and its category's name and classification, so totals, shares and
    percentiles computed from these rows equal those computed from the stored
    fact table joined to its category dimension.  Reports that do not show
    ids skip the numbering and the dimension build altogether.  The master is
    unique by name, so the left join keeps one row per clean row.
    """
    types = checked_broadcast(master.select(F.col("category_name").alias("category"), "category_type"))
    return clean.join(types, "category", "left").select(
        F.col("date").alias("date_id"),
        F.col("category").alias("category_name"),
        F.coalesce("category_type", F.lit("expense")).alias("category_type"),
        *(["description"] if "description" in clean.columns else []),
        F.abs("amount").cast("decimal(12,2)").alias("amount"),
        F.col("type").alias("transaction_type"),
    )


def stored_facts(numbered: DataFrame) -> DataFrame:
    """Numbered clean rows as the warehouse stores them; columns it doesn't store stay for counting."""
    return numbered.select(
        "transaction_id",
        F.col("date").alias("date_id"),
        F.col("category").alias("category_name"),
        "description",
        F.abs("amount").cast("decimal(12,2)").alias("amount"),
        F.col("type").alias("transaction_type"),
        "src_file",
        "src_line",
        year_month("date").alias("ym"),
        *(c for c in ("no_category", "no_note") if c in numbered.columns),
    )


def fact_with_category_names(fact: DataFrame, dim_cat: DataFrame) -> DataFrame:
    """Facts with their category's name and type, the join every category report reads."""
    return fact.join(checked_broadcast(dim_cat), "category_id", "inner").select(
        "transaction_id",
        "date_id",
        "category_name",
        "category_type",
        "description",
        "amount",
        "transaction_type",
    )


@dataclass
class StarSchema:
    """The three warehouse tables built from one clean ledger."""

    dim_category: DataFrame
    dim_date: DataFrame
    fact_transactions: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_category": self.dim_category,
            "dim_date": self.dim_date,
            "fact_transactions": self.fact_transactions,
        }


def star_schema(clean: DataFrame, master: DataFrame, materialized: bool = False) -> StarSchema:
    """Build all three tables over one materialized clean ledger.

    The clean ledger is written to the checkpoint folder once, so statement
    lines are parsed and validated only once; both dimensions and the facts read that
    copy.  Rows are numbered unless they have a ``transaction_id`` already.  Pass
    ``materialized=True`` when the input is already a cheap read of stored rows.
    """
    clean = clean if materialized else materialize(clean)
    numbered = clean if "transaction_id" in clean.columns else number_transactions(clean)
    cats = dim_category(clean, master)
    return StarSchema(cats, dim_date(clean), fact_transactions(numbered, cats))
