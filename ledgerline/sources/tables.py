"""Readers for the ledger's input tables stored as Parquet.

Each reader selects the declared columns by name, so the Parquet scan reads
only those columns and later filters are pushed into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import DEFAULT_CATEGORY_MASTER


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger_raw(spark: SparkSession, tables_dir: str, table: str = "ledger_raw") -> DataFrame:
    """Statement lines as text: one row per delivered CSV data line."""
    df = read_table(spark, tables_dir, table)
    cols = [
        F.col("src_file").cast("string").alias("src_file"),
        F.col("src_line").cast("bigint").alias("src_line"),
    ]
    for name in ("date", "description", "category", "amount", "type", "note"):
        cols.append(
            (F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")).alias(name)
        )
    return df.select(*cols)


def read_ledger_files(spark: SparkSession, tables_dir: str, table: str = "ledger_files") -> DataFrame:
    """One row per statement file: name, arrival time and raw header line."""
    df = read_table(spark, tables_dir, table)
    return df.select(
        F.col("src_file").cast("string").alias("src_file"),
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.col("header").cast("string").alias("header"),
    )


def read_category_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known categories and their type (income or expense)."""
    return read_table(spark, tables_dir, "category_master").select(
        F.col("category_name").cast("string").alias("category_name"),
        F.col("category_type").cast("string").alias("category_type"),
    )


def default_category_master(spark: SparkSession) -> DataFrame:
    """The built-in ten-row master, for callers without a master table."""
    return spark.createDataFrame(list(DEFAULT_CATEGORY_MASTER), "category_name string, category_type string")


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard report requests: range, category list and statement choices."""
    df = read_table(spark, tables_dir, "report_requests")
    return df.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        F.col("categories").cast("array<string>").alias("categories"),
        F.col("category_choice").cast("string").alias("category_choice"),
        F.col("type_choice").cast("string").alias("type_choice"),
    )
