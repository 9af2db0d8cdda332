"""Ledger analytics on Spark: ingest bank statements, validate them, model a
star schema, load it as Parquet tables and answer dashboard reports at scale."""

__version__ = "0.1.0"
