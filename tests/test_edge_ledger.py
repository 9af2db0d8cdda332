"""A seven-line statement with known answers, read through the CSV reader.

The statement covers what clean sample data misses: header case and an extra
column, padding, doubled quotes, a repeated line, an unpadded date, a refund,
a positive debit, a debit in Income, a month with only a null-amount debit and
a lower-case category.  The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import ingest, merchants

EDGE_CSV = """Date,Description,Category,Amount,Type,note
2024-01-31, Payroll ,Income,1000.50,CREDIT,x
2024-01-31,"Cafe ""Uno"", downtown",Food,-20.50,debit,
2024-01-31,"Cafe ""Uno"", downtown",Food,-20.50,debit,
2024-3-1,Refund,Shopping,15,credit,
2024-03-01,Unsigned debit,Kid's Club,41.50, Debit ,
2024-03-02,Clawback,Income,-100,debit,
2025-01-15,No amount,food,,debit,
"""


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_bad_lines_reject_the_file(spark):
    # Made-up faulty lines, one per kind of fault.
    raw = spark.createDataFrame(
        [
            ("bad.csv", 2, "2024-02-30", "x", "Food", "-1", "debit", None),
            ("bad.csv", 3, "05/01/2024", "x", "Food", "-1", "debit", None),
            ("bad.csv", 4, "2024-01-05 10:00", "x", "Food", "-1", "debit", None),
            ("bad.csv", 5, "2024-01-05", "x", "Food", "abc", "debit", None),
            ("bad.csv", 6, "2024-01-05", "x", "Food", "1,000", "debit", None),
            ("bad.csv", 7, "2024-01-05", "x", "Food", "10000000000", "debit", None),
            ("bad.csv", 8, "2024-01-05", "x", "Food", "-1", "transfer", None),
            ("bad.csv", 9, "2024-01-05", "x", "Food", "-1", None, None),
            ("bad.csv", 10, None, "x", "Food", "-1", "debit", None),
            ("good.csv", 2, "2024-1-5", "x", "Food", "+1.005", "\tDEBIT ", None),
            ("good.csv", 3, "2024-01-06", "x", " Food ", "9999999999.994", "credit", None),
        ],
        "src_file string, src_line bigint, date string, description string, category string, "
        "amount string, type string, note string",
    )
    files = spark.createDataFrame(
        [
            ("bad.csv", dt.datetime(2024, 2, 1), "date,description,category,amount,type"),
            ("good.csv", dt.datetime(2024, 2, 2), " DATE ,Description,CATEGORY,Amount,Type"),
            ("short.csv", dt.datetime(2024, 2, 3), "date,description,type"),
        ],
        "src_file string, received_at timestamp_ntz, header string",
    )
    acc = {r.src_file: (r.lines, r.bad_lines, r.missing_columns, r.accepted) for r in ingest.file_acceptance(raw, files).collect()}
    assert acc["bad.csv"] == (9, 9, [], False)
    assert acc["good.csv"] == (2, 0, [], True)
    assert acc["short.csv"] == (0, 0, ["amount", "category"], False)
    clean = sorted(rows(ingest.ledger_extract(raw, files)))
    assert clean == [
        ("good.csv", 2, dt.date(2024, 1, 5), "x", "Food", Decimal("1.01"), "debit"),
        ("good.csv", 3, dt.date(2024, 1, 6), "x", "Food", Decimal("9999999999.99"), "credit"),
    ]
    fields = sorted((r.src_line, r.field) for r in ingest.row_violations(raw).collect())
    assert fields == [
        (2, "date"), (3, "date"), (4, "date"), (5, "amount"), (6, "amount"), (7, "amount"),
        (8, "type"), (9, "type"), (10, "date"),
    ]
    assert sorted(r.src_line for r in ingest.invalid_types(raw).collect()) == [8, 9]
    quarantined = {r.src_line: r.faults for r in ingest.rejected_lines(raw, files).collect()}
    assert quarantined[5] == ["amount"] and quarantined[10] == ["date"]


def test_repeated_lines_and_entries(spark):
    raw = spark.createDataFrame(
        [
            ("a.csv", 2, "2024-01-01", "Tea", "Food", "-5", "debit", None),
            ("a.csv", 2, "2024-01-01", "Tea", "Food", "-5", "debit", None),
            ("a.csv", 3, "2024-01-01", "Tea", "Food", "-5", "debit", None),
            ("a.csv", 4, "2024-01-01", None, "Food", "-5", "debit", None),
            ("a.csv", 5, "2024-01-01", None, "Food", "-5", "debit", None),
            ("b.csv", 2, "2024-01-01", "Tea", "Food", "-5", "debit", None),
        ],
        "src_file string, src_line bigint, date string, description string, category string, "
        "amount string, type string, note string",
    )
    files = spark.createDataFrame(
        [("a.csv", dt.datetime(2024, 2, 1), "date,description,category,amount,type"),
         ("b.csv", dt.datetime(2024, 2, 2), "date,description,category,amount,type")],
        "src_file string, received_at timestamp_ntz, header string",
    )
    assert rows(ingest.repeated_lines(raw)) == [("a.csv", 2, 2)]
    entries = sorted((r.src_file, r.first_line, r.description, r.lines) for r in ingest.repeated_entries(
        ingest.ledger_extract(raw, files)).collect())
    assert entries == [("a.csv", 2, "Tea", 2), ("a.csv", 4, None, 2)]
    assert ingest.type_counts(ingest.ledger_extract(raw, files)).agg(F.sum("row_count")).first()[0] == 5


def test_charges_in_other_files_count_repeated_deliveries_once(spark):
    day = dt.date(2024, 1, 1)
    rows = [
        ("a.csv", 2, day, "Tea", -5, "debit"),
        ("a.csv", 2, day, "Tea", -5, "debit"),  # delivered again
        ("b.csv", 7, dt.date(2024, 1, 3), "Tea", 5, "debit"),
        ("b.csv", 8, dt.date(2024, 1, 9), "Tea", 5, "debit"),  # too late to match
        ("a.csv", 3, day, "Rent", -9, "debit"),  # twice, but in one file
        ("a.csv", 4, day, "Rent", -9, "debit"),
    ]
    lines = spark.createDataFrame(
        [(*r[:4], Decimal(r[4]), r[5]) for r in rows],
        "src_file string, src_line bigint, date date, description string, amount decimal(12,2), type string",
    )
    found = merchants.charges_in_other_files(lines).select("src_file", "src_line", "matches").collect()
    assert sorted(map(tuple, found)) == [("a.csv", 2, 1), ("b.csv", 7, 1)]
