"""Transaction ids from line blocks: gaps, repeated deliveries, and where lines are shuffled."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import ingest
from ledgerline.schemas import RAW_LEDGER

HEADER = "date,description,category,amount,type"


def _numbered(spark, lines):
    # Made-up statements: b.csv arrives first.
    raw = spark.createDataFrame([(f, n, "2024-01-02", "Tea", "Food", "-5", "debit", None) for f, n in lines], RAW_LEDGER)
    received = [("a.csv", dt.datetime(2024, 2, 2), HEADER), ("b.csv", dt.datetime(2024, 2, 1), HEADER)]
    files = spark.createDataFrame(received, "src_file string, received_at timestamp_ntz, header string")
    blocks = ingest.line_blocks(raw)
    return ingest.numbered_deliveries(raw, blocks, ingest.block_verdicts(blocks, files))


def test_ids_skip_missing_line_numbers_and_repeated_deliveries(spark):
    lines = [("a.csv", 2), ("a.csv", 3), ("a.csv", 3), ("b.csv", 2), ("b.csv", 5), ("b.csv", 5), ("b.csv", 40_000), ("b.csv", 40_001)]
    rows = _numbered(spark, lines).select("src_file", "src_line", "transaction_id").distinct().collect()
    assert sorted(map(tuple, rows)) == [
        ("a.csv", 2, 5), ("a.csv", 3, 6), ("b.csv", 2, 1), ("b.csv", 5, 2), ("b.csv", 40_000, 3), ("b.csv", 40_001, 4),
    ]


def test_lines_without_gaps_are_numbered_where_they_are_read(spark):
    found = _numbered(spark, [("a.csv", 2), ("a.csv", 3), ("b.csv", 2)])
    assert len(found.collect()) == 3
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "description" in x]
    assert "row_number" not in plan
