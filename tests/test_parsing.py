"""Dates and amounts of statements, value by value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerline.functions import parse_amount, parse_statement_date


def test_text_after_a_date_or_amount_makes_it_bad(spark):
    rows = [("2024-3-1", "+12.345"), ("2024-01-05\n", "12\n"), ("2024-01-05 ", "12 "), ("2024-02-30", "1,000"), (None, None)]
    parsed = spark.createDataFrame(rows, "d string, a string").select(parse_statement_date("d"), parse_amount("a")).collect()
    assert [tuple(r) for r in parsed] == [(dt.date(2024, 3, 1), Decimal("12.35")), *[(None, None)] * 4]
