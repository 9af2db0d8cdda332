"""Report filters as column predicates, and one-range dashboard reports.

The batch request reports in ``ledgerline.operators.requests`` answer many
requests at once; these functions answer one range given as arguments, the
way an interactive dashboard asks.  Filters are ``Column`` predicates, so
category names are never spliced into SQL text, and date filters also prune
the month partitions of a stored fact table when its ``ym`` column is present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import CREDIT, DEBIT, year_month
from ledgerline.operators import reports


class InvalidRange(ValueError):
    """Raised when a report range starts after it ends."""


def date_range(start: dt.date, end: dt.date, date_col: str = "date_id") -> Column:
    """Both ends inclusive; a single day is allowed, start after end is an error."""
    if start > end:
        raise InvalidRange(f"start date {start} is after end date {end}")
    return F.col(date_col).between(F.lit(start), F.lit(end))


def filter_date_range(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Facts dated within the range; adds a month predicate for partition pruning."""
    pred = date_range(start, end)
    if "ym" in fact.columns:
        pred = pred & F.col("ym").between(F.lit(start.strftime("%Y-%m")), F.lit(end.strftime("%Y-%m")))
    return fact.filter(pred)


def type_choice(choice: str, type_col: str = "transaction_type") -> Column:
    """``Income`` keeps credits, ``Expenses`` keeps debits, ``All`` keeps both."""
    if choice == "All":
        return F.lit(True)
    if choice == "Income":
        return F.col(type_col) == F.lit(CREDIT)
    if choice == "Expenses":
        return F.col(type_col) == F.lit(DEBIT)
    raise ValueError(f"unknown type choice {choice!r}")


def category_list(names: list[str] | None, name_col: str = "category_name", type_col: str = "category_type") -> Column:
    """``None`` keeps expense categories, an empty list keeps all, else exact names."""
    if names is None:
        return F.col(type_col) == F.lit("expense")
    if len(names) == 0:
        return F.lit(True)
    return F.col(name_col).isin(*names)


def category_choice(choice: str | None, name_col: str = "category_name") -> Column:
    """One exact category name, or everything for ``All`` or ``None``."""
    if choice is None or choice == "All":
        return F.lit(True)
    return F.col(name_col) == F.lit(choice)


def kpi_in_range(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Income, expenses, savings, count and flags within one range; exactly one row."""
    k = reports.kpi_summary(filter_date_range(fact, start, end))
    return k.select(
        F.col("total_income").alias("income"),
        F.col("total_expenses").alias("expenses"),
        F.col("net_savings").alias("savings"),
        F.col("total_transactions").alias("txns"),
        *reports.flag_columns("total_income", "net_savings", "total_transactions"),
    )


def monthly_in_range(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly income and expenses with labels within one range; edge months partial."""
    return reports.monthly_labels(filter_date_range(fact, start, end))


def spending_in_range(named: DataFrame, start: dt.date, end: dt.date, names: list[str] | None = None) -> DataFrame:
    """Debit spending per category within one range and category list, with share and label."""
    rows = filter_date_range(named, start, end).filter(category_list(names))
    spend = reports.with_share(reports.spending_totals(rows)).withColumn("label", reports.spending_label())
    return spend.orderBy(F.col("total_spent").desc_nulls_last(), "category_name")


def statement_in_range(
    named: DataFrame, start: dt.date, end: dt.date, category: str | None = "All", choice: str = "All"
) -> DataFrame:
    """Statement rows within one range, narrowed by one category and a type choice."""
    rows = filter_date_range(named, start, end).filter(category_choice(category) & type_choice(choice))
    return reports.transaction_statement(rows)


def with_month(fact: DataFrame) -> DataFrame:
    """Add the ``ym`` month key that stored fact tables are partitioned by."""
    return fact.withColumn("ym", year_month("date_id"))
