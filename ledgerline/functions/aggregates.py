"""Income and expense aggregate expressions with the warehouse's null rules.

Income sums the amount over credits and 0 over debits, skipping null terms, so
it is null only when every term is null (no rows, or only credits without an
amount).  Expenses mirror it over debits.  Direction comes from the
transaction type alone, never from the category or the amount's sign.

Partial totals combine by plain ``sum``: a partial is null exactly when all of
its terms are null, so the sum of partials is null exactly when all terms of
the whole are null.  Range reports rely on this to add monthly and daily
partials instead of rescanning facts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.money import NET_TYPE, TOTAL_TYPE

CREDIT = "credit"
DEBIT = "debit"


def income_term(amount: str = "amount", txn_type: str = "transaction_type") -> Column:
    return F.when(F.col(txn_type) == F.lit(CREDIT), F.col(amount)).otherwise(F.lit(0))


def expense_term(amount: str = "amount", txn_type: str = "transaction_type") -> Column:
    return F.when(F.col(txn_type) == F.lit(DEBIT), F.col(amount)).otherwise(F.lit(0))


def total_income(amount: str = "amount", txn_type: str = "transaction_type") -> Column:
    return F.sum(income_term(amount, txn_type)).cast(TOTAL_TYPE)


def total_expenses(amount: str = "amount", txn_type: str = "transaction_type") -> Column:
    return F.sum(expense_term(amount, txn_type)).cast(TOTAL_TYPE)


def debit_total(amount: str = "amount") -> Column:
    """Sum of amounts over rows already narrowed to debits; null when all are null."""
    return F.sum(F.col(amount)).cast(TOTAL_TYPE)


def net(income: str, expenses: str) -> Column:
    """Income minus expenses; null when either side is null."""
    return (F.col(income) - F.col(expenses)).cast(NET_TYPE)


def resum(col: str) -> Column:
    """Combine partial totals; null exactly when every partial is null."""
    return F.sum(F.col(col)).cast(TOTAL_TYPE)
