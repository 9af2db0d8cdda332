"""Column expressions shared by the operators: text, dates, money, aggregates."""

from ledgerline.functions.aggregates import (
    CREDIT,
    DEBIT,
    debit_total,
    expense_term,
    income_term,
    net,
    resum,
    total_expenses,
    total_income,
)
from ledgerline.functions.dates import (
    DATE_PATTERN,
    display_date,
    month_label,
    month_name,
    parse_statement_date,
    weekday_name,
    year_month,
)
from ledgerline.functions.money import (
    AMOUNT_PATTERN,
    AMOUNT_TYPE,
    NET_TYPE,
    RUPEE,
    TOTAL_TYPE,
    amount_is_bad,
    currency_text,
    parse_amount,
    signed_currency_text,
)
from ledgerline.functions.text import empty_to_null, norm_token, unicode_trim

__all__ = [
    "AMOUNT_PATTERN",
    "AMOUNT_TYPE",
    "CREDIT",
    "DATE_PATTERN",
    "DEBIT",
    "NET_TYPE",
    "RUPEE",
    "TOTAL_TYPE",
    "amount_is_bad",
    "currency_text",
    "debit_total",
    "display_date",
    "empty_to_null",
    "expense_term",
    "income_term",
    "month_label",
    "month_name",
    "net",
    "norm_token",
    "parse_amount",
    "parse_statement_date",
    "resum",
    "signed_currency_text",
    "total_expenses",
    "total_income",
    "unicode_trim",
    "weekday_name",
    "year_month",
]
