"""Amount parsing, signed/unsigned amounts and rupee display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
NET_TYPE = "decimal(23,2)"

# An amount: optional sign, digits, optionally a point and more digits.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Amounts must stay below 10^10 in magnitude to fit decimal(12,2).
AMOUNT_LIMIT = 10**10

# Display currency of the dashboard.
RUPEE = "₹"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_amount(col: Column | str) -> Column:
    """Parse amount text into ``decimal(12,2)``, rounding half up; null if bad.

    Half-up rounding to two places depends only on the first three decimals,
    so the text is cut to three decimals before the cast: this avoids double
    rounding on long fractions.  Values of 10^10 or more are null, as are texts
    that do not match the pattern.
    """
    c = _c(col)
    point = F.instr(c, ".")
    cut = F.when(point > 0, F.substr(c, F.lit(1), point + F.lit(3))).otherwise(c)
    wide = F.round(cut.try_cast("decimal(38,3)"), 2)
    return F.when(
        c.rlike(AMOUNT_PATTERN) & (F.abs(wide) < F.lit(AMOUNT_LIMIT)),
        wide.cast(AMOUNT_TYPE),
    )


def amount_is_bad(col: Column | str) -> Column:
    """True when a non-null amount text cannot become a stored amount."""
    c = _c(col)
    return c.isNotNull() & parse_amount(c).isNull()


def currency_text(col: Column | str, symbol: str = RUPEE) -> Column:
    """Rupee text: whole number, halves to even, thousands commas; null stays null.

    ``format_number`` rounds half to even, as the dashboard's ``{:,.0f}`` does;
    a negative value reads ``₹-1,500``.
    """
    c = _c(col)
    return F.when(c.isNotNull(), F.concat(F.lit(symbol), F.format_number(c, 0)))


def signed_currency_text(amount: Column | str, txn_type: Column | str, symbol: str = RUPEE) -> Column:
    """``+`` for a credit or ``-`` for a debit, then the unsigned amount as currency."""
    a, t = _c(amount), _c(txn_type)
    sign = F.when(t == F.lit("credit"), F.lit("+")).otherwise(F.lit("-"))
    return F.when(a.isNotNull(), F.concat(sign, currency_text(a, symbol)))
