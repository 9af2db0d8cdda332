"""Date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A statement date: four-digit year, one- or two-digit month and day, hyphens.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_statement_date(col: Column | str) -> Column:
    """Parse ``YYYY-M-D`` text into a date; null for anything else.

    The pattern check rejects times, slashes and compact forms first; the
    cast then accepts one- or two-digit months and days and rejects impossible
    days such as 2024-02-30.
    """
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def year_month(col: Column | str) -> Column:
    """``yyyy-MM`` text of a date, the month key of every monthly report."""
    return F.date_format(_c(col), "yyyy-MM")


def month_label(col: Column | str) -> Column:
    """Three-letter English month and four-digit year, such as ``Sep 2024``."""
    return F.date_format(_c(col), "MMM yyyy")


def display_date(col: Column | str) -> Column:
    """Two-digit day, three-letter month and year, such as ``05 Sep 2024``."""
    return F.date_format(_c(col), "dd MMM yyyy")


def month_name(col: Column | str) -> Column:
    """Full English month name, such as ``September``."""
    return F.date_format(_c(col), "MMMM")


def weekday_name(col: Column | str) -> Column:
    """Full English day name, such as ``Thursday``."""
    return F.date_format(_c(col), "EEEE")
