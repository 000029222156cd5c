"""Signup date parsing, and conversion between dates and ``yyyymmdd`` integer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, month, try_to_date, when, year

# Signup dates are exported as "Mar 7, 2006"; the month name is case-insensitive.
SIGNUP_FORMAT = "MMM d, yyyy"
SIGNUP_PATTERN = r"\A[A-Za-z]{3} [0-9]{1,2}, [1-9][0-9]{3}\z"


def parse_signup_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null if it is malformed or not a valid date."""
    return when(text.rlike(SIGNUP_PATTERN), try_to_date(text, SIGNUP_FORMAT))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer, which sorts chronologically."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: Column) -> Column:
    """Invert :func:`date_key`, returning null if the integer is not a valid date."""
    return try_to_date(key.cast("string"), "yyyyMMdd")
