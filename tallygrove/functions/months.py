"""Validation and parsing of month strings such as ``Mar 2021``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, try_to_date, when

from tallygrove.functions.names import string_array_literal

# English month abbreviations in calendar order.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_MONTH_PATTERN = rf"(?i)\A(?:{'|'.join(MONTH_NAMES)}) (?!0000)[0-9]{{4}}\z"


def is_month(text: Column) -> Column:
    """Check whether the text is exactly a case-insensitive month abbreviation, one space and a year (0001-9999)."""
    return text.rlike(_MONTH_PATTERN)


def is_month_in_year(text: Column, year: int | Column) -> Column:
    """Check whether the text is a month in ``year``, given as an integer or a column of four-digit strings."""
    year_suffix = (
        concat(lit(" "), year) if isinstance(year, Column) else lit(f" {year:04d}")
    )
    return text.endswith(year_suffix) & is_month(text)


def parse_month(text: Column) -> Column:
    """Parse the text as the first day of its month, or return null if it fails :func:`is_month`."""
    return when(is_month(text), try_to_date(text, "MMM yyyy"))


def month_name(month_no: Column) -> Column:
    """Map month numbers 1 to 12 to the abbreviations ``Jan`` to ``Dec``."""
    return get(string_array_literal(MONTH_NAMES), month_no - 1)
