"""Strict numeric parsing and checks for missing or non-finite values.

A plain cast also accepts padding, ``1d``, ``0x1p3`` and ``Infinity``, so the format is validated first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hypot, lit, when

from tallygrove.functions.names import identifier

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_OR_NAN_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
)

# Ordered from narrowest to widest: each type can hold every value of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer. Malformed or out-of-range input yields null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, or exactly ``NaN``. Other input yields null."""
    return when(text.rlike(_DECIMAL_OR_NAN_PATTERN), text.try_cast("double"))


def parse_binary_label(text: Column) -> Column:
    """Parse exactly ``0`` or ``1`` as an integer label. Other input yields null."""
    return when(text == "0", 0).when(text == "1", 1)


def narrowest_type(text: Column) -> Column:
    """Return the index in :data:`WIDENING_TYPES` of the narrowest type that can hold the value."""
    integer_type_index = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(text.rlike(_INTEGER_PATTERN), integer_type_index)
        .when(text.rlike(_DECIMAL_OR_NAN_PATTERN), 2)
        .otherwise(3)
    )


def finite_sql(column: str) -> str:
    """Build a SQL predicate checking that the column is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"({identifier(column)} IS NOT NULL AND abs(double({identifier(column)})) < double('inf'))"


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never returns null."""
    return expr(" AND ".join(map(finite_sql, columns)))


def any_missing(columns: Sequence[str]) -> Column:
    """Check whether any of the numeric columns is null or NaN. Infinite values do not count as missing."""
    return expr(
        " OR ".join(
            f"{name} IS NULL OR isnan({name})" for name in map(identifier, columns)
        )
    )


def euclidean_norm(columns: Sequence[str]) -> Column:
    """Compute the L2 norm across the columns, using ``hypot`` to avoid overflow and underflow from squaring."""
    if len(columns) <= 1:
        return F.abs(col(identifier(columns[0]))) if columns else lit(0.0)
    mid = len(columns) // 2
    return hypot(euclidean_norm(columns[:mid]), euclidean_norm(columns[mid:]))


def is_binary_label(label: Column) -> Column:
    """Check whether the label is 0 or 1. Never returns null."""
    return label.isNotNull() & label.isin(0, 1)
