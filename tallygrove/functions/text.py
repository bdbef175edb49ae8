"""String splitting and normalization."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    split,
    trim,
)


def split_literal(text: Column | str, separator: str) -> Column:
    """Split on a literal ``separator``, preserving whitespace and empty elements."""
    return split(text, re.escape(separator))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_quotes(text: Column | str) -> Column:
    """Remove all double quotes from the text."""
    return replace(text, lit('"'))


def fold(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces."""
    return lower(trim(text))


def clean_name(name: Column | str) -> Column:
    """Normalize an organization name by removing double quotes, collapsing and trimming spaces, and lowercasing."""
    return fold(regexp_replace(strip_quotes(name), " {2,}", " "))
