"""Parsing of delimited lines with optionally quoted fields.

A field that starts with a double quote extends to its closing quote, or to the end of the line if unclosed. Inside it,
separators are literal and a doubled quote is an escaped quote. All other quotes and all backslashes are literal.
Separators are single characters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from tallygrove.functions.text import split_literal

_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'


def csv_options(separator: str) -> dict[str, str]:
    """Return Spark CSV reader options that match this module's quoting rules."""
    return {"sep": separator, "escape": '"', "charToEscapeQuoteEscaping": '"'}


def unclosed_quote_pattern(separator: str) -> str:
    """Build a regex, valid in Java and Python, that fully matches a line ending inside a quoted field."""
    return f"{_delimited_field_pattern(separator)}*+{_QUOTED_PREFIX_PATTERN}"


def close_quote(line: Column, separator: str) -> Column:
    """Append the missing closing quote if the line was truncated inside a quoted field."""
    has_unclosed_quote = line.contains('"') & line.rlike(
        rf"\A{unclosed_quote_pattern(separator)}\z"
    )
    return when(has_unclosed_quote, concat(line, lit('"'))).otherwise(line)


def cut_fields(line: Column, separator: str) -> Column:
    """Split the line into an array of raw fields, preserving quotes.

    Spark's CSV parser is not used because it treats U+FFFF as end of input and drops a leading U+FEFF.
    """
    sep = re.escape(separator)
    fields = regexp_extract_all(
        concat(lit(separator), line),
        lit(f'{sep}((?:{_QUOTED_PREFIX_PATTERN}"?)?+[^{sep}]*+)'),
    )
    return when(line.contains('"'), fields).otherwise(split_literal(line, separator))


def parse_field_value(raw_field: Column) -> Column:
    """Unquote a raw field from :func:`cut_fields`. Empty or missing fields yield null."""
    unquoted = regexp_replace(raw_field, r'\A"|"("?)', "$1")
    return (
        when(raw_field.isin("", '"', '""'), None)
        .when(raw_field.startswith('"'), unquoted)
        .otherwise(raw_field)
    )


def parse_fields(line: Column, separator: str, names: Sequence[str]) -> Column:
    """Parse the leading fields into a struct of strings. Empty or missing fields are null; extra fields are ignored."""
    raw_fields = cut_fields(line, separator)
    return struct(
        *[
            parse_field_value(get(raw_fields, position)).alias(name)
            for position, name in enumerate(names)
        ]
    )


def has_valid_quoting(
    line: Column, separator: str, n_fields: int | None = None
) -> Column:
    """Check that every quoted field ends with its closing quote and the field count equals ``n_fields``, if given."""
    sep = re.escape(separator)
    field_pattern = f'(?:{_QUOTED_PREFIX_PATTERN}"|(?!")[^{sep}]*+)'
    quantifier = "*+" if n_fields is None else f"{{{n_fields - 1}}}"
    return line.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern}){quantifier}\z")


def _delimited_field_pattern(separator: str) -> str:
    sep = re.escape(separator)
    return f'(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^{sep}]*+{sep})'
