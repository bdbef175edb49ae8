"""Escaping of SQL identifiers and literals, which may come from data and contain dots, spaces or quotes."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Braces are escaped because Spark would substitute ``${setting}``."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return expr(f"array({', '.join(map(string_literal, values))})")
