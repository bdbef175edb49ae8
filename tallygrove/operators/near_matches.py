"""Fuzzy matching of names with an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from tallygrove.session import repartition_to_cores
from tallygrove.storage import materialize


def one_edit_join(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Join rows whose names differ by exactly one inserted, deleted or substituted code point.

    Each side must have one row per name, and the two sides must not share any column names.

    Two names are within one edit if and only if they share a pattern ``prefix ? suffix``, where the wildcard matches
    zero or one character, so this is an equi-join on each name's patterns. Every candidate pair is within one edit,
    however many names share a long prefix, so candidates need no cap. Patterns and names are shuffled as hashes, and
    the edit distance is verified at the end, so hash collisions cannot produce false matches.
    """
    left = materialize(left)
    right = materialize(right)
    # Spark's size estimate ignores the fan-out into patterns, so force a sort-merge join to prevent a broadcast.
    candidates = _explode_edit_patterns(left, left_column, "_left").join(
        _explode_edit_patterns(right, right_column, "_right").hint("merge"), "_pattern"
    )
    return (
        candidates.select("_left", "_right")
        .distinct()
        .join(left, xxhash64(left_column) == col("_left"))
        .join(right, xxhash64(right_column) == col("_right"))
        .filter(levenshtein(left_column, right_column, 1) == 1)
        .drop("_left", "_right")
    )


def _explode_edit_patterns(df: DataFrame, column: str, hash_column: str) -> DataFrame:
    """Explode each name into 2 * length + 1 hashed patterns, each with a wildcard inserted or replacing a character."""
    name = col(column)
    hashed_df = repartition_to_cores(df).select(name, xxhash64(name).alias(hash_column))
    wildcard_positions = hashed_df.withColumn(
        "_gap", explode(sequence(lit(0), 2 * length(name)))
    )
    prefix = substr(name, lit(1), shiftright("_gap", 1))
    suffix = substr(name, shiftright(col("_gap") + 1, 1) + 1)
    return wildcard_positions.select(
        hash_column, xxhash64(prefix, suffix).alias("_pattern")
    )
