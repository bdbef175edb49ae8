"""Deterministic sampling, shuffling and splitting. A row's random draw depends only on its key and the seed."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from tallygrove.functions.draws import DEFAULT_SEED, hash_to_uniform
from tallygrove.functions.names import string_array_literal
from tallygrove.operators.ordering import add_row_numbers
from tallygrove.session import shuffle_partitions

# Sorting many small slices is faster than sorting one large slice.
_SLICES_PER_PARTITION = 32


def sample_rows(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample rows by key, keeping each key with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    return df.filter(hash_to_uniform(col(key), seed) < fraction)


def shuffle_rows(df: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``place``, the row's 1-based position in a random order. ``key`` must be unique."""
    n_slices = shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION
    with_random = df.withColumn("_draw", hash_to_uniform(col(key), seed))
    return add_row_numbers(
        with_random, ["_draw", key], slices=(col("_draw") * n_slices).cast("int")
    ).drop("_draw")


def assign_splits(
    df: DataFrame, key: str, weights: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a ``split_name`` from ``weights``, with probability proportional to the split's weight."""
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    if not exact_weights or min(exact_weights) < 0 or sum(exact_weights) == 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    bounds = [
        float(cumulative_weight / sum(exact_weights))
        for cumulative_weight in accumulate(exact_weights[:-1])
    ]
    split_index = sum(((col("_draw") >= bound).cast("int") for bound in bounds), lit(0))
    with_random = df.withColumn("_draw", hash_to_uniform(col(key), seed))
    return with_random.withColumn(
        "split_name", get(string_array_literal(weights), split_index)
    ).drop("_draw")
