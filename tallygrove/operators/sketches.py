"""Single-pass, fixed-memory approximate counts and quantiles for columns with too many distinct values to shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The rank error of a KLL sketch (Karnin, Lang and Liberty 2016) of this size rarely reaches 0.02%.
# QUANTILE_RANK_ERROR is five times that and can be treated as an upper bound.
_QUANTILE_SKETCH_SIZE = 8000
QUANTILE_RANK_ERROR = 0.001

# For a frequent-items sketch tracking m items over N occurrences, the count error is at most this factor times N / m.
_ERROR_PER_TRACKED_ITEM = 3.5

# Sketches are first merged into this many buckets, so no single task receives one from every input partition.
_MERGE_PARTITIONS = 256


def approx_distinct(df: DataFrame, columns: Mapping[str, str], by: str) -> DataFrame:
    """Return exact ``n_rows`` and approximate non-null distinct counts for ``columns`` (output name to column).

    The result has one row per value of ``by``, which must not be null, plus a grand total row where ``by`` is null.
    The grand total merges the per-group sketches, so the table is scanned once.
    """
    sketch_aggs = [
        hll_sketch_agg(_hash_value(column), _REGISTER_BITS).alias(name)
        for name, column in columns.items()
    ]
    partial_sketches = (
        df.withColumn("_lane", _lane())
        .groupBy(by, "_lane")
        .agg(count("*").alias("n_rows"), *sketch_aggs)
    )
    merge_aggs = [
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns],
    ]
    return (
        partial_sketches.groupBy(by)
        .agg(*merge_aggs)
        .unionByName(partial_sketches.agg(*merge_aggs), allowMissingColumns=True)
    )


def frequent_items(
    df: DataFrame, column: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return frequent non-null values with their estimated count ``approx_n`` and the exact total ``n_total``.

    Every value with a share of at least ``min_share`` is reported, and none below ``min_share - tolerance``.
    The error of each estimate is at most half the tolerance, as a fraction of ``n_total``.
    """
    if not 0 < tolerance < min_share <= 1:
        raise ValueError("Shares must satisfy 0 < tolerance < min_share <= 1")
    max_items_reported = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = max(
        math.ceil(2 * _ERROR_PER_TRACKED_ITEM / tolerance), max_items_reported
    )
    values = df.filter(col(column).isNotNull()).select(
        col(column).alias("_value"), _lane().alias("_lane")
    )
    partial_sketches = values.groupBy("_lane").agg(
        expr(f"approx_top_k_accumulate(_value, {max_items_tracked})").alias("_sketch"),
        count("*").alias("n_total"),
    )
    # Group by a constant: a global aggregate would make empty tasks combine zero sketches, which Spark cannot do.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(_sketch, {max_items_tracked})").alias("_sketch"),
        F.sum("n_total").alias("n_total"),
    )
    top_items = merged_sketch.select(
        inline(expr(f"approx_top_k_estimate(_sketch, {max_items_reported})")), "n_total"
    )
    return top_items.filter(
        col("count") >= col("n_total") * (min_share - tolerance / 2)
    ).select(col("item").alias(column), col("count").alias("approx_n"), "n_total")


def sketched_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` and an array of approximate ``quantiles`` per group for a column of finite doubles.

    Each quantile is an observed value within :data:`QUANTILE_RANK_ERROR` of the requested rank. The sketch is
    exact up to a few thousand values; beyond that it is randomised, so results vary slightly between runs.
    """
    grouped = df.withColumn("_lane", _lane()).groupBy(*by, "_lane")
    partial_sketches = grouped.agg(
        kll_sketch_agg_double(column, _QUANTILE_SKETCH_SIZE).alias("_sketch")
    )
    merged_sketches = partial_sketches.groupBy(*by).agg(
        kll_merge_agg_double("_sketch", _QUANTILE_SKETCH_SIZE).alias("_sketch")
    )
    ranks = expr(f"array({', '.join(f'{float(p)!r}D' for p in probabilities)})")
    return merged_sketches.select(
        *by,
        kll_sketch_get_n_double("_sketch").alias("n"),
        kll_sketch_get_quantile_double("_sketch", ranks).alias("quantiles"),
    )


def _lane() -> Column:
    return spark_partition_id() % _MERGE_PARTITIONS


def _hash_value(column: str) -> Column:
    """Hash non-null values, because the HLL sketch ignores empty strings and supports few input types."""
    return when(col(column).isNotNull(), xxhash64(column))
