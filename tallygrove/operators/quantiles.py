"""Exact quantiles and the box plot statistics derived from them.

Spark's ``percentile`` collects all distinct values of a group in one task. This module first uses a sketch to bracket
each requested quantile. Values outside the brackets only need to be counted, which happens before the shuffle, so
only about 1% of the values are sorted, and that sort is distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    first,
    floor,
    get,
    greatest,
    raise_error,
    signum,
    when,
)

from tallygrove.operators.frequency import group_count
from tallygrove.operators.joins import lookup_join
from tallygrove.operators.ordering import add_running_totals
from tallygrove.operators.profiling import unpivot_finite_values, restore_column_names
from tallygrove.operators.sketches import QUANTILE_RANK_ERROR, sketched_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's rule: outliers lie more than this many interquartile ranges below Q1 or above Q3.
WHISKER_IQR_MULTIPLIER = 1.5

# The bracket half-width is twice the sketch's rank error. At the minimum group size, the extra margin is two values,
# enough to cover both neighbours of an interpolated position. Smaller groups are fully sorted.
_BRACKET_HALF_WIDTH = 2 * QUANTILE_RANK_ERROR
_MIN_ROWS_TO_BRACKET = 2 / QUANTILE_RANK_ERROR


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n`` and the named ``quantiles`` of each column's finite values, omitting groups that have none.

    The quantile at p lies at position ``p * (n - 1)`` of the sorted values and is interpolated linearly.
    """
    return restore_column_names(
        _compute_quantiles(unpivot_finite_values(df, columns, by), quantiles, by),
        columns,
    )


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    whisker: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Compute exact quartiles, whiskers (the most extreme values within the Tukey fences) and outlier counts."""
    values = unpivot_finite_values(df, columns, by)
    with_quartiles = _join_stats(values, _compute_quantiles(values, QUARTILES, by), by)
    inlier_value = when(_outlier_side(whisker).isNull(), col("value"))
    stats = with_quartiles.groupBy(*by, "column_no").agg(
        *[first(name).alias(name) for name in ("n", *QUARTILES)],
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count_if(inlier_value.isNull()).alias("n_outliers"),
    )
    return restore_column_names(stats, columns)


def find_outliers(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    whisker: float = WHISKER_IQR_MULTIPLIER,
) -> DataFrame:
    """Return each ``value`` outside its Tukey fences, with its ``side`` (``low`` or ``high``) and ``keep`` columns."""
    values = unpivot_finite_values(df, columns, keep)
    with_quartiles = _join_stats(values, _compute_quantiles(values, QUARTILES))
    flagged_df = with_quartiles.select(
        *values.columns, _outlier_side(whisker).alias("side")
    )
    return restore_column_names(flagged_df.filter(col("side").isNotNull()), columns)


def sketched_box_stats(
    df: DataFrame, columns: Sequence[str], whisker: float = WHISKER_IQR_MULTIPLIER
) -> DataFrame:
    """Approximate box plot statistics without sorting. Quartiles are observed values within 0.1% rank error.

    ``n``, ``min_value`` and ``max_value`` are exact, and ``n_outliers`` is exact given the approximate quartiles.
    """
    values = unpivot_finite_values(df, columns)
    approx_quantiles = sketched_quantiles(
        values, "value", list(QUARTILES.values()), ["column_no"]
    )
    quartile_cols = [
        get("quantiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    with_quartiles = _join_stats(
        values, approx_quantiles.select("column_no", *quartile_cols)
    )
    stats = with_quartiles.groupBy("column_no").agg(
        count("*").alias("n"),
        F.min("value").alias("min_value"),
        *[first(name).alias(name) for name in QUARTILES],
        F.max("value").alias("max_value"),
        count(_outlier_side(whisker)).alias("n_outliers"),
    )
    return restore_column_names(stats, columns)


def _compute_quantiles(
    values: DataFrame, quantiles: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    group_keys = [*by, "column_no"]
    bounds = _bracket_bounds(sorted(quantiles.values()))
    approx_quantiles = sketched_quantiles(values, "value", bounds, group_keys)
    brackets = approx_quantiles.select(
        *group_keys,
        when(col("n") > _MIN_ROWS_TO_BRACKET, col("quantiles")).alias("_ends"),
    )
    snapped_df = _join_stats(values, brackets, by).withColumn(
        "_snapped", _snap_to_brackets(len(quantiles))
    )
    counts = group_count(
        snapped_df,
        *group_keys,
        "_snapped",
        signum(col("value") - col("_snapped")).alias("_moved"),
    )
    cumulative_counts = add_running_totals(
        counts, ["n"], ["_snapped", "_moved"], group_keys
    )
    quantile_aggs = [
        _interpolate(probability).alias(name) for name, probability in quantiles.items()
    ]
    return cumulative_counts.groupBy(*group_keys).agg(
        F.max("n_total").alias("n"), *quantile_aggs
    )


def _join_stats(
    values: DataFrame, stats: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join statistics to values by column and group. Ungrouped statistics have one row per column and are broadcast."""
    if by:
        return lookup_join(values, stats, [*by, "column_no"], null_safe=True)
    return values.join(broadcast(stats), "column_no")


def _bracket_bounds(probabilities: Sequence[float]) -> list[float]:
    """Return the lower and upper bracket bounds for each probability as a flat list."""
    if not probabilities or probabilities[0] < 0 or probabilities[-1] > 1:
        raise ValueError(
            "Name at least one quantile, and only quantiles between 0 and 1"
        )
    return [
        bound
        for p in probabilities
        for bound in (
            max(p - _BRACKET_HALF_WIDTH, 0.0),
            min(p + _BRACKET_HALF_WIDTH, 1.0),
        )
    ]


def _snap_to_brackets(n_brackets: int) -> Column:
    """Snap values outside the brackets to the next bracket's lower bound, or to the last bracket's upper bound.

    This preserves sort order, so values inside the brackets are unchanged and keep their ranks.
    """
    value, bounds = col("value"), col("_ends")
    snapped = when(bounds.isNull(), value)
    for bracket in range(n_brackets):
        snapped = snapped.when(
            value <= bounds[2 * bracket + 1], greatest(value, bounds[2 * bracket])
        )
    return snapped.otherwise(bounds[2 * n_brackets - 1])


def _interpolate(probability: float) -> Column:
    position = (col("n_total") - 1) * float(probability)
    lower = _value_at_rank(floor(position))
    upper = _value_at_rank(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def _value_at_rank(rank: Column) -> Column:
    """Return the value at the 0-based ``rank``. The query fails if that value was snapped to a bracket bound."""
    contains_rank = rank.between(col("n_so_far") - col("n"), col("n_so_far") - 1)
    checked_value = when(col("_moved") == 0, col("_snapped")).otherwise(
        raise_error("A quantile left its bracket")
    )
    return F.max(when(contains_rank, checked_value))


def _outlier_side(whisker: float) -> Column:
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * whisker
    return when(value < q1 - fence_offset, "low").when(
        value > q3 + fence_offset, "high"
    )
