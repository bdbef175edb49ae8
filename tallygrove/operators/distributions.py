"""Histograms and kernel density estimates of numeric columns. Each takes two scans and shuffles only per-bin sums."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    first,
    floor,
    least,
    lit,
    map_from_entries,
    rint,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallygrove.operators.profiling import (
    column_ranges,
    describe_columns,
    unpivot_finite_values,
    restore_column_names,
    add_column_index,
)

HISTOGRAM_BINS = 36
DENSITY_POINTS = 101
NEGLIGIBLE_DENSITY = 1e-12

# At this cell width, the series truncation error is below double precision out to eight bandwidths,
# where the kernel itself has decayed to 1e-14.
_CELLS_PER_BANDWIDTH = 8
_SERIES_TERMS = 14


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values: ``bin_no``, both edges, ``n`` and ``density``.

    Empty bins are included and the last bin contains the maximum. A constant column has one bin and a null density.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    low = col("low")
    span = col("span")
    bin_no = col("bin_no")
    bin_index = when(
        span > 0, least(floor((col("value") - low) / span * bins), lit(bins - 1))
    )
    bin_counts = (
        _join_values_with_stats(column_ranges(df, columns), df, columns)
        .groupBy("column_no", bin_index.otherwise(0).cast("int").alias("bin_no"))
        .agg(*_passthrough_aggregates("low", "span"), F.count("*").alias("n"))
    )
    counts_by_column = bin_counts.groupBy("column_no").agg(
        *_passthrough_aggregates("low", "span"),
        F.sum("n").alias("n_values"),
        map_from_entries(collect_list(struct("bin_no", "n"))).alias("counts"),
    )
    n = zeroifnull(try_element_at("counts", bin_no))
    return restore_column_names(
        counts_by_column.withColumn("bin_no", _explode_indices(bins)), columns
    ).select(
        "column_name",
        "bin_no",
        (low + span * bin_no / bins).alias("low_edge"),
        (low + span * (bin_no + 1) / bins).alias("high_edge"),
        n.alias("n"),
        try_divide(n / col("n_values"), span / bins).alias("density"),
    )


def kernel_density(
    df: DataFrame,
    columns: Sequence[str],
    points: int = DENSITY_POINTS,
    bandwidth: float | None = None,
) -> DataFrame:
    """Estimate each column's Gaussian kernel ``density`` at evenly spaced points from its minimum to its maximum.

    The bandwidth defaults to Scott's rule. A constant column has one point, with null bandwidth and density.

    Evaluating every value at every point would cost ``points`` exponentials per value, so this uses a fast Gauss
    transform (Greengard and Strain 1991; Yang et al. 2003) instead. For a value d bandwidths and a point z
    bandwidths from the centre of the value's cell, the kernel is ``exp(-z²/2) · Σ z^k / k! · d^k exp(-d²/2)``,
    so a few moments per cell summarise all of its values.
    """
    if points < 2 or (bandwidth is not None and bandwidth <= 0):
        raise ValueError(
            "A density curve needs at least two points and a positive bandwidth"
        )
    bandwidth_expr = (
        col("stddev") * F.pow("n", -0.2) if bandwidth is None else lit(float(bandwidth))
    )
    stats = describe_columns(df, columns).withColumn(
        "bandwidth", when(col("stddev") > 0, bandwidth_expr)
    )
    curves = (
        _compute_cell_moments(_join_values_with_stats(stats, df, columns))
        .withColumn("point_no", _explode_indices(points))
        .withColumn("grid_value", expr(f"low + span * point_no / {points - 1}"))
        .withColumn("z", expr("(grid_value - low) / bandwidth - centre"))
        .groupBy("column_no", "point_no")
        .agg(
            *_passthrough_aggregates("grid_value", "bandwidth", "n"),
            F.sum(_cell_kernel_sum()).alias("kernel_sum"),
        )
    )
    density = col("kernel_sum") / (col("n") * col("bandwidth") * math.sqrt(2 * math.pi))
    thresholded_density = when(density < NEGLIGIBLE_DENSITY, 0.0).otherwise(density)
    return (
        restore_column_names(curves, columns)
        .withColumn("density", thresholded_density)
        .drop("n", "kernel_sum")
    )


def _join_values_with_stats(
    stats: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each finite value to its column's statistics and range. ``stats`` has one row per column."""
    ranges = stats.selectExpr("*", "min_value AS low", "max_value - min_value AS span")
    return unpivot_finite_values(df, columns).join(
        broadcast(add_column_index(ranges, columns)), "column_no"
    )


def _passthrough_aggregates(*names: str) -> list[Column]:
    """Build aggregates that pass through columns which are constant within each group."""
    return [first(name).alias(name) for name in names]


def _explode_indices(count: int) -> Column:
    """Generate one row per index from 0 to ``count - 1``, or only index 0 for a constant column."""
    return expr(f"explode(sequence(0, if(span > 0, {count - 1}, 0)))")


def _compute_cell_moments(values: DataFrame) -> DataFrame:
    """Compute the moments ``m<k>``, the sums of ``d^k exp(-d²/2)``, per column and cell ``centre``."""
    terms = [
        "exp(-d * d / 2) AS m0",
        *[f"m{k - 1} * d AS m{k}" for k in range(1, _SERIES_TERMS)],
    ]
    moments = [expr(f"sum(m{k}) AS m{k}") for k in range(_SERIES_TERMS)]
    return (
        values.withColumn("scaled", expr("(value - low) / bandwidth"))
        .withColumn(
            "centre", rint(col("scaled") * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH
        )
        .withColumn("d", expr("scaled - centre"))
        .selectExpr("*", *terms)
        .groupBy("column_no", "centre")
        .agg(*_passthrough_aggregates("low", "span", "bandwidth", "n"), *moments)
    )


def _cell_kernel_sum() -> Column:
    """Evaluate the kernel's series expansion in ``z`` using Horner's rule."""
    series = f"m{_SERIES_TERMS - 1}"
    for k in range(_SERIES_TERMS - 1, 0, -1):
        series = f"m{k - 1} + z / {k} * ({series})"
    return expr(f"exp(-z * z / 2) * ({series})")
