"""Distributed running totals and row numbers for data too large to sort in one task.

A plain window function processes each group, or the whole table, in a single task. This module range-partitions the
rows into contiguous slices, sums each slice in parallel, and computes cumulative offsets from one row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tallygrove.operators.joins import lookup_join
from tallygrove.session import shuffle_partitions
from tallygrove.storage import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add :data:`SLICE_COLUMN`, a slice ID that is non-decreasing along ``order_by`` within each ``by`` group.

    Slices are similar in size regardless of group skew. Their boundaries are sampled, so the result
    must be materialized if it is read more than once.
    """
    return df.repartitionByRange(*by, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )


def running_sum_within_slices(
    sliced_df: DataFrame,
    value_cols: Mapping[str, Column | str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum within each slice and group for every entry of ``value_cols`` (output name to column).

    Slices are assigned to partitions round-robin. The window's own hash partitioning would distribute them unevenly.
    """
    running_window = (
        Window.partitionBy(SLICE_COLUMN, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = sliced_df.repartitionById(
        shuffle_partitions(sliced_df.sparkSession), SLICE_COLUMN
    )
    return partitioned_df.withColumns(
        {
            name: F.sum(value_col).over(running_window)
            for name, value_col in value_cols.items()
        }
    )


def sum_preceding_slices(value_col: Column | str, by: Sequence[str] = ()) -> Column:
    """Sum ``value_col`` over the group's preceding slices. Expects one row per group and slice."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def add_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and group total ``<column>_total`` for each value column.

    ``order_by`` must have no ties within a group. If the row distribution is known, pass an integer slice ID
    expression as ``slices`` to avoid sampling, a shuffle and a checkpoint.
    """
    sliced_df = (
        materialize(assign_range_slices(df, order_by, by))
        if slices is None
        else df.withColumn(SLICE_COLUMN, slices)
    )
    running_sums = running_sum_within_slices(
        sliced_df, {f"{name}_so_far": name for name in value_cols}, order_by, by
    )

    is_single_slice = slices is None and sliced_df.rdd.getNumPartitions() <= 1
    if is_single_slice:
        group_window = Window.partitionBy(SLICE_COLUMN, *by)
        return running_sums.withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in value_cols}
        ).drop(SLICE_COLUMN)

    slice_totals = sliced_df.groupBy(SLICE_COLUMN, *by).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    slice_offsets = slice_totals.select(
        SLICE_COLUMN,
        *by,
        *[
            sum_preceding_slices(name, by).alias(f"_before_{name}")
            for name in value_cols
        ],
        *[
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in value_cols
        ],
    )
    return (
        lookup_join(running_sums, slice_offsets, [SLICE_COLUMN, *by], null_safe=True)
        .withColumns(
            {
                f"{name}_so_far": col(f"_before_{name}") + col(f"{name}_so_far")
                for name in value_cols
            }
        )
        .drop(SLICE_COLUMN, *[f"_before_{name}" for name in value_cols])
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    slices: Column | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, ordered by ``order_by``."""
    numbered_df = add_running_totals(
        df.withColumn("_row", lit(1)), ["_row"], order_by, by, slices
    )
    return numbered_df.withColumnRenamed("_row_so_far", "place").drop(
        "_row", "_row_total"
    )
