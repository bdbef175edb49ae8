"""Deduplication and change detection for tables with multiple versions of the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from tallygrove.operators.frequency import group_count


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the greatest row per key, comparing them in order with nulls lowest.

    Implemented as an aggregation, so each task shuffles one row per key and streaming DataFrames are supported.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with their row count (``n_rows``) and distinct ``value_cols`` count (``n_versions``)."""
    versions = group_count(df, *keys, *value_cols)
    return (
        versions.groupBy(*keys)
        .agg(F.sum("n").alias("n_rows"), count("*").alias("n_versions"))
        .filter("n_rows > 1")
    )


def find_changed_keys(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    snapshot_col: str,
    before: object,
    after: object,
) -> DataFrame:
    """Return the keys whose set of versions differs between two snapshots.

    ``n_before`` and ``n_after`` count the versions, and ``change_kind`` is ``added``, ``removed`` or ``changed``.
    Both snapshots are aggregated together, because joining them would fan out on duplicate keys.
    """
    snapshot = col(snapshot_col)
    versions = (
        df.filter(snapshot.isin(before, after))
        .groupBy(key, *value_cols)
        .agg(
            bool_or(snapshot == before).alias("_before"),
            bool_or(snapshot == after).alias("_after"),
        )
    )
    key_stats = versions.groupBy(key).agg(
        count_if("_before").alias("n_before"),
        count_if("_after").alias("n_after"),
        bool_or(col("_before") != col("_after")).alias("_differs"),
    )
    change_kind = (
        when(col("n_before") == 0, "added")
        .when(col("n_after") == 0, "removed")
        .otherwise("changed")
    )
    return key_stats.filter("_differs").select(
        key, change_kind.alias("change_kind"), "n_before", "n_after"
    )
