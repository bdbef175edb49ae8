"""Rank items by descending count, breaking ties by item in code point order with nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from tallygrove.operators.ordering import add_row_numbers

# For rank limits up to this threshold, Spark prunes each group to its top rows before the window's shuffle.
_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def rank_all(
    counts: DataFrame, item_col: str, count: str = "n", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based rank within each ``by`` group, to every row."""
    return add_row_numbers(counts, _ranking_order(item_col, count), by).withColumn(
        "place", col("place").cast("int")
    )


def top_k(
    counts: DataFrame,
    item_col: str,
    k: int,
    count: str = "n",
    by: Sequence[str] = (),
    skip: int = 0,
) -> DataFrame:
    """Return the top ``k`` rows per group after skipping the first ``skip``, with their rank in ``place``."""
    if k < 0 or skip < 0:
        raise ValueError("k and skip must not be negative")
    max_rank = skip + k
    if max_rank < int(counts.sparkSession.conf.get(_GROUP_LIMIT_CONF)):
        ranked_df = counts.withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*by).orderBy(*_ranking_order(item_col, count))
            ),
        )
    else:
        ranked_df = rank_all(counts, item_col, count, by)
    return ranked_df.filter((col("place") <= max_rank) & (col("place") > skip))


def _ranking_order(item_col: str, count: str) -> list[Column]:
    return [desc(count), asc_nulls_last(item_col)]
