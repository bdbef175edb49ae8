"""Pairwise Pearson and exact Spearman correlations between the columns of a DataFrame.

Both are the cosine similarity of two centred columns, so one aggregation of products covers all pairs. Ranks are
computed in slices over distinct values only and then joined back, so even a heavily skewed value is ranked as one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    signum,
    when,
)

from tallygrove.functions.names import identifier, string_array_literal
from tallygrove.functions.numbers import all_finite
from tallygrove.operators.frequency import group_count
from tallygrove.operators.joins import lookup_join
from tallygrove.operators.ordering import add_running_totals
from tallygrove.operators.profiling import column_ranges, unpivot_finite_values
from tallygrove.storage import stage_to_parquet


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` for each ``column_a`` and later ``column_b`` over the ``n`` all-finite rows.

    Ties get their average rank, and negative zero equals zero. Both coefficients are null if a column is constant or
    there are fewer than two rows. Otherwise they are in [-1, 1], regardless of the magnitude of the values.
    """
    if len(columns) < 2:
        raise ValueError("A correlation needs two columns")
    aliases = [f"x{index}" for index in range(len(columns))]
    # Adding zero normalises negative zero to zero.
    values = [col(identifier(column)).cast("double") + 0.0 for column in columns]
    indexed_df = (
        df.filter(all_finite(columns))
        .select(monotonically_increasing_id(), *values)
        .toDF("row_id", *aliases)
    )
    staged_df = stage_to_parquet(indexed_df, "complete-rows")

    pearson = _compute_cosine_similarities(
        _centred_values(staged_df, aliases), columns, "pearson"
    )
    spearman = _compute_cosine_similarities(
        _centred_ranks(staged_df, aliases), columns, "spearman"
    )
    return pearson.join(spearman, ["column_a", "column_b", "n"])


def _centred_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean-centre each column after rescaling it so that squares neither overflow nor underflow."""
    ranges = column_ranges(df, columns).collect()
    scaled_df = df.select(
        *[
            _rescale(row.column_name, row.min_value or 0.0, row.max_value or 0.0)
            for row in ranges
        ]
    )
    means = scaled_df.agg(*map(avg, columns)).first()
    return scaled_df.withColumns(
        {
            name: col(name) - (mean or 0.0)
            for name, mean in zip(columns, means, strict=True)
        }
    )


def _rescale(column: str, min_value: float, max_value: float) -> Column:
    """Scale the offset from the minimum into [0, 4]. The divisor is a power of two to avoid rounding error."""
    scale = math.ldexp(0.5, math.frexp(max(abs(min_value), abs(max_value)))[1])
    return (col(column) / scale - min_value / scale).alias(column)


def _centred_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with twice its mean-centred rank: the count of smaller values minus that of larger ones."""
    values = unpivot_finite_values(df, columns, keep=["row_id"])
    join_keys = ["column_no", "value"]
    totals = add_running_totals(
        group_count(values, *join_keys), ["n"], ["value"], by=["column_no"]
    )
    ranks = totals.selectExpr(*join_keys, "double(2 * n_so_far - n - n_total) AS rank")
    pivot_exprs = [
        expr(f"max(if(column_no = {index}, rank, NULL)) AS {name}")
        for index, name in enumerate(columns)
    ]
    return (
        lookup_join(values, ranks, join_keys)
        .groupBy("row_id")
        .agg(*pivot_exprs)
        .drop("row_id")
    )


def _compute_cosine_similarities(
    centred_df: DataFrame, labels: Sequence[str], output_column: str
) -> DataFrame:
    """Compute the cosine similarity of each column pair, named by ``labels``; null if either column is all zeros."""
    columns = centred_df.columns
    lower_triangle = (
        ", ".join(f"sum({other} * {name})" for other in columns[: index + 1])
        for index, name in enumerate(columns)
    )
    products = array(*[expr(f"array({sums})") for sums in lower_triangle])
    pairs = (
        centred_df.agg(count("*").alias("n"), products.alias("products"))
        .select("*", posexplode(string_array_literal(labels)).alias("b", "column_b"))
        .select(
            "*",
            posexplode(F.slice(string_array_literal(labels), 1, col("b"))).alias(
                "a", "column_a"
            ),
        )
    )
    cosine = expr("try_divide(products[b][a], sqrt(products[a][a] * products[b][b]))")
    clamped = when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine)
    return pairs.select("column_a", "column_b", "n", clamped.alias(output_column))
