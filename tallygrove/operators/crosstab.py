"""Crosstabs: counts per key, with one column for each pivot value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from tallygrove.storage import materialize

_PIVOT_MAX_VALUES_CONF = "spark.sql.pivotMaxValues"


@dataclass(frozen=True)
class CrossTable:
    """Counts by ``key`` and ``pivot``. A cell is null if its key and pivot value never occur together.

    ``grid`` names its count columns by position, so that data values cannot collide with another column's name.
    """

    grid: DataFrame
    key: str
    pivot: str
    values: tuple

    def wide(self, prefix: str = "") -> DataFrame:
        """Return the wide format: one row per key and one count column named after each pivot value."""
        return self.grid.toDF(
            self.key,
            *[f"{prefix}{'null' if value is None else value}" for value in self.values],
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per cell: the key, the pivot value as a string, its 1-based ``column_no`` and ``n``."""
        counts = array(*self.grid.columns[1:]).cast("array<bigint>")
        labels = array(*[lit(value) for value in self.values]).cast("array<string>")
        return self.grid.select(
            self.key, posexplode(counts).alias("_position", "n")
        ).select(
            self.key,
            get(labels, "_position").alias(self.pivot),
            (col("_position") + 1).alias("column_no"),
            "n",
        )


def get_pivot_values(df: DataFrame, pivot: str) -> list:
    """Return the distinct ``pivot`` values, ascending. Raise if there are more than ``spark.sql.pivotMaxValues``."""
    limit = int(df.sparkSession.conf.get(_PIVOT_MAX_VALUES_CONF))
    values = [
        row[0] for row in df.select(pivot).distinct().orderBy(pivot).take(limit + 1)
    ]
    if len(values) > limit:
        raise ValueError(f"{pivot} has more than {limit} values; list the wanted ones")
    return values


def pivot_counts(
    counts: DataFrame,
    key: str,
    pivot: str,
    values: Sequence | None = None,
    count_column: str = "n",
) -> CrossTable:
    """Pivot a DataFrame with one count per key and pivot value into a crosstab.

    ``values`` defaults to the result of :func:`get_pivot_values`. If it is given, keys that occur only with other
    pivot values still get a row.
    """
    if values is None:
        counts = materialize(counts)
        values = get_pivot_values(counts, pivot)
    sum_exprs = [
        F.sum(when(col(pivot).eqNullSafe(value), col(count_column))) for value in values
    ]
    columns = [expr.alias(f"_column_{index}") for index, expr in enumerate(sum_exprs)]
    pivoted_df = (
        counts.groupBy(key).agg(*columns) if columns else counts.select(key).distinct()
    )
    return CrossTable(pivoted_df, key, pivot, tuple(values))


def build_cross_table(
    df: DataFrame,
    key: str,
    pivot: str,
    values: Sequence | None = None,
    counted: str = "*",
) -> CrossTable:
    """Build a crosstab of row counts, or of non-null counts of the column ``counted``."""
    return pivot_counts(
        df.groupBy(key, pivot).agg(count(counted).alias("n")), key, pivot, values
    )


def conditional_counts(
    df: DataFrame, key: str, pivot: str, columns: Mapping[str, object]
) -> DataFrame:
    """Count rows per key for each pivot value in ``columns`` (name to value), 0 if none, plus the total ``n_rows``."""
    counts = [
        count_if(col(pivot) == value).alias(name) for name, value in columns.items()
    ]
    return df.groupBy(key).agg(*counts, count("*").alias("n_rows"))
