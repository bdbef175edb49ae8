"""Column profiling. Each summary scans the table once and returns one row per column, keyed by ``column_name``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, inline

from tallygrove.functions.names import identifier, string_literal, string_array_literal
from tallygrove.functions.numbers import all_finite, finite_sql


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot the result to one row per column and group.

    ``build_aggregates`` takes a column name and returns a mapping of output names to SQL aggregate expressions.
    """
    if not columns:
        raise ValueError("There are no columns to summarise")
    struct_exprs = []
    for name in columns:
        fields = {"column_name": string_literal(name), **build_aggregates(name)}
        struct_exprs.append(
            "struct("
            + ", ".join(f"{sql} AS {field}" for field, sql in fields.items())
            + ")"
        )
    return (
        df.groupBy(*by)
        .agg(expr(f"array({', '.join(struct_exprs)})").alias("_rows"))
        .select(*by, inline("_rows"))
    )


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, ``n_rows``, ``n_null``, ``n_nan`` and ``n_missing`` (nulls plus NaNs)."""
    dtypes = dict(df.dtypes)

    def build_aggregates(name: str) -> dict[str, str]:
        return {
            "data_type": string_literal(dtypes[name]),
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({identifier(name)})",
            "n_nan": (
                f"count_if(isnan({identifier(name)}))"
                if dtypes[name] in ("float", "double")
                else "0L"
            ),
        }

    return aggregate_per_column(df, df.columns, build_aggregates).withColumn(
        "n_missing", col("n_null") + col("n_nan")
    )


def profile_blank_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count null (``n_null``), empty or space-only (``n_blank``) and other (``n_present``) strings per column."""

    def build_aggregates(name: str) -> dict[str, str]:
        n_non_null = f"count({identifier(name)})"
        n_blank = f"count_if(trim({identifier(name)}) = '')"
        return {
            "n_null": f"count(*) - {n_non_null}",
            "n_blank": n_blank,
            "n_present": f"{n_non_null} - {n_blank}",
        }

    return aggregate_per_column(df, columns, build_aggregates, by)


def describe_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``mean``, sample ``stddev``, ``min_value`` and ``max_value`` of each column's finite values.

    Unlike ``DataFrame.describe``, the results are numeric and NaNs do not propagate into the statistics.
    """

    def build_aggregates(name: str) -> dict[str, str]:
        col_sql = identifier(name)
        return {
            "n": f"count({col_sql})",
            "mean": f"try_divide(sum({col_sql}), count({col_sql}))",
            "stddev": f"if(count({col_sql}) > 1 AND min({col_sql}) = max({col_sql}), 0D, stddev_samp({col_sql}))",
            "min_value": f"min({col_sql})",
            "max_value": f"max({col_sql})",
        }

    return aggregate_per_column(
        _nullify_non_finite(df, columns, by), columns, build_aggregates, by
    )


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``min_value`` and ``max_value`` of each column's finite values."""

    def build_aggregates(name: str) -> dict[str, str]:
        col_sql = identifier(name)
        return {
            "n": f"count({col_sql})",
            "min_value": f"min({col_sql})",
            "max_value": f"max({col_sql})",
        }

    return aggregate_per_column(
        _nullify_non_finite(df, columns), columns, build_aggregates
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per finite value, with the ``keep`` columns, ``column_no`` and ``value``.

    Columns are identified by their index in ``columns``, because grouping and joining on an integer is twice as fast.
    """
    casts_sql = ", ".join(f"double({identifier(name)})" for name in columns)
    return df.selectExpr(
        *keep, f"posexplode(array({casts_sql})) AS (column_no, value)"
    ).filter(all_finite(["value"]))


def restore_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the name at that index in ``columns``."""
    return df.withColumn(
        "column_no", get(string_array_literal(columns), "column_no")
    ).withColumnRenamed("column_no", output_col)


def add_column_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``column_no``, the 0-based index of ``column_name`` in ``columns``."""
    return df.withColumn(
        "column_no",
        (array_position(string_array_literal(columns), col("column_name")) - 1).cast(
            "int"
        ),
    )


def _nullify_non_finite(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    finite_exprs = [
        f"if({finite_sql(name)}, double({identifier(name)}), NULL) AS {identifier(name)}"
        for name in columns
    ]
    return df.selectExpr(*keep, *finite_exprs)
