"""Frequency counts of entities, categories, delimited list entries and months.

Every operator aggregates before it joins or ranks, so a frequent value is shuffled as just one row per task.
``by`` lists optional grouping columns, such as a snapshot tag; results are computed separately for each group.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    map_from_entries,
    month,
    months_between,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tallygrove.functions.months import (
    MONTH_NAMES,
    is_month,
    is_month_in_year,
    month_name,
    parse_month,
)
from tallygrove.functions.text import split_literal
from tallygrove.operators.joins import distinct_values
from tallygrove.operators.ranking import rank_all, top_k
from tallygrove.storage import materialize


def group_count(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows as ``n`` per combination of keys, or over the whole DataFrame if no keys are given."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def count_in_one_pass(
    df: DataFrame,
    item_arrays: Mapping[str, Column],
    only_distinct: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Build several frequency tables of ``item`` and ``n`` in one scan, for input that is expensive to compute.

    ``item_arrays`` maps each table name to the array of strings a row contributes, or null for none. A table named
    in ``only_distinct`` is reduced to one row with a null item and the distinct count of non-null items.
    """
    names = list(item_arrays)
    arrays = df.select(
        posexplode(array(*item_arrays.values())).alias("_table", "_items")
    )
    counts = group_count(
        arrays.select("_table", explode("_items").alias("item")), "_table", "item"
    )
    is_distinct_only = col("_table").isin([names.index(name) for name in only_distinct])
    increment = when(
        is_distinct_only, col("item").isNotNull().cast("bigint")
    ).otherwise(col("n"))
    totals = counts.groupBy(
        "_table", when(~is_distinct_only, col("item")).alias("item")
    ).agg(F.sum(increment).alias("n"))

    materialized_df = materialize(totals)
    tables = {
        name: materialized_df.filter(col("_table") == index).drop("_table")
        for index, name in enumerate(names)
    }
    distinct_count_exprs = [
        lit(None).cast("string").alias("item"),
        zeroifnull(F.sum("n")).alias("n"),
    ]
    return tables | {
        name: tables[name].agg(*distinct_count_exprs) for name in only_distinct
    }


def count_entities(df: DataFrame, id_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows (``n_rows``), non-null IDs (``n_ids``) and distinct IDs (``n_distinct``)."""
    has_id = col(id_column).isNotNull()
    return (
        group_count(df, *by, id_column)
        .groupBy(*by)
        .agg(
            zeroifnull(F.sum("n")).alias("n_rows"),
            zeroifnull(F.sum(when(has_id, col("n")))).alias("n_ids"),
            count(id_column).alias("n_distinct"),
        )
    )


def category_frequencies(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each value of ``column``, including null, with its count ``n`` and rank ``place``."""
    return rank_all(group_count(df, *by, column), column, by=by)


def category_shares(df: DataFrame, column: str) -> DataFrame:
    """Return each value of ``column``, including null, with its count ``n`` and its ``share`` of all rows."""
    counts = group_count(df, column)
    return counts.withColumn("share", col("n") / counts.select(F.sum("n")).scalar())


def explode_entries(
    df: DataFrame,
    column: str,
    output_column: str,
    separator: str = ",",
    clean: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace the delimited ``column`` with one ``output_column`` row per non-empty entry, keeping duplicates."""
    entries = df.withColumn("_entry", explode(split_literal(column, separator))).drop(
        column
    )
    value = clean(col("_entry")) if clean else col("_entry")
    return (
        entries.withColumn(output_column, value)
        .drop("_entry")
        .filter(col(output_column) != "")
    )


def top_entries(
    df: DataFrame,
    column: str,
    output_column: str,
    k: int,
    separator: str = ",",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` most frequent entries of a delimited column, with their count ``n`` and rank ``place``."""
    return top_k(
        group_count(
            explode_entries(df, column, output_column, separator), *by, output_column
        ),
        output_column,
        k,
        by=by,
    )


def counts_excluding(
    df: DataFrame, column: str, excluded_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each value not in the single-column ``excluded_df``. Null is never excluded."""
    return group_count(df, *by, column).join(
        distinct_values(excluded_df, column), column, "left_anti"
    )


def top_excluding(
    df: DataFrame, column: str, excluded_df: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` most frequent values not in ``excluded_df``, with their count ``n`` and rank ``place``."""
    return top_k(counts_excluding(df, column, excluded_df, by), column, k, by=by)


def listed_share(
    df: DataFrame, column: str, lookup_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's row count (``n``), the count found in ``lookup_df`` (``n_listed``) and its ``share``."""
    flagged_df = distinct_values(lookup_df, column).withColumn("_listed", lit(1))
    return (
        group_count(df, *by, column)
        .join(flagged_df, column, "left")
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("n") * zeroifnull("_listed")).alias("n_listed"),
        )
        .withColumn("share", col("n_listed") / col("n"))
    )


def monthly_counts(
    df: DataFrame,
    column: str,
    year: int | Column,
    by: Sequence[str] = (),
    fill: bool = False,
) -> DataFrame:
    """Count rows per month of ``year``, parsed from strings like ``Mar 2021``: ``month_no``, ``month_name`` and ``n``.

    Months without rows are omitted unless ``fill`` is set.
    """
    month_text = col(column)
    counts = group_count(
        df.filter(is_month_in_year(month_text, year)),
        *by,
        month(parse_month(month_text)).alias("month_no"),
    )
    if fill:
        count_maps = counts.groupBy(*by).agg(
            map_from_entries(collect_list(struct("month_no", "n"))).alias("_found")
        )
        months = count_maps.withColumn(
            "month_no", explode(sequence(lit(1), lit(len(MONTH_NAMES))))
        )
        counts = months.withColumn(
            "n", zeroifnull(try_element_at("_found", "month_no"))
        )
    return counts.select(
        *by, "month_no", month_name(col("month_no")).alias("month_name"), "n"
    )


def monthly_series(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Build a gap-filled monthly series per group: ``month_start``, row count ``n`` and running total ``n_so_far``.

    The window processes one row per month, and four-digit years limit that to fewer than 120,000 rows per group.
    """
    counts = group_count(
        df.filter(is_month(col(column))), *by, parse_month(col(column)).alias("_month")
    )
    window = Window.partitionBy(*by).orderBy("_month")
    months_to_next = months_between(lead("_month").over(window), "_month").cast("int")
    spans = counts.withColumns(
        {"n_so_far": F.sum("n").over(window), "_gap": zeroifnull(months_to_next - 1)}
    )
    return spans.withColumn("_step", explode(sequence(lit(0), "_gap"))).select(
        *by,
        add_months("_month", "_step").alias("month_start"),
        when(col("_step") == 0, col("n")).otherwise(0).alias("n"),
        "n_so_far",
    )
