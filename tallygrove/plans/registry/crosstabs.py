"""Crosstabs that compare counts across snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sequence

from tallygrove.datasets import COMPLETED, read_table
from tallygrove.functions.months import MONTH_NAMES, month_name
from tallygrove.operators.crosstab import (
    CrossTable,
    conditional_counts,
    build_cross_table,
    get_pivot_values,
    pivot_counts,
)
from tallygrove.operators.frequency import (
    counts_excluding,
    group_count,
    explode_entries,
    monthly_counts,
)
from tallygrove.operators.ranking import top_k
from tallygrove.plans.registry.questions import TOP_CONDITIONS, TOP_SPONSORS

# Snapshots with a fixed column in the sponsor crosstab, oldest first.
SNAPSHOTS = ("2019", "2020", "2021")


def types_by_snapshot(trials: DataFrame) -> CrossTable:
    """Build a crosstab of row counts by study type for every snapshot in the data, in wide or long format."""
    return build_cross_table(trials, "study_type", "file_year")


def top_k_with_snapshot_counts(
    counts: DataFrame,
    item_col: str,
    k: int,
    snapshots: Sequence[str],
    ranked_in: str | None = None,
) -> DataFrame:
    """Pivot ``counts`` to one column per snapshot and return the top ``k`` items, ordered by ``place``.

    Items are ranked by their count in the ``ranked_in`` snapshot, which defaults to the last one.
    """
    pivoted = pivot_counts(counts, item_col, "file_year", snapshots).wide("year_")
    if not snapshots:
        return pivoted.withColumn("place", lit(1)).limit(0)
    count_col = f"year_{ranked_in or snapshots[-1]}"
    return top_k(
        pivoted.filter(col(count_col).isNotNull()), item_col, k, count=count_col
    ).orderBy("place")


def crosstab_types_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosstab of study types by snapshot in long format, with null where a type is absent."""
    return types_by_snapshot(read_table(spark, data_dir, "trials")).cells()


def crosstab_types_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosstab of study types by snapshot with a ``year_<year>`` count column for each year in the data."""
    return types_by_snapshot(read_table(spark, data_dir, "trials")).wide("year_")


def crosstab_listed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a non-null ``completion`` per study type in the 2020 and 2021 snapshots."""
    trials = read_table(spark, data_dir, "trials")
    return build_cross_table(
        trials, "study_type", "file_year", ["2020", "2021"], counted="completion"
    ).wide("year_")


def sponsor_counts_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per sponsor in each snapshot from 2019 to 2021 and in total, with zero where a sponsor is absent."""
    year_columns = {f"year_{year}": year for year in SNAPSHOTS}
    return conditional_counts(
        read_table(spark, data_dir, "trials"), "sponsor", "file_year", year_columns
    )


def top_conditions_across_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's top five conditions, with their occurrence counts in every snapshot."""
    trials = read_table(spark, data_dir, "trials")
    counts = group_count(
        explode_entries(trials, "conditions", "condition_name"),
        "file_year",
        "condition_name",
    )
    return top_k_with_snapshot_counts(
        counts, "condition_name", TOP_CONDITIONS, get_pivot_values(trials, "file_year")
    )


def top_sponsors_across_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot's top ten non-pharma sponsors, with their row counts in every snapshot."""
    trials = read_table(spark, data_dir, "trials")
    pharma = read_table(spark, data_dir, "pharma")
    counts = counts_excluding(
        trials, "sponsor", pharma.select("parent_company"), by=["file_year"]
    )
    return top_k_with_snapshot_counts(
        counts, "sponsor", TOP_SPONSORS, get_pivot_values(trials, "file_year")
    )


def completed_months_across_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed studies for all twelve months, with one column per year computed from that year's snapshot."""
    trials = read_table(spark, data_dir, "trials")
    completed = trials.filter(col("status") == COMPLETED)
    counts = monthly_counts(completed, "completion", col("file_year"), by=["file_year"])
    calendar = spark.tvf.explode(sequence(lit(1), lit(len(MONTH_NAMES)))).toDF(
        "month_no"
    )
    all_months = counts.unionByName(calendar, allowMissingColumns=True)
    pivoted = pivot_counts(
        all_months, "month_no", "file_year", get_pivot_values(trials, "file_year")
    ).wide("year_")
    labelled = pivoted.select(
        "month_no",
        month_name(col("month_no")).alias("month_name"),
        *pivoted.columns[1:],
    )
    return labelled.orderBy("month_no")
