"""The five standard registry queries, computed per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.datasets import COMPLETED, read_table
from tallygrove.operators.frequency import (
    category_frequencies,
    count_entities,
    monthly_counts,
    top_entries,
    top_excluding,
)

TOP_CONDITIONS = 5
TOP_SPONSORS = 10


def distinct_study_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct studies, rows and non-null ids per snapshot."""
    counts = count_entities(
        read_table(spark, data_dir, "trials"), "id", by=["file_year"]
    )
    return counts.withColumnRenamed("n_distinct", "n_studies").orderBy("file_year")


def study_type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per study type in each snapshot, ranked by descending frequency."""
    return category_frequencies(
        read_table(spark, data_dir, "trials"), "study_type", by=["file_year"]
    )


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent conditions in each snapshot."""
    trials = read_table(spark, data_dir, "trials")
    ranked = top_entries(
        trials, "conditions", "condition_name", TOP_CONDITIONS, by=["file_year"]
    )
    return ranked.select("file_year", "place", "condition_name", "n")


def top_non_pharma_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's top ten sponsors by row count, excluding pharma parent companies."""
    trials = read_table(spark, data_dir, "trials")
    pharma = read_table(spark, data_dir, "pharma")
    ranked = top_excluding(
        trials,
        "sponsor",
        pharma.select("parent_company"),
        TOP_SPONSORS,
        by=["file_year"],
    )
    return ranked.select("file_year", "place", "sponsor", "n")


def completed_studies_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed studies per month of each snapshot's year, in calendar order."""
    completed = read_table(spark, data_dir, "trials").filter(col("status") == COMPLETED)
    return monthly_counts(
        completed, "completion", col("file_year"), ["file_year"]
    ).orderBy("file_year", "month_no")
