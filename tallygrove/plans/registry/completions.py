"""Queries over study completion dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from tallygrove.datasets import COMPLETED, REPORT_YEAR, read_table
from tallygrove.functions.months import is_month, parse_month
from tallygrove.operators.frequency import (
    category_frequencies,
    listed_share,
    monthly_series,
)


def is_completed_in_year(year: int) -> Column:
    """Return whether a study is completed and its ``completion`` ends with ``year``, even if the month is invalid."""
    return (col("status") == COMPLETED) & col("completion").endswith(f"{year:04d}")


def completed_by_year_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed studies per ``completion`` string ending in 2021, exposing formats that strict parsing drops."""
    completed_trials = read_table(spark, data_dir, "trials").filter(
        is_completed_in_year(REPORT_YEAR)
    )
    completion_counts = category_frequencies(completed_trials, "completion")
    return completion_counts.select(
        "completion", substring("completion", 1, 3).alias("month_text"), "n", "place"
    )


def completion_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed studies for every month from each snapshot's first completion to its last, with a running total."""
    completed_trials = read_table(spark, data_dir, "trials").filter(
        col("status") == COMPLETED
    )
    return monthly_series(completed_trials, "completion", by=["file_year"])


def pharma_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of completed studies sponsored by parent pharma companies, per snapshot and completion year."""
    completion = col("completion")
    completed_trials = read_table(spark, data_dir, "trials").filter(
        (col("status") == COMPLETED) & is_month(completion)
    )
    with_year = completed_trials.withColumn(
        "completion_year", F.year(parse_month(completion))
    )
    parent_companies = read_table(spark, data_dir, "pharma").select("parent_company")
    shares = listed_share(
        with_year, "sponsor", parent_companies, by=["file_year", "completion_year"]
    )
    return shares.withColumnsRenamed({"n_listed": "n_pharma", "share": "pharma_share"})
