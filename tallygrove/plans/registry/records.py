"""Field parsing, cohort filtering and missing-value profiling for trial records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, month, trim, year

from tallygrove.datasets import TRIAL_FIELDS, read_table
from tallygrove.functions.months import month_name, parse_month
from tallygrove.functions.numbers import parse_int
from tallygrove.operators.profiling import profile_blank_values
from tallygrove.operators.sketches import approx_distinct


def filter_cohort(
    trials: DataFrame, snapshots: Sequence[str], study_type: str, excluded_status: str
) -> DataFrame:
    """Filter trials to the given snapshots and study type, dropping ``excluded_status``. Null statuses are kept."""
    return trials.filter(
        col("file_year").isin(*snapshots)
        & (col("study_type") == study_type)
        & ~col("status").eqNullSafe(excluded_status)
    )


def filter_trial_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interventional studies from the 2020 and 2021 snapshots, excluding withdrawn ones."""
    cohort = filter_cohort(
        read_table(spark, data_dir, "trials"),
        ["2020", "2021"],
        "Interventional",
        "Withdrawn",
    )
    return cohort.select(
        col("id").alias("study_id"), "sponsor", "status", "completion", "file_year"
    )


def parse_trial_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse completion month, snapshot year and enrollment into typed columns. Malformed values become null."""
    trials = read_table(spark, data_dir, "trials").withColumn(
        "completion_month", parse_month(col("completion"))
    )
    return trials.select(
        "id",
        "completion",
        concat(lit("01"), "completion").alias("day_text"),
        "completion_month",
        year("completion_month").alias("completion_year"),
        month_name(month("completion_month")).alias("month_name"),
        parse_int(trim("file_year")).alias("snapshot_year"),
        parse_int(trim("enrollment")).alias("enrolled"),
    )


def trial_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and populated values per snapshot and trial field."""
    return profile_blank_values(
        read_table(spark, data_dir, "trials"), TRIAL_FIELDS, by=["file_year"]
    )


def approx_distinct_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct studies and sponsors per snapshot, plus a grand total row with a null ``file_year``."""
    trials = read_table(spark, data_dir, "trials")
    return approx_distinct(
        trials, {"approx_studies": "id", "approx_sponsors": "sponsor"}, by="file_year"
    )
