"""Profile the readings: class balance, missing values, summary statistics and data for common plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygrove.datasets import LABEL, SENSORS, read_table
from tallygrove.functions.numbers import is_binary_label
from tallygrove.operators.correlation import compute_correlations
from tallygrove.operators.distributions import histograms, kernel_density
from tallygrove.operators.frequency import category_shares
from tallygrove.operators.profiling import describe_columns, profile_missing_values
from tallygrove.operators.quantiles import (
    box_stats,
    exact_quantiles,
    find_outliers,
    sketched_box_stats,
)
from tallygrove.operators.sampling import sample_rows
from tallygrove.plans.faults.preparation import SAMPLE_FRACTION

NUMERIC_COLUMNS = (*SENSORS, LABEL)
SAMPLE_HISTOGRAM_BINS = 10


def fault_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of readings per label value, including null and unexpected values."""
    return category_shares(read_table(spark, data_dir, "fault_readings"), LABEL)


def fault_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the null and NaN counts for every column of the readings."""
    return profile_missing_values(read_table(spark, data_dir, "fault_readings"))


def describe_fault_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of the finite values of each sensor and the label."""
    return describe_columns(
        read_table(spark, data_dir, "fault_readings"), NUMERIC_COLUMNS
    )


def describe_sensors_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's statistics and exact median per label value, to compare faulty and normal readings."""
    readings = read_table(spark, data_dir, "fault_readings")
    stats = describe_columns(readings, SENSORS, by=[LABEL]).withColumnRenamed(
        "column_name", "sensor"
    )
    medians = exact_quantiles(readings, SENSORS, {"median": 0.5}, by=[LABEL])
    medians = medians.select(col(LABEL).alias("label"), "column_name", "median")
    join_condition = col(LABEL).eqNullSafe(col("label")) & (
        col("sensor") == col("column_name")
    )
    return stats.join(medians, join_condition, "left").select(
        LABEL, "sensor", "n", "mean", "stddev", "min_value", "median", "max_value"
    )


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise linear and rank correlations of the sensors and the label, to identify redundant features.

    Only readings valid for training are included: those with finite sensor values and a label of 0 or 1.
    """
    return compute_correlations(
        read_table(spark, data_dir, "fault_readings").filter(
            is_binary_label(col(LABEL))
        ),
        NUMERIC_COLUMNS,
    )


def column_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each sensor and the label."""
    return box_stats(read_table(spark, data_dir, "fault_readings"), NUMERIC_COLUMNS)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's box plot statistics from approximate quartiles, in two scans and without sorting."""
    stats = sketched_box_stats(read_table(spark, data_dir, "fault_readings"), SENSORS)
    return stats.withColumnRenamed("column_name", "sensor")


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sensor value outside the Tukey fences, with its reading's machine and label."""
    outliers = find_outliers(
        read_table(spark, data_dir, "fault_readings"),
        SENSORS,
        keep=["reading_id", "machine_id", LABEL],
    )
    renamed_df = outliers.withColumnsRenamed(
        {"column_name": "sensor", "value": "sensor_value"}
    )
    return renamed_df.select(
        "reading_id", "sensor", "sensor_value", "side", "machine_id", LABEL
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 36 equal-width bins for each sensor and the label."""
    return histograms(read_table(spark, data_dir, "fault_readings"), NUMERIC_COLUMNS)


def sampled_column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-bin histograms on a deterministic 20% sample of the readings, for a quick preview."""
    sample = sample_rows(
        read_table(spark, data_dir, "fault_readings"), "reading_id", SAMPLE_FRACTION
    )
    return histograms(sample, NUMERIC_COLUMNS, SAMPLE_HISTOGRAM_BINS).select(
        "column_name", "bin_no", "low_edge", "n"
    )


def column_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point kernel density estimate for each sensor and the label, to overlay on its histogram."""
    return kernel_density(
        read_table(spark, data_dir, "fault_readings"), NUMERIC_COLUMNS
    )
