"""Data profiling for a batch of fault files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygrove.datasets import LABEL, SENSORS, get_table_path
from tallygrove.functions.numbers import parse_double
from tallygrove.operators.distributions import histograms, kernel_density
from tallygrove.operators.frequency import category_shares
from tallygrove.operators.profiling import describe_columns, profile_missing_values
from tallygrove.operators.quantiles import box_stats
from tallygrove.plans.deliveries.files import sensor_fields, sensors_in_header
from tallygrove.sources.delimited import read_lines, filter_record_lines
from tallygrove.sources.published import publish_tables
from tallygrove.storage import new_scratch_path, stage_to_parquet


def profile_fault_files(
    spark: SparkSession, location: str, sensors: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Profile the row count, types, missing values, statistics and class balance of fault files.

    All fields are parsed as numbers. ``summary`` has per-column statistics, where ``n_missing`` counts anything other
    than a finite number. ``schema`` has each column's type and its null and NaN counts. ``class_balance``,
    ``label_box``, ``label_histogram`` and ``label_density`` describe the label distribution. ``sensors`` defaults to
    all columns except the last.
    """
    lines = read_lines(spark, location)
    fields = sensor_fields(
        filter_record_lines(lines), sensors or sensors_in_header(lines)
    )
    records = stage_to_parquet(
        fields.withColumn(LABEL, parse_double(col(LABEL))), "fault-records"
    )
    n_rows = lit(records.count()).cast("bigint")
    count_cols = [n_rows.alias("n_rows"), (n_rows - col("n")).alias("n_missing")]
    stats = describe_columns(records, records.columns)
    return {
        "summary": stats.select(
            "column_name", *count_cols, "mean", "stddev", "min_value", "max_value"
        ),
        "schema": profile_missing_values(records),
        "class_balance": category_shares(records, LABEL),
        "label_box": box_stats(records, [LABEL]),
        "label_histogram": histograms(records, [LABEL]),
        "label_density": kernel_density(records, [LABEL]),
    }


def fault_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all profile tables for the input fault files and return the per-column summary."""
    report = profile_fault_files(
        spark, get_table_path(data_dir, "fault_lines"), SENSORS
    )
    return publish_tables(spark, report, new_scratch_path(spark, "fault-profile"))[
        "summary"
    ]
