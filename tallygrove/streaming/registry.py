"""Streaming versions of the five trial registry queries.

Streaming aggregations run a partial aggregation in each task before the shuffle. A skewed study or sponsor key
therefore sends only a few rows per batch to its state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
)

from tallygrove.datasets import COMPLETED, REPORT_YEAR, TRIAL_FIELDS, read_table
from tallygrove.operators.frequency import group_count, explode_entries, monthly_counts
from tallygrove.operators.joins import distinct_values
from tallygrove.operators.versions import get_latest_versions
from tallygrove.storage import new_scratch_path, stage_to_parquet
from tallygrove.streaming.live import LiveTable, upsert_streaming_aggregate, read_stream

_N_SALTS = 256


def live_distinct_studies(trials: DataFrame, folder: str) -> LiveTable:
    """Count new (``n_new``) and cumulative (``n_studies``) distinct studies per snapshot and day.

    The state holds each study's earliest received date, so late-arriving rows reassign it to the correct day.
    """
    first_seen = (
        trials.filter(col("id").isNotNull())
        .groupBy("file_year", "id")
        .agg(F.min(col("received_at").cast("date")).alias("first_day"))
    )

    def count_by_day(studies: DataFrame) -> DataFrame:
        counts = studies.groupBy("file_year", "first_day").agg(
            count("*").alias("n_new")
        )
        return counts.withColumn(
            "n_studies",
            F.sum("n_new").over(Window.partitionBy("file_year").orderBy("first_day")),
        )

    return upsert_streaming_aggregate(
        first_seen, ["file_year", "id"], folder, count_by_day
    )


def live_type_frequencies(trials: DataFrame, folder: str) -> LiveTable:
    """Count distinct records per snapshot and study type. Rows that differ only in ``received_at`` are duplicates.

    The state holds each record's SHA-256. Deduplication runs in two stages, first salted by input partition and
    then globally, so that the duplicates of one record are not all shuffled to a single task.
    """
    keys = ["file_year", "study_type"]
    record_hash = unhex(sha2(to_json(struct(*TRIAL_FIELDS, "file_year")), 256))
    salted = trials.select(
        *keys,
        record_hash.alias("record"),
        (spark_partition_id() % _N_SALTS).alias("salt"),
    )
    deduplicated = salted.dropDuplicates(["record", "salt"]).dropDuplicates(["record"])
    return upsert_streaming_aggregate(group_count(deduplicated, *keys), keys, folder)


def live_condition_counts(trials: DataFrame, folder: str) -> LiveTable:
    """Compute each condition's occurrence count and latest ``received_at`` per snapshot."""
    keys = ["file_year", "condition_name"]
    conditions = explode_entries(trials, "conditions", "condition_name")
    counts = conditions.groupBy(*keys).agg(
        count("*").alias("n"), F.max("received_at").alias("last_received")
    )
    return upsert_streaming_aggregate(counts, keys, folder)


def live_non_pharma_sponsors(
    trials: DataFrame, pharma: DataFrame, folder: str
) -> LiveTable:
    """Count rows per snapshot and sponsor, excluding parent companies in the static ``pharma`` table."""
    keys = ["file_year", "sponsor"]
    parents = stage_to_parquet(
        distinct_values(pharma.select("parent_company"), "sponsor"), "parents"
    )
    return upsert_streaming_aggregate(
        group_count(trials, *keys).join(parents, "sponsor", "left_anti"), keys, folder
    )


def live_completed_per_month(trials: DataFrame, year: int, folder: str) -> LiveTable:
    """Count completed studies for all twelve months of ``year``, using each study's latest version.

    The stream upserts the latest version of each study, and monthly counts are computed on read. A newer version
    therefore replaces the older one's contribution, and a late-arriving older version has no effect.
    """
    trials_with_id = trials.filter(col("id").isNotNull())
    latest_versions = get_latest_versions(
        trials_with_id, ["id"], ["file_year", "received_at", "status", "completion"]
    )

    def count_completed_by_month(studies: DataFrame) -> DataFrame:
        completed = studies.filter(col("status") == COMPLETED)
        return monthly_counts(
            completed, "completion", year, fill=True
        ).withColumnRenamed("n", "n_studies")

    return upsert_streaming_aggregate(
        latest_versions, ["id"], folder, count_completed_by_month
    )


def stream_distinct_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trials table and count distinct studies per snapshot and first received date."""
    trials = read_stream(spark, data_dir, "trials")
    return live_distinct_studies(
        trials, new_scratch_path(spark, "distinct-studies")
    ).catch_up()


def stream_type_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trials table and count distinct records per snapshot and study type."""
    trials = read_stream(spark, data_dir, "trials")
    return live_type_frequencies(
        trials, new_scratch_path(spark, "type-frequencies")
    ).catch_up()


def stream_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trials table and count occurrences of each condition per snapshot."""
    trials = read_stream(spark, data_dir, "trials")
    return live_condition_counts(
        trials, new_scratch_path(spark, "condition-counts")
    ).catch_up()


def stream_non_pharma_sponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trials table and count trials for every non-pharma sponsor."""
    trials = read_stream(spark, data_dir, "trials")
    pharma = read_table(spark, data_dir, "pharma")
    return live_non_pharma_sponsors(
        trials, pharma, new_scratch_path(spark, "sponsor-counts")
    ).catch_up()


def stream_completed_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trials table and count completed studies per month of 2021, using each study's latest version."""
    trials = read_stream(spark, data_dir, "trials")
    return live_completed_per_month(
        trials, REPORT_YEAR, new_scratch_path(spark, "completed-per-month")
    ).catch_up()
