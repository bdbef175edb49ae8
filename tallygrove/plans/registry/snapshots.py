"""Study change history across snapshots, and the persisted tables derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead

from tallygrove.datasets import SCHEMAS, STUDY_DETAIL_FIELDS, read_table
from tallygrove.functions.months import parse_month
from tallygrove.operators.versions import (
    find_changed_keys,
    get_latest_versions,
    find_duplicate_keys,
)
from tallygrove.sources.catalog import Database
from tallygrove.sources.published import upsert
from tallygrove.storage import new_scratch_path

SNAPSHOT_TABLE = "trial_snapshots"

# Prefer the latest snapshot, then the latest load. The detail fields are only deterministic tie-breakers.
_PRECEDENCE = ("file_year", "received_at", *STUDY_DETAIL_FIELDS)


def rebuild_snapshots(trials: DataFrame, database: Database) -> DataFrame:
    """Overwrite the managed table of all snapshots, adding ``completion_month`` as a date column."""
    parsed = trials.withColumn("completion_month", parse_month(col("completion")))
    return database.rebuild_managed(
        SNAPSHOT_TABLE, f"{SCHEMAS['trials']}, completion_month date", parsed
    )


def upsert_snapshot(snapshot: DataFrame, location: str) -> DataFrame:
    """Upsert a snapshot into the table at ``location``, inserting new studies and replacing older versions."""
    return upsert(_drop_null_ids(snapshot), location, ["id"], _PRECEDENCE)


def merge_snapshots(trials: DataFrame, location: str) -> DataFrame:
    """Upsert the snapshots in ``trials`` in year order and return the current version of every study.

    Each upsert is atomic and idempotent, so an interrupted job can be resumed by rerunning it.
    """
    current = trials.limit(0)
    for year in sorted(
        row.file_year for row in trials.select("file_year").distinct().collect()
    ):
        current = upsert_snapshot(trials.filter(col("file_year") == year), location)
    return current


def rebuild_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot table twice to demonstrate idempotency, then aggregate it by snapshot and status."""
    trials = read_table(spark, data_dir, "trials")
    database = Database.open(spark)
    rebuild_snapshots(trials, database)
    return (
        rebuild_snapshots(trials, database)
        .groupBy("file_year", "status")
        .agg(
            count("*").alias("n_rows"),
            count("completion_month").alias("n_dated"),
            F.min("completion_month").alias("first_month"),
            F.max("completion_month").alias("last_month"),
        )
    )


def merge_trial_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the yearly snapshots into a scratch table and return the current version of every study."""
    return merge_snapshots(
        read_table(spark, data_dir, "trials"),
        new_scratch_path(spark, "current-studies"),
    )


def repeated_study_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each snapshot. One version means exact duplicates; more mean conflicting rows."""
    return find_duplicate_keys(
        _drop_null_ids(read_table(spark, data_dir, "trials")),
        ["file_year", "id"],
        STUDY_DETAIL_FIELDS,
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studies added, removed or changed between the 2020 and 2021 snapshots."""
    trials = _drop_null_ids(read_table(spark, data_dir, "trials"))
    return find_changed_keys(
        trials, "id", STUDY_DETAIL_FIELDS, "file_year", before="2020", after="2021"
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies per status transition between a snapshot and the next one that contains the study.

    Rows are deduplicated to one per study and snapshot first, so heavily duplicated ids do not skew the window.
    """
    trials = _drop_null_ids(read_table(spark, data_dir, "trials"))
    study_window = Window.partitionBy("id").orderBy("file_year")
    transitions = get_latest_versions(
        trials, ["id", "file_year"], ["received_at", "status"]
    ).select(
        col("file_year").alias("from_year"),
        lead("file_year").over(study_window).alias("to_year"),
        col("status").alias("from_status"),
        lead("status").over(study_window).alias("to_status"),
    )
    return (
        transitions.filter("to_year IS NOT NULL")
        .groupBy(*transitions.columns)
        .agg(count("*").alias("n_studies"))
    )


def _drop_null_ids(trials: DataFrame) -> DataFrame:
    return trials.filter(col("id").isNotNull())
