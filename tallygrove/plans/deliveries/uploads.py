"""Stage the members of uploaded zip archives, or read trial records directly from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygrove.datasets import TRIAL_LAYOUT, read_table
from tallygrove.sources.archives import check_archives, stage_members, unpack_distinct
from tallygrove.sources.delimited import parse_lines
from tallygrove.storage import materialize, new_scratch_path


def unpack_trials(uploads: DataFrame) -> dict[str, DataFrame]:
    """Return the trial ``records``, with their upload ID and member name, and the ``unreadable`` archives.

    Re-uploaded archives are deduplicated. Quoted fields may contain separators and line breaks. Reading the records
    also logs a warning for each skipped archive.
    """
    unpacked = unpack_distinct(
        uploads, [TRIAL_LAYOUT.member_pattern], quoted_separator=TRIAL_LAYOUT.separator
    )
    records = parse_lines(
        unpacked.lines(),
        TRIAL_LAYOUT.separator,
        TRIAL_LAYOUT.fields,
        keep=["upload_id", "member_name"],
    )
    return {"records": records, "unreadable": unpacked.unreadable()}


def read_zipped_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trial records from all distinct, readable uploads without extracting them to disk."""
    return unpack_trials(read_table(spark, data_dir, "zip_uploads"))["records"]


def stage_zip_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every upload to a staging directory and list each member with its size and checksum."""
    staged_df = stage_members(
        read_table(spark, data_dir, "zip_uploads"),
        new_scratch_path(spark, "staged-uploads"),
    )
    return materialize(staged_df.drop("path"))


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncated or corrupt uploads, which need to be requested again."""
    return (
        check_archives(read_table(spark, data_dir, "zip_uploads"))
        .filter("NOT readable")
        .drop("readable")
    )
