"""Schemas and file layouts of the input datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallygrove.sources.archives import UPLOAD_SCHEMA
from tallygrove.sources.delimited import LINE_SCHEMA

# Study attributes in a registry snapshot, excluding the id.
STUDY_DETAIL_FIELDS = (
    "sponsor",
    "status",
    "started",
    "completion",
    "study_type",
    "enrollment",
    "conditions",
)
TRIAL_FIELDS = ("id", *STUDY_DETAIL_FIELDS)
COMPLETED = "Completed"
REPORT_YEAR = 2021


def get_sensor_names(count: int) -> tuple[str, ...]:
    """Return the column names ``s01``, ``s02`` and so on for a machine with ``count`` sensors."""
    return tuple(f"s{number:02d}" for number in range(1, count + 1))


SENSORS = get_sensor_names(12)
LABEL = "fault_detected"


@dataclass(frozen=True)
class FileLayout:
    """Layout of a delimited file: separator, internal field names, archive member pattern and header names."""

    separator: str
    fields: tuple[str, ...]
    member_pattern: str
    titles: tuple[str, ...]

    def positions(self, names: Sequence[str] | None = None) -> dict[str, int]:
        """Map the given fields (all fields by default) to their zero-based positions."""
        return {name: self.fields.index(name) for name in names or self.fields}

    def titles_of(self, names: Sequence[str]) -> dict[str, str]:
        """Map the given fields to their header names."""
        return {
            name: self.titles[position]
            for name, position in self.positions(names).items()
        }

    def text_schema(self) -> StructType:
        """Return a schema with every field as a string column."""
        return StructType([StructField(name, StringType()) for name in self.fields])


TRIAL_LAYOUT = FileLayout(
    "|",
    TRIAL_FIELDS,
    "trials*.csv",
    (
        "Id",
        "Sponsor",
        "Status",
        "Started",
        "Completion",
        "Type",
        "Enrollment",
        "Conditions",
    ),
)
PHARMA_LAYOUT = FileLayout(
    ",",
    ("company", "parent_company", "listed_year", "remark"),
    "pharma*.csv",
    ("Company", "Parent_Company", "Listed_Year", "Remark"),
)
FAULT_LAYOUT = FileLayout(",", (*SENSORS, LABEL), "faults*.csv", (*SENSORS, LABEL))

_TRIAL_COLUMNS_DDL = ", ".join(f"{name} string" for name in TRIAL_FIELDS)
_SENSOR_COLUMNS_DDL = ", ".join(f"{name} double" for name in SENSORS)

SCHEMAS = {
    "trials": f"{_TRIAL_COLUMNS_DDL}, file_year string, received_at timestamp_ntz",
    "pharma": "company string, parent_company string, listed_year int, remark string",
    "fault_readings": f"reading_id bigint, machine_id bigint, read_at timestamp_ntz, {_SENSOR_COLUMNS_DDL}, {LABEL} int",
    "trial_lines": LINE_SCHEMA,
    "pharma_lines": LINE_SCHEMA,
    "fault_lines": LINE_SCHEMA,
    "zip_uploads": UPLOAD_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
