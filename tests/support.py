"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.datasets import SCHEMAS, get_table_path
from tallygrove.operators.joins import BROADCAST_LIMIT_CONF
from tallygrove.sources.delimited import LINE_SCHEMA

# Force large-table query plans: no broadcast joins, no shuffle partition coalescing, and multiple splits per file.
LARGE_TABLE_PLANS = {
    BROADCAST_LIMIT_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.openCostInBytes": "1",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, then by their float values, with nulls last."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        float_key = [
            (math.isnan(x), 0.0 if math.isnan(x) else float(f"{x:.9g}"))
            for x in row
            if isinstance(x, float)
        ]
        return exact_key, float_key

    return sorted(records, key=sort_key)


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual_rows = rows(actual)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{get_table_path(data_dir, name)}')"
            )
        expected = conn.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        assert actual.columns == list(expected.columns)
        assert [dtype for _, dtype in actual.dtypes] == [
            _SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in duckdb_types
        ]
        assert_same_rows(actual, expected.fetchall())


def line_rows(
    files: Mapping[str, Sequence[str]], first_line_no: int = 1
) -> list[tuple]:
    """Build line table rows for the given files."""
    numbered_lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, first_line_no)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines, 1)]


def line_table(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Create a line table for the given files, with rows in reverse order."""
    return table(spark, line_rows(files)[::-1], LINE_SCHEMA)


def table(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(arrow_table(records, schema), schema)


def arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table, which Spark can load without starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in records],
        arrow_schema,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, records in tables.items():
        pq.write_table(
            arrow_table(records, SCHEMAS[name]),
            get_table_path(str(data_dir), name),
            row_group_size=64,
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from ``data_dir`` without using Spark."""
    return pq.read_table(get_table_path(data_dir, name)).to_pylist()


def build_zip(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
