"""Manage tables in the session catalog. Tables are dropped before being created, so operations are idempotent."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrove.functions.names import identifier, string_literal
from tallygrove.operators.profiling import aggregate_per_column
from tallygrove.storage import qualify_path, new_scratch_path

DEFAULT_DATABASE = "tallygrove"


@dataclass(frozen=True)
class Database:
    """A database in the session catalog."""

    spark: SparkSession
    name: str

    @classmethod
    def open(cls, spark: SparkSession, name: str = DEFAULT_DATABASE) -> Database:
        """Get or create the named database, preserving any existing tables.

        A new database is created in a unique subfolder of the shared folder, so orphaned files from a previous
        session's catalog cannot block table creation or appear as table data.
        """
        location = string_literal(new_scratch_path(spark, "database"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {location}"
        )
        return cls(spark, name)

    def full_name(self, table: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{identifier(self.name)}.{identifier(table)}"

    def drop(self, table: str) -> None:
        """Drop the table if it exists. Spark deletes the data files of managed tables, but not of external tables."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")

    def register_external(
        self,
        table: str,
        location: str,
        source: str,
        schema: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Drop and re-create an external table over existing files. If omitted, ``schema`` is inferred."""
        self.drop(table)
        path = qualify_path(self.spark, location)
        return self.spark.catalog.createTable(
            self.full_name(table), path, source, schema, **(options or {})
        )

    def rebuild_managed(self, table: str, schema: str, df: DataFrame) -> DataFrame:
        """Drop and re-create a managed Parquet table with ``schema``, then insert ``df``, matching columns by name."""
        self.drop(table)
        name = self.full_name(table)
        self.spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet")
        df.select(*map(identifier, self.spark.table(name).columns)).write.insertInto(
            name
        )
        return self.spark.table(name)

    def describe(self, table: str) -> DataFrame:
        """Profile each column: ``table_name``, zero-based ``field_no``, name, type, ``n_rows`` and ``n_non_null``."""
        df = self.spark.table(self.full_name(table))
        types = dict(df.dtypes)

        def build_metric_exprs(name: str) -> dict[str, str]:
            return {
                "table_name": string_literal(table),
                "field_no": str(df.columns.index(name)),
                "data_type": string_literal(types[name]),
                "n_rows": "count(*)",
                "n_non_null": f"count({identifier(name)})",
            }

        profile_df = aggregate_per_column(df, df.columns, build_metric_exprs)
        return profile_df.select(
            "table_name", "field_no", "column_name", "data_type", "n_rows", "n_non_null"
        )
