"""Data profiling for tidy tables with any schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tallygrove.operators.distributions import histograms, kernel_density
from tallygrove.operators.profiling import describe_columns, profile_missing_values
from tallygrove.operators.quantiles import box_stats
from tallygrove.sources.delimited import read_delimited
from tallygrove.storage import stage_to_parquet

_NUMERIC_PROFILERS = {
    "summary": describe_columns,
    "box": box_stats,
    "histogram": histograms,
    "density": kernel_density,
}


def profile_table(df: DataFrame) -> dict[str, DataFrame]:
    """Profile a DataFrame's column types, missing values and numeric distributions.

    Always returns ``schema``. Adds ``summary``, ``box``, ``histogram`` and ``density`` if there are numeric columns.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    stats = (
        {
            name: profiler(df, numeric_cols)
            for name, profiler in _NUMERIC_PROFILERS.items()
        }
        if numeric_cols
        else {}
    )
    return {"schema": profile_missing_values(df)} | stats


def profile_files(
    spark: SparkSession, location: str, separator: str = ","
) -> dict[str, DataFrame]:
    """Profile any delimited files, taking column names from their header and inferring the types."""
    return profile_table(
        stage_to_parquet(read_delimited(spark, location, separator), "profiled")
    )
