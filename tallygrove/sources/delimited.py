"""Read, parse and write delimited text files.

Input that may be malformed is loaded as a *line table* with the columns ``line_id``, ``file_name``, ``line_no`` and
``line_text``. A file's header is its line with the lowest ``line_no``. Files are never collected in one place: headers
are found by aggregation, and all other lines are processed within their partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallygrove.functions.names import identifier, string_array_literal
from tallygrove.functions.numbers import WIDENING_TYPES, narrowest_type
from tallygrove.functions.quoting import csv_options, cut_fields, parse_field_value
from tallygrove.functions.text import is_blank, split_literal
from tallygrove.operators.joins import lookup_join
from tallygrove.session import repartition_to_cores
from tallygrove.storage import is_parquet, qualify_path, stage_to_parquet

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"


def read_delimited(
    spark: SparkSession,
    location: str,
    separator: str,
    header: bool = True,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read well-formed files with Spark's CSV reader. Without a ``schema``, an extra scan infers the types."""
    reader = spark.read.options(**csv_options(separator))
    return reader.csv(
        location, schema=schema, header=header, inferSchema=schema is None
    )


def write_delimited(df: DataFrame, location: str, separator: str) -> None:
    """Write delimited files with a header to a new folder, preserving whitespace.

    Every field is quoted, since U+FFFF and U+FEFF do not otherwise round-trip through Spark's CSV reader.
    """
    df.write.options(**csv_options(separator), quoteAll=True).csv(
        location,
        header=True,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def drop_header_rows(df: DataFrame, header: Sequence[str | None]) -> DataFrame:
    """Drop repeated header rows, which Spark's CSV reader retains, from a DataFrame of string columns."""
    header_matches = [
        col(identifier(name)).eqNullSafe(value)
        for name, value in zip(df.columns, header, strict=True)
    ]
    return df.filter(~reduce(and_, header_matches))


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a line table from Parquet if ``location`` ends in ``.parquet``, otherwise from text files."""
    if is_parquet(location):
        return spark.read.schema(LINE_SCHEMA).parquet(location)
    return read_text_lines(spark, location)


def read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files into a line table. Large files are still read in parallel blocks.

    ``line_no`` is one-based. ``line_id`` hashes it with the file path relative to ``location``, so ids stay stable
    when files are added or the input folder is moved.
    """
    raw_df = spark.read.text(location).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_position"),
        col("value").alias("line_text"),
    )
    lines = stage_to_parquet(raw_df, "lines")
    blocks = lines.groupBy("file_name", "_block").agg(
        F.max("_position").alias("_last"), count("*").alias("_n")
    )
    cumulative_count = F.sum("_n").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    offsets = blocks.select(
        "file_name", "_block", (cumulative_count - col("_last")).alias("_shift")
    )
    line_no = col("_position") + col("_shift")
    return lookup_join(lines, offsets, ["file_name", "_block"]).select(
        xxhash64(_relative_path(qualify_path(spark, location)), line_no).alias(
            "line_id"
        ),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    )


def flag_first_lines(lines: DataFrame, subset_df: DataFrame) -> DataFrame:
    """Add ``is_first`` to ``subset_df``, flagging rows that are the first line of their file in ``lines``.

    If all files start at the same line number, no join is needed and a filter on the flag is pushed down to the scan.
    """
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    min_start, max_start = first_lines.agg(
        F.min("line_no"), F.max("line_no")
    ).collect()[0]
    if min_start == max_start:
        return subset_df.withColumn("is_first", col("line_no") == lit(min_start))
    flagged_df = lookup_join(
        subset_df,
        first_lines.withColumn("is_first", lit(True)),
        ["file_name", "line_no"],
        "left",
    )
    return flagged_df.withColumn("is_first", col("is_first").isNotNull())


def get_headers(lines: DataFrame) -> DataFrame:
    """Return the ``line_text`` of each file's first line, locating it by line number before reading the text."""
    return (
        flag_first_lines(lines, lines)
        .filter("is_first")
        .select("file_name", "line_text")
    )


def get_header_names(
    lines: DataFrame, separator: str, defaults: Sequence[str]
) -> list[str]:
    """Return the first file's leading header names, or ``defaults`` if it does not yield that many distinct names."""
    header = get_headers(lines).agg(min_by("line_text", "file_name").alias("line_text"))
    names = [
        name for name in parse_lines(header, separator, defaults).collect()[0] if name
    ]
    return (
        names
        if len({name.lower() for name in names}) == len(defaults)
        else list(defaults)
    )


def flag_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header``, which is true for a file's first line and any duplicates of it in that file.

    In the common case where all files share a header, no join is needed, regardless of the number of files.
    """
    headers = get_headers(lines)
    lines = repartition_to_cores(lines)
    min_header, max_header = headers.agg(
        F.min("line_text"), F.max("line_text")
    ).collect()[0]
    if min_header == max_header:
        return lines.withColumn("is_header", col("line_text") == lit(min_header))
    flagged_df = lookup_join(
        lines,
        headers.withColumn("is_header", lit(True)),
        ["file_name", "line_text"],
        "left",
    )
    return flagged_df.withColumn("is_header", col("is_header").isNotNull())


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop each file's header line and any duplicates of it."""
    return flag_headers(lines).filter(~col("is_header")).drop("is_header")


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Keep only data lines, dropping blank lines, headers and repeated headers."""
    return drop_headers(lines).filter(~is_blank("line_text"))


def drop_first_and_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and each file's first line. Repeated headers are kept, matching CSV reader behaviour."""
    flagged_df = flag_first_lines(
        lines, repartition_to_cores(lines).filter(~is_blank("line_text"))
    )
    return flagged_df.filter(~col("is_first")).drop("is_first")


def parse_lines(
    lines: DataFrame, separator: str, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each line's leading fields into string columns, honouring quotes and retaining the ``keep`` columns."""
    field_cols = [
        parse_field_value(get("_fields", position)).alias(name)
        for position, name in enumerate(names)
    ]
    return lines.withColumn("_fields", cut_fields(col("line_text"), separator)).select(
        *keep, *field_cols
    )


def split_lines(
    lines: DataFrame,
    separator: str,
    positions: Mapping[str, int],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split lines on ``separator``, ignoring quotes, and select ``keep``, ``n_fields`` and the fields at ``positions``.

    Positions are zero-based. Empty fields remain empty strings, and out-of-range positions yield null.
    """
    field_cols = [
        get("_pieces", position).alias(name) for name, position in positions.items()
    ]
    split_df = lines.withColumn("_pieces", split_literal("line_text", separator))
    return split_df.select(*keep, size("_pieces").alias("n_fields"), *field_cols)


def infer_file_schemas(lines: DataFrame, separator: str) -> DataFrame:
    """Return ``column_name``, the narrowest ``data_type`` and ``n_values`` for each column of each unquoted file.

    Types are inferred from all non-empty values. Columns without any default to ``string``.
    """

    def explode_fields(value_alias: str) -> Column:
        return posexplode(split_literal("line_text", separator)).alias(
            "field_no", value_alias
        )

    values = (
        filter_record_lines(lines)
        .select("file_name", explode_fields("_text"))
        .filter(col("_text") != "")
    )
    field_stats = values.groupBy("file_name", "field_no").agg(
        F.max(narrowest_type(col("_text"))).alias("_type"), count("*").alias("n_values")
    )
    header_fields = get_headers(lines).select(
        "file_name", explode_fields("column_name")
    )
    return header_fields.join(field_stats, ["file_name", "field_no"], "left").select(
        "file_name",
        "field_no",
        "column_name",
        coalesce(
            get(string_array_literal(WIDENING_TYPES), "_type"), lit("string")
        ).alias("data_type"),
        zeroifnull("n_values").alias("n_values"),
    )


def _relative_path(location: str) -> Column:
    """Return ``file_name`` relative to the non-glob prefix of ``location``, or its base name if that is the file."""
    n_prefix_segments = len(
        list(takewhile(set("*?[{").isdisjoint, filter(None, location.split("/"))))
    )
    return regexp_replace("file_name", f"^(?:[^/]+/+){{0,{n_prefix_segments}}}", "")
