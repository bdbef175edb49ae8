"""Resolve columns by header name in a line table whose files may have different layouts."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    lower,
    struct,
    transform,
)

from tallygrove.functions.names import string_array_literal
from tallygrove.functions.quoting import cut_fields, parse_field_value
from tallygrove.functions.text import is_blank, split_literal
from tallygrove.operators.joins import lookup_join
from tallygrove.session import repartition_to_cores
from tallygrove.sources.delimited import get_headers
from tallygrove.storage import materialize

_MISSING_POSITION = -1

logger = logging.getLogger(__name__)


class HeaderMappedFiles:
    """Resolve column positions per file from ``header_names``, a mapping of output column to header name.

    Matching is case-insensitive and uses the first match. Files missing a required column are skipped. If ``quoted``
    is false, lines are split on every separator and empty fields remain empty strings.

    Most input files share a header. Its layout is applied as a literal and only the remaining files need a lookup,
    so the join does not shuffle the lines, regardless of how many files use the common header.
    """

    def __init__(
        self,
        lines: DataFrame,
        separator: str,
        header_names: Mapping[str, str],
        quoted: bool = True,
    ):
        self.separator = separator
        self.titles = dict(header_names)
        self.quoted = quoted
        header_fields = transform(self._cut(), lambda field: lower(self._value(field)))
        positions = transform(
            string_array_literal(self.titles.values()),
            lambda name: array_position("_found", lower(name)).cast("int") - 1,
        )
        layouts = (
            get_headers(lines)
            .withColumn("_found", header_fields)
            .withColumnRenamed("line_text", "_header")
        )
        self._layouts = materialize(
            layouts.select("file_name", "_header", positions.alias("_positions"))
        )
        self._lines = lines

    def skipped(self) -> DataFrame:
        """Return the ``file_name`` of each skipped file, with an array of its missing header names in ``lacks``."""
        header_names = string_array_literal(self.titles.values())
        missing_names = F.filter(
            header_names, lambda _, index: get("_positions", index) == _MISSING_POSITION
        )
        return self._layouts.filter(_has_missing_columns()).select(
            "file_name", missing_names.alias("lacks")
        )

    def warn_of_skipped(self, location: str) -> None:
        """If any files are skipped, log a warning with the count and the first skipped file."""
        n_skipped, first = (
            self.skipped().agg(count("*"), F.min(struct("file_name", "lacks"))).first()
        )
        if n_skipped:
            message = "%d files at %s are skipped for lack of a column; %s lacks %s"
            logger.warning(
                message, n_skipped, location, first.file_name, ", ".join(first.lacks)
            )

    def lines(self) -> DataFrame:
        """Return all lines, flagging headers (including repeats) as ``is_header`` and skipped files as ``is_skipped``."""
        lines = repartition_to_cores(self._lines)
        top_layouts = (
            self._layouts.groupBy("_header", "_positions")
            .count()
            .orderBy(desc("count"), "_header")
            .take(2)
        )
        common_header, common_positions = (
            top_layouts[0][:2] if top_layouts else ("", [])
        )
        header = lit(common_header)
        positions = lit(common_positions).cast("array<int>")
        if len(top_layouts) > 1:
            lines = lookup_join(
                lines,
                self._layouts.filter(col("_header") != header),
                ["file_name"],
                "left",
            )
            header = coalesce("_header", header)
            positions = coalesce("_positions", positions)
        mapped_df = lines.withColumns(
            {"is_header": col("line_text") == header, "_positions": positions}
        )
        return mapped_df.withColumn("is_skipped", _has_missing_columns()).drop(
            "_header"
        )

    def fields(self, lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the ``keep`` columns and mapped fields from rows of :meth:`lines`. Out-of-range fields are null."""
        raw_fields = (
            expr(f"get(_fields, get(_positions, {index}))")
            for index in range(len(self.titles))
        )
        field_cols = [
            self._value(field).alias(name)
            for name, field in zip(self.titles, raw_fields, strict=True)
        ]
        return lines.withColumn("_fields", self._cut()).select(*keep, *field_cols)

    def records(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return parsed records, excluding blank lines, headers, repeated headers and skipped files."""
        is_record = ~col("is_skipped") & ~col("is_header") & ~is_blank("line_text")
        return self.fields(self.lines().filter(is_record), keep)

    def _cut(self) -> Column:
        return (cut_fields if self.quoted else split_literal)(
            col("line_text"), self.separator
        )

    def _value(self, raw_field: Column) -> Column:
        return parse_field_value(raw_field) if self.quoted else raw_field


def get_first_file_columns(lines: DataFrame, separator: str) -> list[str]:
    """Return the column names in the unquoted header of the first file by name, or ``[]`` if there are no files."""
    header_row = lines.orderBy("file_name", "line_no").select("line_text").first()
    return header_row.line_text.split(separator) if header_row else []


def _has_missing_columns() -> Column:
    return array_contains("_positions", _MISSING_POSITION)
