"""Corpus table schemas and helpers for joining results back to their source rows.

Ids may be null or duplicated, so a *document* is identified by its id and text together. Rows that match on both are
the same document and get the same result. Documents are sorted by id, nulls last, and then by text hash.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from tallygrove.datasets import get_table_path
from tallygrove.operators.joins import lookup_join
from tallygrove.storage import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the :data:`DOCUMENT_KEY` columns, followed by ``columns``."""
    return docs.select("doc_id", xxhash64("text").alias("text_hash"), *columns)


def document_sort_key() -> Column:
    """Return :data:`DOCUMENT_KEY` as a single non-null struct that sorts in document order."""
    return struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(packed: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select the fields of ``row`` followed by ``extra_cols``, which replace any fields with the same name."""
    field_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(
        *[col("row")[name].alias(name) for name in field_names], *extra_cols
    )


def join_on_document_key(
    docs: DataFrame,
    results: DataFrame,
    how: str,
    also_on: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Join ``docs`` to ``results``, which must be unique on :data:`DOCUMENT_KEY` plus the join keys in ``also_on``.

    Document text is not shuffled as long as the measured size of ``results`` is small enough to broadcast.
    """
    also_on = also_on or {}
    packed = select_with_document_key(
        docs, pack_row(), *[value.alias(name) for name, value in also_on.items()]
    )
    joined = lookup_join(
        packed, results, [*DOCUMENT_KEY, *also_on], how, null_safe=True
    )
    return unpack_row(joined, joined.columns[len(packed.columns) :])


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate of itself whose size grows with the input.

    Adaptive query execution only splits a skewed key across tasks when both sides of the join come directly from a
    shuffle. An aggregate does not, so it is materialized first.
    """
    return df.join(materialize(aggregated), on, how)
