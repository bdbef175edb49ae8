"""Helpers for applying Python functions to text columns in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12 * 2**20
CHUNK_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at :data:`BATCH_BYTES`, unless the session already configures a limit.

    Batches are held off-heap in both the JVM and Python, and ten thousand full texts would exceed a small executor's
    memory overhead.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunk_by_size(sizes: pa.Array, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices whose ``sizes`` sum to roughly ``target_size``. Rows are never split."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[Sequence]],
    added_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_ddl`` by applying ``func`` to arrays of non-null texts."""
    limit_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    fields = list(to_arrow_schema(added_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(pc.binary_length(batch["text"]), chunk_bytes):
                result = batch[chunk]
                for field, values in zip(fields, func(result["text"]), strict=True):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result.drop_columns("text")

    schema = StructType([*df.drop("text").schema, *added_schema])
    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        process_batches, schema
    )


def map_texts(
    df: DataFrame, func: Callable[[bytes], tuple], added_ddl: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``added_ddl`` by applying ``func`` to the UTF-8 bytes of each text."""
    return map_text_batches(
        df,
        lambda texts: list(zip(*map(func, texts.cast(pa.binary()).to_pylist()))),
        added_ddl,
    )
