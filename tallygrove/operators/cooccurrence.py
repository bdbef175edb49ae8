"""Co-occurrence of entries in delimited lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count_distinct,
    explode,
    expr,
    posexplode,
    size,
    sort_array,
    transform,
    trim,
    xxhash64,
)

from tallygrove.functions.text import split_literal
from tallygrove.session import shuffle_partitions

# Each block pairs this many entries of a list with all subsequent entries.
_BLOCK_SIZE = 64


def count_cooccurrences(
    df: DataFrame, id_column: str, column: str, separator: str = ","
) -> DataFrame:
    """For each pair of different entries, count the distinct non-null IDs that have a list containing both.

    Entries are trimmed and empty ones ignored. The result has ``entry_a`` < ``entry_b`` and ``n_owners``.
    """
    pairs = generate_entry_pairs(df, id_column, column, separator)
    return pairs.groupBy("entry_a", "entry_b").agg(
        count_distinct(id_column).alias("n_owners")
    )


def generate_entry_pairs(
    df: DataFrame, id_column: str, column: str, separator: str = ","
) -> DataFrame:
    """Return ``id_column``, ``entry_a`` and ``entry_b`` at least once for each pair of entries in the same list.

    No self-join is needed. Long lists are split into blocks that are distributed across all partitions. The partition
    count is explicit, because adaptive query execution would otherwise coalesce them based on their small byte size.
    """
    entries = array_remove(
        transform(split_literal(column, separator), lambda entry: trim(entry)), ""
    )
    entry_lists = df.filter(
        col(id_column).isNotNull() & col(column).contains(separator)
    ).select(id_column, sort_array(array_distinct(entries)).alias("_entries"))
    blocks = (
        entry_lists.withColumn(
            "_start",
            expr(
                f"explode(sequence(1, greatest(size(_entries) - 1, 1), {_BLOCK_SIZE}))"
            ),
        )
        .select(
            id_column,
            F.slice("_entries", col("_start"), size("_entries")).alias("_rest"),
        )
        .distinct()
        .repartition(shuffle_partitions(df.sparkSession), xxhash64(id_column, "_rest"))
    )
    first_entries = blocks.select(
        id_column,
        "_rest",
        posexplode(F.slice("_rest", 1, _BLOCK_SIZE)).alias("_position", "entry_a"),
    )
    subsequent_entries = F.slice("_rest", col("_position") + 2, size("_rest"))
    return first_entries.select(
        id_column, "entry_a", explode(subsequent_entries).alias("entry_b")
    )
