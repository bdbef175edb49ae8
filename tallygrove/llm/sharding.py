"""Shard a corpus by proportional stratified interleaving, preserving its source distribution in every shard.

Rows are ranked in pseudorandom order within each source, and the ranks are spaced evenly over [0, 1). Sorting all rows
by this fraction interleaves the sources in proportion to their sizes, so any contiguous range, including any shard or
batch read from one, is a stratified sample. Both rankings are computed in slices to avoid sending an entire source to
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    least,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tallygrove.functions.draws import DEFAULT_SEED
from tallygrove.llm.tables import unpack_row, pack_row
from tallygrove.operators.ordering import add_running_totals
from tallygrove.session import shuffle_partitions


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add consecutive, zero-based ``shard`` and ``slot`` columns. Shard row counts differ by at most one.

    The pseudorandom order depends on ``seed`` and the ``key`` columns, not on the physical layout of the input.

    A null source is treated as its own source, and key values may be null, empty or long. Ties on source and key are
    broken by a hash of the full row and get consecutive ranks, so every row has its own slot. If there are fewer rows
    than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are replaced; other columns pass
    through. Empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_slices = shuffle_partitions(df.sparkSession)
    hashed = df.select(
        pack_row(),
        col(source_col).alias("source"),
        _uniform_hash(seed, *key).alias("draw"),
    )
    tie_break = xxhash64(col("row").cast("string"))
    ranked = _with_group_rank(
        hashed.withColumn("tie_break", tie_break),
        ["draw", "tie_break"],
        n_slices,
        by=["source"],
    )

    # Give each source its own offset. Otherwise all single-row sources would land in the same shard.
    fraction = (col("rank") + _uniform_hash(seed, "source")) / col("n_ranked")
    with_fraction = ranked.select("row", "source", fraction.alias("fraction"))
    interleaved = _with_group_rank(with_fraction, ["fraction", "source"], n_slices)

    sharded = interleaved.withColumn(
        "shard", expr(f"int(rank * {n_shards} div n_ranked)")
    )
    slot = expr(f"rank - (shard * n_ranked + {n_shards - 1}) div {n_shards}")
    return unpack_row(sharded.withColumn("slot", slot), ["shard", "slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory partitioned by shard, without a shuffle.

    Each file contains consecutive slots in order, and sorting a shard's files by name gives slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_group_rank(
    df: DataFrame, order_cols: Sequence[str], n_slices: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``rank`` and the group size ``n_ranked``. Assumes ``order_cols[0]`` is uniform in [0, 1]."""
    slice_id = least(floor(col(order_cols[0]) * n_slices), lit(n_slices - 1)).cast(
        "int"
    )
    with_counts = add_running_totals(
        df.withColumn("one", lit(1)), ["one"], order_cols, by, slice_id
    )
    return with_counts.select(
        *df.columns,
        (col("one_so_far") - 1).alias("rank"),
        col("one_total").alias("n_ranked"),
    )


def _uniform_hash(seed: int, *columns: str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)
