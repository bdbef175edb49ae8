"""Build a generalised suffix array and its LCP array by distributed prefix doubling (Manber and Myers 1993).

The input has one row per symbol, with its ``sequence``, its ``position`` in that sequence, the ``symbol`` as a
non-negative number, and ``n_left``, the length of the suffix starting there. Each round pairs a suffix's rank with the
rank of the suffix one prefix length ahead, then ranks the distinct pairs, doubling the sorted prefix length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    expr,
    lead,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tallygrove.storage import materialize

# monotonically_increasing_id() stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33
_END_OF_SEQUENCE = -1

_SUFFIX_KEY = ["sequence", "position"]
_RANK_PAIR_COLUMNS = ["head", "tail"]


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes. Identical suffixes share a rank and are deduplicated into a single entry.

    ``suffixes`` maps each ``sequence`` and ``position`` to its zero-based dense rank, ``place``. ``entries`` has one
    row per rank: the input row of its earliest suffix, plus ``lcp``, the length of the longest common prefix with the
    previous entry.
    """

    suffixes: DataFrame
    entries: DataFrame
    n_entries: int


def build_suffix_array(symbols: DataFrame, depth: int | None = None) -> SuffixArray:
    """Sort the suffixes and compute their longest common prefix (LCP) lengths.

    If ``depth`` is set, doubling stops once prefixes of that length are sorted. Suffixes that match beyond it may then
    share a rank, but every interval of the array with a common prefix of at most ``depth`` symbols is final.
    """
    depth = depth or symbols.agg(F.max("n_left")).first()[0] or 1
    n_rounds = max(1, (depth - 1).bit_length())
    suffixes = symbols.select(
        *_SUFFIX_KEY, array(col("symbol").cast("bigint")).alias("ranks")
    )
    for level in range(n_rounds):
        paired = materialize(_with_rank_pairs(suffixes, level))
        pair_ids = _assign_ordered_ids(paired.select(*_RANK_PAIR_COLUMNS).distinct())
        suffixes = paired.join(pair_ids, _RANK_PAIR_COLUMNS).select(
            *_SUFFIX_KEY, array_append("ranks", col("name")).alias("ranks")
        )
    dense_rank, n_entries = _to_dense_rank(col("ranks")[n_rounds], pair_ids)
    suffixes = materialize(
        suffixes.withColumns(
            {"place": dense_rank, "ranks": F.slice("ranks", 1, n_rounds)}
        )
    )

    first_suffixes = suffixes.groupBy("place").agg(
        F.min(struct(*_SUFFIX_KEY, "ranks")).alias("suffix")
    )
    with_lcp = _with_lcp(
        materialize(first_suffixes.select("place", "suffix.*")), suffixes, n_rounds
    )
    entries = with_lcp.select("place", *_SUFFIX_KEY, "lcp").join(symbols, _SUFFIX_KEY)
    return SuffixArray(suffixes.drop("ranks"), materialize(entries), n_entries)


def _with_rank_pairs(suffixes: DataFrame, level: int) -> DataFrame:
    """Add the ranks of each suffix's first two blocks of 2 ** level symbols. ``ranks`` holds one rank per level."""
    rank = col("ranks")[level]
    window = Window.partitionBy("sequence").orderBy("position")
    return suffixes.withColumns(
        {"head": rank, "tail": lead(rank, 2**level, _END_OF_SEQUENCE).over(window)}
    )


def _assign_ordered_ids(df: DataFrame) -> DataFrame:
    """Sort by all columns and add a monotonically increasing id as ``name``."""
    return materialize(
        df.orderBy(*df.columns).withColumn("name", monotonically_increasing_id())
    )


def _to_dense_rank(pair_id: Column, pair_ids: DataFrame) -> tuple[Column, int]:
    """Return the dense rank of ``pair_id`` in ``pair_ids`` and the number of ids. Collects one count per partition."""
    partition_sizes = dict(
        pair_ids.groupBy(shiftright("name", _ROW_BITS)).count().collect()
    )
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        shiftright(pair_id, _ROW_BITS).cast("int")
    ]
    return partition_offset + pair_id % 2**_ROW_BITS, offsets[-1]


def _with_lcp(entries: DataFrame, suffixes: DataFrame, n_rounds: int) -> DataFrame:
    """Add ``lcp``. Each step advances by the largest power of two for which adjacent entries have matching ranks."""
    previous = entries.selectExpr(
        "place + 1 AS place",
        "sequence AS other_sequence",
        "position AS other_position",
        "ranks AS other_ranks",
    )
    pairs = entries.join(previous, "place", "left").withColumn(
        "lcp", _matching_prefix_length()
    )
    for _ in range(n_rounds - 1):
        pairs = pairs.drop("ranks", "other_ranks")
        for side in ("", "other_"):
            rank_lookup = suffixes.selectExpr(
                "sequence AS in_sequence", "position AS at", f"ranks AS {side}ranks"
            )
            join_condition = expr(
                f"in_sequence = {side}sequence AND at = {side}position + lcp"
            )
            pairs = pairs.join(rank_lookup, join_condition, "left").drop(
                "in_sequence", "at"
            )
        pairs = pairs.withColumn("lcp", col("lcp") + _matching_prefix_length())
    return pairs


def _matching_prefix_length() -> Column:
    n_levels = (
        "size(filter(zip_with(ranks, other_ranks, (a, b) -> a = b), same -> same))"
    )
    return expr(f"if({n_levels} > 0, shiftleft(1, {n_levels} - 1), 0)")
