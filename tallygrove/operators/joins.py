"""Joins of a large DataFrame to a lookup table of unknown size, where the join key may be heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallygrove.functions.names import identifier
from tallygrove.session import shuffle_partitions
from tallygrove.storage import materialize

BROADCAST_LIMIT_CONF = "spark.tallygrove.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BYTES_PER_FIELD = 24
_HOT_KEY_SHARE = 0.001


class LookupTable:
    """A reusable right side for joins, materialized and sized once.

    It is broadcast if its estimated size is at most ``spark.tallygrove.broadcastBytes``. Otherwise both sides are
    shuffled, with each hot key's rows spread across all partitions and its lookup rows replicated to each of them.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self.keys = list(keys)
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.fits_broadcast = _estimate_size_in_bytes(self.table) <= broadcast_limit

    def join(
        self,
        df: DataFrame,
        on: Sequence[str] | None = None,
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``df`` to this table. The ``on`` columns default to the table's key names and must match their types.

        ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``null_safe``, null matches null.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be a {how} join")
        on = list(on or self.keys)
        if [df.schema[name].dataType for name in on] != [
            self.table.schema[name].dataType for name in self.keys
        ]:
            raise TypeError(
                f"The columns {on} do not have the types of the keys {self.keys}"
            )
        lookup_keys = [f"_key_{index}" for index in range(len(on))]
        lookup_df = self.table.withColumnsRenamed(
            dict(zip(self.keys, lookup_keys, strict=True))
        )
        key_pairs = [
            (col(left), col(right)) for left, right in zip(on, lookup_keys, strict=True)
        ]
        conditions = [
            left.eqNullSafe(right) if null_safe else left == right
            for left, right in key_pairs
        ]
        if self.fits_broadcast:
            return df.join(broadcast(lookup_df), conditions, how).drop(*lookup_keys)

        left_df, right_df = _repartition_for_skew(df, on, lookup_df, lookup_keys)
        joined = left_df.join(
            right_df.hint("merge"), [*conditions, col("_row_task") == col("_task")], how
        )
        return joined.drop(*lookup_keys, "_row_task", "_task")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on identically named columns, using a :class:`LookupTable`."""
    return LookupTable(lookup_df, on).join(df, how=how, null_safe=null_safe)


def anti_join(df: DataFrame, column: str, excluded_df: DataFrame) -> DataFrame:
    """Return rows whose ``column`` is not in the single-column ``excluded_df``, keeping duplicates and nulls."""
    return lookup_join(df, distinct_values(excluded_df, column), [column], "left_anti")


def subtract_keep_duplicates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Remove every row of ``left`` that appears in ``right``, using null-safe equality.

    This differs from both EXCEPT DISTINCT and EXCEPT ALL: ``[a, a, b, b]`` minus ``[b]`` is ``[a, a]``.
    """
    return lookup_join(
        left,
        right.toDF(*left.columns).distinct(),
        left.columns,
        "left_anti",
        null_safe=True,
    )


def distinct_values(df: DataFrame, output_column: str) -> DataFrame:
    """Return the distinct non-null values of a single-column DataFrame as ``output_column``."""
    return df.toDF(output_column).filter(col(output_column).isNotNull()).distinct()


def _repartition_for_skew(
    df: DataFrame, on: Sequence[str], lookup_df: DataFrame, lookup_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition both sides by join key, except for the hot keys of ``df`` (at most 1,000), which are salted.

    The salt is the row's source partition ID, so it is deterministic across task retries.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    hot_key_hashes = (
        df.select(xxhash64(*on).alias("hash"))
        .freqItems(["hash"], _HOT_KEY_SHARE)
        .first()[0]
    )

    def is_hot_key(columns: Sequence[str]) -> Column:
        hash_literals = ", ".join(f"{value}L" for value in hot_key_hashes) or "NULL"
        return expr(
            f"xxhash64({', '.join(map(identifier, columns))}) IN ({hash_literals})"
        )

    def get_hash_partition(columns: Sequence[str]) -> Column:
        return pmod(F.hash(*columns), lit(n_partitions))

    row_partition = when(is_hot_key(on), spark_partition_id() % n_partitions).otherwise(
        get_hash_partition(on)
    )
    lookup_partitions = when(
        is_hot_key(lookup_keys), sequence(lit(0), lit(n_partitions - 1))
    ).otherwise(array(get_hash_partition(lookup_keys)))
    return (
        df.withColumn("_row_task", row_partition).repartitionById(
            n_partitions, "_row_task"
        ),
        lookup_df.withColumn("_task", explode(lookup_partitions)).repartitionById(
            n_partitions, "_task"
        ),
    )


def _estimate_size_in_bytes(df: DataFrame) -> int:
    size_exprs = (
        f"coalesce(octet_length(string({identifier(name)})), 0) + {_BYTES_PER_FIELD}L"
        for name in df.columns
    )
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").collect()[0][0]
