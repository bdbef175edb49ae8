"""Shared Structured Streaming utilities: a file source, a query runner and idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallygrove.datasets import SCHEMAS, get_table_path
from tallygrove.session import is_local
from tallygrove.storage import VersionedFolder, find, read_parquet

BATCH_ID = "batch_id"
COMPACTION_INTERVAL = 100
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Read a known table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches of ``max_files`` files, or by default of a size scaled to the cluster,
    so an interruption loses at most one batch of progress.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source rejects a single-file table unless its path is a glob.
    path = get_table_path(data_dir, table_name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


@dataclass(frozen=True)
class LiveTable:
    """A configured streaming query and a reader for its result, which can also be called while the query runs."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new rows every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all rows that have arrived since the last run, then stop and return the result."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _start(self, **trigger) -> StreamingQuery:
        return (
            self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class UpsertLog:
    """A keyed merge-on-read table to which each micro-batch appends only its changed rows.

    Reads return the row from the latest batch for each key. A replayed batch appends the same rows again, so neither
    replays nor files left by a partial write affect the result. Every ``compact_every`` batches the table is compacted
    into a base snapshot and a new change directory is started, so a reader never lists more than that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._changes = f"{folder}/changes"
        self._base = VersionedFolder(spark, f"{folder}/base")
        self._schema = StructType([*schema, StructField(BATCH_ID, LongType())])
        self._keys = list(keys)
        self._compact_every = compact_every

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must contain at most one row per key."""
        batch_df.write.mode("append").parquet(
            f"{self._changes_after(self._base.latest())}/{BATCH_ID}={batch_id}"
        )
        if (batch_id + 1) % self._compact_every == 0:
            self._base.publish(
                lambda version_path: self.read().write.parquet(version_path)
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_path = self._base.latest()
        updates = self._latest(
            read_parquet(
                self._spark,
                find(self._spark, self._changes_after(base_path)),
                self._schema,
            )
        )
        if base_path is None:
            return updates
        snapshot = read_parquet(self._spark, [base_path], updates.schema)
        join_condition = [snapshot[key].eqNullSafe(updates[key]) for key in self._keys]
        return updates.unionByName(snapshot.join(updates, join_condition, "left_anti"))

    def _changes_after(self, base_path: str | None) -> str:
        return f"{self._changes}/after-{base_path.rpartition('/')[2] if base_path else 'start'}"

    def _latest(self, changes: DataFrame) -> DataFrame:
        value_columns = changes.drop(*self._keys, BATCH_ID).columns
        return changes.groupBy(*self._keys).agg(
            *[max_by(name, BATCH_ID).alias(name) for name in value_columns]
        )


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    folder: str,
    view: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Upsert each micro-batch's updates to a streaming aggregate by ``keys``.

    ``view`` is applied to the stored rows on read. On a cluster with no state store provider configured, this
    selects RocksDB, because state that is never evicted would outgrow the executor heaps.
    """
    spark = aggregate.sparkSession
    if not is_local(spark) and spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB)
    upsert_log = UpsertLog(spark, folder, aggregate.schema, keys)
    writer = aggregate.writeStream.outputMode("update").foreachBatch(upsert_log.write)
    return LiveTable(writer, folder, lambda: view(upsert_log.read()))
