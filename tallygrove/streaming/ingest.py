"""Streaming ingestion of uploaded trial archives, deduplicated by content hash."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tallygrove.datasets import TRIAL_LAYOUT
from tallygrove.operators.joins import lookup_join
from tallygrove.sources.archives import (
    PART_SCHEMA,
    UnpackedText,
    hash_uploads,
    get_repartition_threshold,
    unpack_text,
)
from tallygrove.storage import (
    VersionedFolder,
    list_current_versions,
    find,
    read_parquet,
    new_scratch_path,
)
from tallygrove.streaming.live import COMPACTION_INTERVAL, LiveTable, read_stream

_LEDGER_SCHEMA = (
    "sha256 string, n_uploads bigint, readable boolean, n_members int, n_lines bigint"
)
_TEXT_SCHEMA = f"sha256 string, {PART_SCHEMA}"


@dataclass(frozen=True)
class ArchiveStore:
    """Storage for the trial lines of all ingested archives, with a ledger of those archives.

    Each batch commits its lines and ledger entries atomically, so an interrupted batch leaves no visible output and
    a replay of a committed batch is skipped. Archive bytes are never kept in streaming state.

    Batches are grouped into series of ``compact_every``, and the first batch of each series writes a full snapshot
    of the ledger. A batch therefore never lists or reads more than one series.
    """

    spark: SparkSession
    folder: str
    compact_every: int = COMPACTION_INTERVAL

    def load(self, uploads: DataFrame, batch_id: int) -> None:
        """Record a micro-batch's upload counts and extract the archives that are not yet in the ledger."""
        batch_folder = VersionedFolder(
            self.spark, f"{self._series(batch_id)}/{batch_id}"
        )
        if batch_folder.latest() is None:
            batch_folder.publish(
                lambda version_path: self._write(uploads, batch_id, version_path)
            )

    def archives(self) -> DataFrame:
        """Return one row per distinct archive with its ``readable`` flag and upload, member and line counts."""
        newest_first = reversed(find(self.spark, f"{self.folder}/batches/*"))
        series_path = next(
            (
                path
                for path in newest_first
                if list_current_versions(self.spark, f"{path}/*")
            ),
            self._series(0),
        )
        return _aggregate_ledger_entries(
            self._read(series_path, "ledger", _LEDGER_SCHEMA)
        )

    def lines(self) -> DataFrame:
        """Return ``sha256``, ``member_name`` and ``line_text`` for every ingested line."""
        return UnpackedText(
            self._read(f"{self.folder}/batches/*", "text", _TEXT_SCHEMA)
        ).lines()

    def _write(self, uploads: DataFrame, batch_id: int, version_path: str) -> None:
        ledger = self._read(self._series(batch_id - 1), "ledger", _LEDGER_SCHEMA)
        hashed_uploads = hash_uploads(uploads)
        upload_counts = hashed_uploads.groupBy("sha256").agg(
            F.min("upload_id").alias("upload_id"), count("*").alias("n_uploads")
        )
        new_keys = upload_counts.join(ledger, "sha256", "left_anti").select(
            "upload_id", "sha256"
        )
        new_archives = lookup_join(uploads, new_keys, ["upload_id"]).select(
            "sha256", "zip_bytes"
        )
        unpacked = unpack_text(
            new_archives,
            [TRIAL_LAYOUT.member_pattern],
            large_bytes=get_repartition_threshold(hashed_uploads),
        )
        unpacked.parts.write.parquet(f"{version_path}/text")

        loaded = UnpackedText(
            read_parquet(self.spark, [f"{version_path}/text"], _TEXT_SCHEMA)
        )
        entries = [
            upload_counts,
            loaded.archives(),
            loaded.lines().select("sha256", lit(1).alias("n_lines")),
        ]
        if batch_id % self.compact_every == 0:
            entries.append(ledger)
        all_entries = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), entries
        )
        _aggregate_ledger_entries(all_entries).write.parquet(f"{version_path}/ledger")

    def _series(self, batch_id: int) -> str:
        return f"{self.folder}/batches/{batch_id // self.compact_every:08d}"

    def _read(self, series_path: str, table: str, schema: str) -> DataFrame:
        batch_paths = list_current_versions(self.spark, f"{series_path}/*")
        return read_parquet(
            self.spark, [f"{batch_path}/{table}" for batch_path in batch_paths], schema
        )


def live_archive_ingest(uploads: DataFrame, folder: str) -> LiveTable:
    """Ingest a stream of uploads into the :class:`ArchiveStore` at ``folder``. The result table lists its archives."""
    store = ArchiveStore(uploads.sparkSession, folder)
    return LiveTable(
        uploads.writeStream.foreachBatch(store.load), folder, store.archives
    )


def stream_zip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploads table and return an ingestion summary for each distinct archive."""
    uploads = read_stream(spark, data_dir, "zip_uploads")
    return live_archive_ingest(
        uploads, new_scratch_path(spark, "archive-store")
    ).catch_up()


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries per archive. Only the batch that extracted an archive sets ``readable``."""
    return entries.groupBy("sha256").agg(
        F.sum("n_uploads").alias("n_uploads"),
        F.max("readable").alias("readable"),
        zeroifnull(F.max("n_members")).alias("n_members"),
        zeroifnull(F.sum("n_lines")).alias("n_lines"),
    )
