"""Storage helpers for intermediate and published data.

Intermediate data is written to the shared folder set by ``spark.checkpoint.dir``, so it survives executor loss.
Published data is written to numbered version folders. This module never deletes or overwrites files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrove.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_VERSION_GLOB = "v" + "[0-9]" * 6
_COMPLETE_MARKER = "_COMPLETE"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallygrove-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified path inside the shared folder."""
    return qualify_path(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving its partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use for large tables whose consumers benefit from column pruning."""
    folder = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_parquet(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet data from ``folders``, returning an empty DataFrame if the list is empty."""
    return spark.read.schema(schema).parquet(*folders)


def is_parquet(location: str) -> bool:
    """Return whether ``location`` names a Parquet file or folder, based on its extension."""
    return location.rstrip("/").endswith(".parquet")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def create_folder(spark: SparkSession, location: str) -> str:
    """Create a folder for task output and return its qualified path."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return qualify_path(spark, location)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def list_current_versions(spark: SparkSession, folder_glob: str) -> list[str]:
    """Return the latest complete version of each :class:`VersionedFolder` matching ``folder_glob``."""
    latest_versions = {}
    for marker in find(spark, f"{folder_glob}/{_VERSION_GLOB}/{_COMPLETE_MARKER}"):
        folder, version, _ = marker.rsplit("/", 2)
        latest_versions[folder] = f"{folder}/{version}"
    return list(latest_versions.values())


@dataclass(frozen=True)
class VersionedFolder:
    """A folder whose content is replaced by publishing new versions: ``v000001``, ``v000002`` and so on.

    A version becomes visible only once its completion marker is written. Readers therefore never see partial writes,
    and an interrupted run leaves the previous version current. Assumes a single writer at a time.
    """

    spark: SparkSession
    location: str

    def latest(self) -> str | None:
        """Return the path of the latest complete version, or ``None`` if there is none."""
        return next(iter(list_current_versions(self.spark, self.location)), None)

    def publish(self, write: Callable[[str], object]) -> str:
        """Call ``write`` with the next version's path, mark the version complete and return its path."""
        existing_versions = find(self.spark, f"{self.location}/{_VERSION_GLOB}")
        next_version = (
            int(existing_versions[-1].rpartition("/v")[2]) + 1
            if existing_versions
            else 1
        )
        version_path = qualify_path(self.spark, f"{self.location}/v{next_version:06d}")
        write(version_path)
        file_system, marker = _resolve_hadoop_path(
            self.spark, f"{version_path}/{_COMPLETE_MARKER}"
        )
        file_system.create(marker, False).close()
        return version_path


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for ``location``. PySpark has no public API for these."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
