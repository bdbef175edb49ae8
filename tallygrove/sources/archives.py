"""Read zip archives stored in the ``zip_bytes`` column of an upload table.

Zip files are not splittable, so work is parallelised across archives. An archive is *readable* if it has a central
directory and every member decompresses. Unreadable archives are skipped and reported without failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from zipfile import ZipFile

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    octet_length,
    sha2,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.functions.quoting import unclosed_quote_pattern
from tallygrove.functions.text import is_blank
from tallygrove.operators.joins import lookup_join
from tallygrove.session import shuffle_partitions
from tallygrove.sources import unzip
from tallygrove.storage import create_folder, is_parquet, materialize

UPLOAD_SCHEMA = (
    "upload_id bigint, zip_name string, uploaded_at timestamp_ntz, zip_bytes binary"
)
PART_SCHEMA = "readable boolean, n_members int, member_name string, header string, lines array<string>"

LARGE_ARCHIVE_BYTES = 32 * 2**20

_STAGED_SCHEMA = "member_name string, readable boolean, size_bytes bigint, sha256 string, path string"

# Pickle the module by value so that workers do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)


@dataclass(frozen=True)
class UnpackedText:
    """Text members extracted from zip archives.

    ``parts`` has the archive metadata columns plus those of :data:`PART_SCHEMA`. Each archive has one summary row
    with a null ``member_name``, and one row per chunk of a member's lines.
    """

    parts: DataFrame

    def archives(self) -> DataFrame:
        """Return one row per archive, with ``readable`` and the number of matching members, ``n_members``."""
        summaries = self.parts.where(col("member_name").isNull()).drop(
            "member_name", "header", "lines"
        )
        return summaries.fillna(0, ["n_members"])

    def unreadable(self) -> DataFrame:
        """Return the archives that were skipped as unreadable."""
        return self.archives().where(~col("readable")).drop("readable", "n_members")

    def lines(self) -> DataFrame:
        """Return one row per line, with ``member_name`` and ``line_text``, excluding blank lines and headers."""
        return self.lines_and_failures().where("readable").drop("readable")

    def lines_and_failures(self) -> DataFrame:
        """Return :meth:`lines` plus a row with ``readable`` false for each skipped archive, in a single pass."""
        lines = self.parts.withColumn("line_text", explode_outer("lines"))
        is_record = (col("line_text") != col("header")) & ~is_blank("line_text")
        return lines.where(is_record | ~col("readable")).drop(
            "n_members", "header", "lines"
        )


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Read an upload table from Parquet if ``location`` ends in ``.parquet``, otherwise from zip files."""
    if is_parquet(location):
        return spark.read.schema(UPLOAD_SCHEMA).parquet(location)
    return spark.read.load(
        location, format="binaryFile", pathGlobFilter="*.zip"
    ).select(
        xxhash64("path").alias("upload_id"),
        substring_index("path", "/", -1).alias("zip_name"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        col("content").alias("zip_bytes"),
    )


def hash_uploads(uploads: DataFrame) -> DataFrame:
    """Return each ``upload_id`` with its ``size_bytes`` and the ``sha256`` digest used to detect duplicates."""
    digest = sha2("zip_bytes", 256).alias("sha256")
    size = octet_length("zip_bytes").alias("size_bytes")
    return materialize(uploads.select("upload_id", digest, size))


def unpack_distinct(
    uploads: DataFrame, patterns: Sequence[str], quoted_separator: str | None = None
) -> UnpackedText:
    """Deduplicate uploads by content, keeping the lowest ``upload_id``, then apply :func:`unpack_text`.

    Only digests are shuffled to find duplicates, which are then filtered out by id as the archives are scanned.
    """
    digests = hash_uploads(uploads)
    first_uploads = digests.groupBy("sha256").agg(F.min("upload_id").alias("upload_id"))
    duplicate_ids = digests.select("upload_id").join(
        first_uploads, "upload_id", "left_anti"
    )
    archives = lookup_join(
        uploads.drop("uploaded_at"), duplicate_ids, ["upload_id"], "left_anti"
    )
    return unpack_text(
        archives, patterns, quoted_separator, get_repartition_threshold(digests)
    )


def get_repartition_threshold(upload_sizes: DataFrame) -> int | None:
    """Return :data:`LARGE_ARCHIVE_BYTES` if any upload exceeds it, otherwise ``None``."""
    return (
        None
        if upload_sizes.where(col("size_bytes") > LARGE_ARCHIVE_BYTES).isEmpty()
        else LARGE_ARCHIVE_BYTES
    )


def unpack_text(
    archives: DataFrame,
    patterns: Sequence[str],
    quoted_separator: str | None = None,
    large_bytes: int | None = LARGE_ARCHIVE_BYTES,
) -> UnpackedText:
    """Read the UTF-8 members whose full name matches one of the glob ``patterns``.

    Lines end at LF, CRLF or EOF. With ``quoted_separator``, members are treated as delimited files with that
    separator, and a line break inside a quoted field does not end a line.

    Each archive is decompressed by a single task, but text from archives above ``large_bytes`` is then repartitioned.
    This requires a second scan; pass ``None`` to disable it.
    """
    open_quote_pattern = quoted_separator and unclosed_quote_pattern(quoted_separator)

    def extract_parts(df: DataFrame) -> DataFrame:
        return _map_archives(
            df,
            lambda archive, _: unzip.iter_text_parts(
                archive, patterns, open_quote_pattern
            ),
            PART_SCHEMA,
        )

    if large_bytes is None:
        return UnpackedText(extract_parts(archives))
    is_large = octet_length("zip_bytes") > large_bytes
    large_archive_parts = extract_parts(archives.where(is_large)).repartition(
        shuffle_partitions(archives.sparkSession)
    )
    return UnpackedText(
        extract_parts(archives.where(~is_large)).union(large_archive_parts)
    )


def check_archives(archives: DataFrame) -> DataFrame:
    """Validate each archive, replacing ``zip_bytes`` with a ``readable`` flag."""
    return _map_archives(archives, lambda archive, _: [{}], "readable boolean")


def stage_members(uploads: DataFrame, folder: str) -> DataFrame:
    """Extract every file member to ``<folder>/<upload_id>/`` on the executors when the result is evaluated.

    The result has a row per member with its ``size_bytes``, ``sha256`` and ``path``, and a row with ``readable``
    false for each unreadable upload. Tasks fail if they cannot access ``folder``, e.g. on another node's local disk.
    """
    root = create_folder(uploads.sparkSession, folder)
    return _map_archives(
        uploads.select("upload_id", "zip_bytes"),
        lambda archive, upload: unzip.extract_members(
            archive, f"{root}/{upload['upload_id']}"
        ),
        _STAGED_SCHEMA,
    )


def _map_archives(
    archives: DataFrame,
    unpack: Callable[[ZipFile, dict], Iterable[dict]],
    extra_schema: str,
) -> DataFrame:
    schema = StructType(
        [*archives.drop("zip_bytes").schema, *StructType.fromDDL(extra_schema)]
    )
    arrow_schema = to_arrow_schema(schema)
    return archives.mapInArrow(
        lambda batches: unzip.map_archives(batches, unpack, arrow_schema), schema
    )
