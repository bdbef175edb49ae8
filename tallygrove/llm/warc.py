"""Export pages as WARC records, and make archives compressed as a single gzip stream seekable.

A WARC file compressed as one stream is not splittable, so a single task must read it sequentially. Normalisation does
this once, rewriting each record as a separate gzip member (supported by any WARC reader) and storing the member offsets
in a sidecar index. Records can then be fetched individually, and many tasks can read one archive in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.llm.tables import join_aggregate
from tallygrove.llm.warc_files import (
    END_OF_RECORD,
    INDEX_SUFFIX,
    normalise_file,
    read_members,
)
from tallygrove.operators.joins import lookup_join
from tallygrove.session import shuffle_partitions
from tallygrove.storage import create_folder, find, stage_to_parquet

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RANGE_BYTES = 2 * 2**20

_IDENTITY_COLUMNS_DDL = "record_type string, record_id string, target_uri string"
_REPORT_SCHEMA = (
    "source string, archive string, n_records bigint, n_bytes bigint, error string"
)
_RECORD_SCHEMA = f"archive string, offset bigint, {_IDENTITY_COLUMNS_DDL}, fields map<string, string>, http_head binary, payload binary"


def build_page_records(
    pages_df: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a WARC ``record`` string per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` or now.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    record, and the others become revisit records that reference it and omit the payload.

    A null ``html`` becomes an empty payload, and long payloads are not truncated. A null ``url`` becomes
    ``about:blank``. A null id is omitted from the header and sorts lowest. Rows tied for the largest id all become
    responses, and duplicate rows produce duplicate records. Other columns are ignored, and empty input produces no
    records.
    """
    html = coalesce("html", lit(""))
    hashed_df = pages_df.select(
        "page_id",
        _escape_uri("url").alias("uri"),
        html.alias("html"),
        sha1(html).alias("digest"),
    )
    captures_df = hashed_df.withColumn(
        "record_id", _deterministic_uuid_urn(concat_ws(" ", "page_id", "uri", "digest"))
    )
    digest_groups = captures_df.where(
        octet_length("html") >= min_revisit_bytes
    ).groupBy("digest")
    originals_df = digest_groups.agg(
        F.max(struct("page_id", "record_id", "uri")).alias("original"),
        count("*").alias("n"),
    )
    joined_df = lookup_join(
        captures_df, originals_df.where("n > 1").drop("n"), ["digest"], "left"
    )

    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    warc_date = lit(
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("html"),
    }
    block = _format_message(
        "HTTP/1.1 200 OK", http_headers, when(is_revisit, "").otherwise(col("html"))
    )
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block"),
    }
    return joined_df.withColumn("block", block).select(
        _format_message("WARC/1.1", warc_headers, col("block")).alias("record")
    )


def write_records(records_df: DataFrame, output_dir: str, **options: str) -> None:
    """Write the output of :func:`build_page_records` to a new directory, one archive per task.

    ``options`` are passed to Spark's text writer.
    """
    records_df.write.options(**options).text(output_dir, lineSep=END_OF_RECORD.decode())


def normalise_archives(
    spark: SparkSession, input_path: str, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each archive at ``input_path`` to ``output_dir`` with one gzip member per record and a sidecar index.

    Returns one row per archive with its ``source``, the new ``archive``, ``n_records``, ``n_bytes`` and any ``error``.
    Record order and content are preserved, including empty, very large and duplicate records. Uncompressed and
    multi-member archives are also accepted, and empty files are skipped. For a corrupt archive, the records before the
    corruption are kept. Reruns are idempotent. ``output_dir`` must be accessible from all executors.
    """
    report_schema = to_arrow_schema(StructType.fromDDL(_REPORT_SCHEMA))

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                normalise_file(file["path"], file["target"], compression_level)
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, report_schema)

    # Append a hash of the path so that same-named files from different directories do not collide.
    stem = regexp_replace(
        substring_index("path", "/", -1), r"(\.warc|\.txt)?(\.gz)?$", ""
    )
    target_path = format_string(
        "%s/%s-%016x.warc.gz",
        lit(create_folder(spark, output_dir)),
        stem,
        xxhash64("path"),
    )
    files_df = spark.read.load(input_path, format="binaryFile").select(
        "path", target_path.alias("target")
    )
    return stage_to_parquet(
        files_df.mapInArrow(normalise_batches, _REPORT_SCHEMA), "normalised-archives"
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the indexes in ``archive_dir``: each record's ``archive``, ``offset``, ``length``, type, id and URI."""
    schema = f"offset bigint, length bigint, {_IDENTITY_COLUMNS_DDL}"
    index_df = spark.read.schema(schema).json(
        find(spark, archive_dir), pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    index_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return index_df.select(
        left(index_path, length(index_path) - len(INDEX_SUFFIX)).alias("archive"), "*"
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows, with their ``fields``, ``http_head`` and ``payload``.

    ``http_head`` and ``payload`` together form the content block. Reads are partitioned into small byte ranges, so
    large archives are spread across tasks.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, members in zip(
                batch["archive"], batch["members"], strict=True
            ):
                yield pa.RecordBatch.from_pylist(
                    list(read_members(archive.as_py(), members.as_py())), schema
                )

    ranges_df = index_df.select(
        "archive", "offset", "length", expr(f"offset div {_RANGE_BYTES}").alias("range")
    )
    range_groups = ranges_df.repartition(
        shuffle_partitions(index_df.sparkSession), "archive", "range"
    ).groupBy("archive", "range")
    members_df = range_groups.agg(
        sort_array(collect_list(struct("offset", "length"))).alias("members")
    )
    return members_df.mapInArrow(fetch_records, _RECORD_SCHEMA)


def read_page_captures(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, type and ``refers_to`` for each response or revisit.

    The size and SHA-1 digest are computed from the stored payload. Revisits take both from the response they reference.
    """
    captures_df = records_df.where("record_type IN ('response', 'revisit')").select(
        col("fields")[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        coalesce(col("fields")["warc-refers-to"], "record_id").alias("response_id"),
    )
    captures_df = stage_to_parquet(captures_df, "page-captures")
    responses_df, revisits_df = (
        captures_df.where(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_df = join_aggregate(
        revisits_df.select("page_id", "record_type", "response_id"),
        originals_df,
        "response_id",
        "left",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "response_id"
    )


def _format_message(
    start_line: str, headers: dict[str, Column], body: Column
) -> Column:
    """Format an HTTP-style message: the start line, one line per non-null header, a blank line and the body."""
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    return concat_ws("\r\n", lit(start_line), *header_lines, lit(""), body)


def _escape_uri(url_col: str) -> Column:
    """Percent-encode whitespace in the URL that would terminate or fold a header field."""
    uri = coalesce(url_col, lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _deterministic_uuid_urn(name: Column) -> Column:
    """Build a name-based UUID URN that is stable across task retries."""
    return regexp_replace(
        md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
