"""Streaming I/O for a single WARC file (ISO 28500) within a task, processing records in chunks to bound memory use."""

from __future__ import annotations

import gzip
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

END_OF_RECORD = b"\r\n\r\n"
INDEX_SUFFIX = ".index.jsonl"

_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: its raw header (``head``), ``fields`` keyed by lowercase name, and content ``block``.

    ``block`` must be consumed before reading the next record.
    """

    head: bytes
    fields: dict[str, str]
    block: Iterator[bytes]

    def identity(self) -> dict[str, str | None]:
        """Return the record type, id and target URI to store in the index."""
        column_to_field = {
            "record_type": "warc-type",
            "record_id": "warc-record-id",
            "target_uri": "warc-target-uri",
        }
        return {
            column: self.fields.get(field) for column, field in column_to_field.items()
        }


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Parse records from a decompressed stream. Blocks are delimited by Content-Length, regardless of their content."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("A record does not start with its version")
        header, fields, name = bytearray(line), {}, ""
        while line not in (b"\r\n", b"\n"):
            line = stream.readline(_MAX_HEADER_BYTES)
            header += line
            if not line or len(header) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("The fields of a record do not end")
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] += f" {text.strip()}"
            elif ":" in text:
                name, value = text.split(":", 1)
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("A record does not state its length")
        yield WarcRecord(
            bytes(header), fields, _read_chunks(stream, int(fields["content-length"]))
        )


def normalise_file(source: str, target: str, compression_level: int) -> dict:
    """Rewrite ``source`` to ``target`` in a single pass, with one gzip member and one index line per record.

    Corruption is reported in ``error``. In that case the file is read a second time, so that the output contains only
    the complete records before the corruption. Storage errors are raised.
    """
    report = {"source": source, "archive": target, "error": None}
    try:
        _write_archive_and_index(source, target, compression_level, report)
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        report["error"] = str(exc)
        _write_archive_and_index(
            source, target, compression_level, report, n_whole=report["n_records"]
        )
    return report


def read_members(archive_path: str, members: list[dict]) -> Iterator[dict]:
    """Read and decompress the record at each ``offset`` and ``length`` without scanning the rest of the archive."""
    with _open_input(archive_path) as stream:
        for member in members:
            stream.seek(member["offset"])
            record = next(
                parse_records(
                    io.BytesIO(
                        zlib.decompress(stream.read(member["length"]), _GZIP_WBITS)
                    )
                )
            )
            block = b"".join(record.block)
            header_end = record.fields.get("content-type", "").startswith(
                "application/http"
            ) and _HEADER_END_PATTERN.search(block)
            payload_start = header_end.end() if header_end else 0
            content = {
                "fields": record.fields,
                "http_head": block[:payload_start],
                "payload": block[payload_start:],
            }
            yield {
                "archive": archive_path,
                "offset": member["offset"],
                **record.identity(),
                **content,
            }


def _write_archive_and_index(
    source: str,
    target: str,
    compression_level: int,
    progress: dict,
    n_whole: int | None = None,
) -> None:
    """Write the archive and its index, updating ``n_records`` and ``n_bytes`` in ``progress`` after each record."""
    progress.update(n_records=0, n_bytes=0)
    with (
        _open_input(source) as stream,
        _open_atomic_output(target + INDEX_SUFFIX) as index,
        _open_atomic_output(target) as archive,
    ):
        is_compressed = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        for record in islice(
            parse_records(
                gzip.GzipFile(fileobj=stream, mode="rb") if is_compressed else stream
            ),
            n_whole,
        ):
            compressor, offset = (
                zlib.compressobj(compression_level, wbits=_GZIP_WBITS),
                progress["n_bytes"],
            )
            chunks = chain([record.head], record.block, [END_OF_RECORD])
            length = sum(
                archive.write(compressor.compress(chunk)) for chunk in chunks
            ) + archive.write(compressor.flush())
            index.write(
                json.dumps(
                    {"offset": offset, "length": length, **record.identity()}
                ).encode()
                + b"\n"
            )
            progress.update(
                n_records=progress["n_records"] + 1, n_bytes=offset + length
            )


def _read_chunks(stream: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    while n_bytes:
        chunk = stream.read(min(n_bytes, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("A record is cut short")
        n_bytes -= len(chunk)
        yield chunk


def _open_input(location: str) -> io.BufferedReader:
    file_system, path = _resolve_filesystem(location)
    return io.BufferedReader(file_system.open_input_file(path), _CHUNK_BYTES // 16)


@contextmanager
def _open_atomic_output(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it on success, so failed or retried tasks leave no partial output."""
    file_system, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/_attempt-{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    )
    try:
        with stream:
            yield stream
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a file system and path. Unlike URIs, Hadoop paths are not percent-encoded."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )
