"""Zip extraction that runs in Python workers, because Spark has no zip codec.

Members are streamed, so memory holds one compressed archive and a bounded buffer of its content. The module is
pickled by value for the workers and must not import anything else from this package.
"""

from __future__ import annotations

import hashlib
import io
import logging
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BLOCK_BYTES = 2**20
_BATCH_BYTES = 16 * 2**20
_BATCH_ROWS = 4096
_MAX_FILE_NAME_LENGTH = 200

# Exceptions raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def map_archives(
    batches: Iterable[pa.RecordBatch],
    unpack: Callable[[zipfile.ZipFile, dict], Iterable[dict]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the rows from ``unpack`` for each readable archive, plus one row per unreadable archive.

    Every row also includes ``readable`` and all input columns except ``zip_bytes``.
    """
    rows, size = [], 0
    for batch in batches:
        for zip_bytes, columns in zip(
            batch["zip_bytes"], batch.drop_columns("zip_bytes").to_pylist(), strict=True
        ):
            archive = _open_if_readable(zip_bytes.as_py(), columns)
            for row in unpack(archive, columns) if archive else [{}]:
                rows.append({**columns, "readable": archive is not None, **row})
                size += sum(map(len, row.get("lines", ())))
                if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def iter_text_parts(
    archive: zipfile.ZipFile, patterns: Sequence[str], open_quote_pattern: str | None
) -> Iterator[dict]:
    """Yield a row with the matching member count, then each member's lines after the header in bounded chunks."""
    members = [
        info
        for info in archive.infolist()
        if any(fnmatchcase(info.filename, glob) for glob in patterns)
    ]
    yield {"n_members": len(members)}
    for info in members:
        blocks = (
            _iter_record_blocks(archive, info, re.compile(open_quote_pattern))
            if open_quote_pattern
            else _iter_line_blocks(archive, info)
        )
        header = None
        for block in blocks:
            lines = [
                line[:-2] if line.endswith("\r\n") else line.removesuffix("\n")
                for line in block
            ]
            header = lines.pop(0) if header is None else header
            yield {"member_name": info.filename, "header": header, "lines": lines}


def extract_members(archive: zipfile.ZipFile, folder_uri: str) -> Iterator[dict]:
    """Extract each file member into the folder and yield its metadata. For duplicate names, the last member is used.

    Task retries are idempotent: they write the same bytes to the same paths, so no cleanup is needed.
    """
    file_system, folder = _resolve_file_system(folder_uri)
    file_system.create_dir(folder, recursive=False)
    for name, info in {
        info.filename: info for info in archive.infolist() if not info.is_dir()
    }.items():
        file_name = safe_file_name(name)
        digest = hashlib.sha256()
        size = 0
        with archive.open(info) as member, file_system.open_output_stream(
            f"{folder}/{file_name}", None
        ) as target:
            while block := member.read(_BLOCK_BYTES):
                target.write(block)
                digest.update(block)
                size += len(block)
        path = f"{folder_uri}/{file_name}"
        yield {
            "member_name": name,
            "size_bytes": size,
            "sha256": digest.hexdigest(),
            "path": path,
        }


def safe_file_name(member_name: str) -> str:
    """Return a unique file name for ``member_name``, percent-encoding slashes to prevent path traversal."""
    name = quote(member_name, safe="")
    if name in ("", ".", "..") or len(name) > _MAX_FILE_NAME_LENGTH:
        return f"{hashlib.sha256(name.encode()).hexdigest()}+{name[-100:]}"
    return name


def _open_if_readable(zip_bytes: bytes, columns: dict) -> zipfile.ZipFile | None:
    """Open the archive, or return ``None`` if it has no central directory or a member fails decompression or CRC."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for info in archive.infolist():
            with archive.open(info) as member:
                while member.read(_BLOCK_BYTES):
                    pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        logging.getLogger(__name__).warning(
            "Skipping unreadable archive %s: %s", columns, error
        )
        return None
    return archive


def _open_text(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        archive.open(info), encoding="utf-8", errors="replace", newline="\n"
    )


def _iter_line_blocks(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo
) -> Iterator[list[str]]:
    """Yield a member's lines in blocks of about 1 MiB."""
    with _open_text(archive, info) as reader:
        while block := reader.readlines(_BLOCK_BYTES):
            yield block


def _iter_record_blocks(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo, open_quote_pattern: re.Pattern
) -> Iterator[list[str]]:
    """Yield blocks of records, merging lines where a quoted field spans a line break.

    An unterminated record is emitted line by line. When a record crosses a block boundary, a lookahead reader finds its
    end without retaining lines, so an unmatched quote cannot make a task load the rest of the member into memory.
    """
    with _open_text(archive, info) as reader, _open_text(
        archive, info
    ) as lookahead_reader:
        lookahead, n_read = enumerate(lookahead_reader, 1), 0
        while block := reader.readlines(_BLOCK_BYTES):
            n_read += len(block)
            records, pending_lines = _merge_multiline_records(block, open_quote_pattern)
            record_ends = (
                line_no
                for line_no, line in lookahead
                if line_no > n_read and not open_quote_pattern.fullmatch('"' + line)
            )
            if pending_lines and (last_line_no := next(record_ends, None)):
                pending_lines = [
                    "".join([*pending_lines, *islice(reader, last_line_no - n_read)])
                ]
                n_read = last_line_no
            yield records + pending_lines


def _merge_multiline_records(
    block: Iterable[str], open_quote_pattern: re.Pattern
) -> tuple[list[str], list[str]]:
    """Return the block's complete records and the lines of any trailing incomplete record."""
    records, pending_lines = [], []
    for line in block:
        if pending_lines:
            pending_lines.append(line)
            if not open_quote_pattern.fullmatch('"' + line):
                records.append("".join(pending_lines))
                pending_lines = []
        elif '"' in line and open_quote_pattern.fullmatch(line):
            pending_lines = [line]
        else:
            records.append(line)
    return records, pending_lines


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, which is not percent-encoded and uses ``s3a`` for S3."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
