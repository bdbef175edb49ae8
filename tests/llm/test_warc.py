"""Tests for writing, normalising and reading WARC files. The pages and corrupt files are synthetic test data."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

from tallygrove.llm import warc
from tallygrove.llm.tables import SCHEMAS
from tests.llm.corpus import with_clashing_columns
from tests.support import sort_rows, rows, table


def record(record_id, block):
    fields = f"WARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nNote: folded\r\n over two lines\r\n"
    return (
        f"WARC/1.0\r\n{fields}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    record(99, b"inner"),
    random.Random(1).randbytes(3 * 2**20),
    b"same",
    b"same",
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def local(uri):
    return Path(uri.removeprefix("file:"))


def members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def normalise(spark, base_dir, files):
    for name, content in files.items():
        (base_dir / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "in" / name).write_bytes(content)
    report = warc.normalise_archives(
        spark, f"{base_dir}/in/*", f"{base_dir}/out"
    ).collect()
    return {str(local(row.source).relative_to(base_dir / "in")): row for row in report}


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    files = {
        "a/crawl.warc.gz": gzip.compress(warc_bytes),
        "b/crawl.warc.gz": gzip.compress(warc_bytes[:100])
        + gzip.compress(warc_bytes[100:]),
        "b/plain 100% +é.warc": warc_bytes,
    }
    report = normalise(spark, tmp_path, files)
    index = rows(warc.read_index(spark, f"{tmp_path}/out"))
    assert set(report) == set(files)
    for row in report.values():
        data = local(row.archive).read_bytes()
        assert (row.n_records, row.n_bytes, row.error) == (
            len(RECORDS),
            len(data),
            None,
        )
        assert list(members(data)) == RECORDS
        spans = [
            (offset, length)
            for archive, offset, length, *_ in index
            if archive == row.archive
        ]
        assert [
            gzip.decompress(data[offset : offset + length]) for offset, length in spans
        ] == RECORDS


def test_normalisation_is_idempotent_and_supports_record_lookup(spark, tmp_path):
    def normalise_and_read_output():
        normalise(spark, tmp_path, {"crawl.warc.gz": gzip.compress(b"".join(RECORDS))})
        return {path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()}

    assert normalise_and_read_output() == normalise_and_read_output()
    index_entry = warc.read_index(spark, f"{tmp_path}/out").filter(
        "record_id = '<urn:test:1>'"
    )
    (fetched,) = warc.read_records(index_entry).collect()
    assert (fetched.payload, fetched.fields["note"]) == (
        BLOCKS[1],
        "folded over two lines",
    )


def test_reports_corruption_and_keeps_preceding_complete_records(spark, tmp_path):
    files = {
        "cut.warc.gz": gzip.compress(b"".join(RECORDS))[: 2 * 2**20],
        "short.warc": b"".join(RECORDS)[: 2**20],
        "junk.warc.gz": gzip.compress(RECORDS[0] + b"junk"),
        "empty.warc.gz": gzip.compress(b""),
    }
    report = normalise(spark, tmp_path, files)
    outcomes = {
        name: (row.n_records, row.error is not None) for name, row in report.items()
    }
    assert list(map(outcomes.get, files)) == [
        (2, True),
        (2, True),
        (1, True),
        (0, False),
    ]
    assert all(
        list(members(local(row.archive).read_bytes())) == RECORDS[: row.n_records]
        for row in report.values()
    )


def round_trip(spark, base_dir, pages):
    records = warc.build_page_records(
        with_clashing_columns(
            table(spark, pages, SCHEMAS["pages"]), "original", "block"
        )
    )
    warc.write_records(records, f"{base_dir}/in", compression="gzip")
    assert (
        warc.normalise_archives(spark, f"{base_dir}/in", f"{base_dir}/out")
        .filter("error IS NOT NULL")
        .isEmpty()
    )
    return rows(
        warc.read_page_captures(
            warc.read_records(warc.read_index(spark, f"{base_dir}/out"))
        )
    )


def test_pages_round_trip_with_revisits_referencing_latest_copy(
    spark, tmp_path, either_plan
):
    large = "é" * 500
    small = "é" * 499 + "e"
    adversarial = "\r\n\r\nWARC/1.1\r\n\x00" * 200_000
    pages = [
        (1, "u", large, 7),
        (7, None, large, None),
        (7, None, large, None),
        (None, "u", large, 7),
    ]
    pages += [
        (2, "a b\r\nContent-Length: 1", small, None),
        (3, "", small, None),
        (4, "u", None, None),
    ]
    pages += [(5, "u", "", None), (6, "u", adversarial, None), (1, "u", large, 7)]
    expected = []
    for page_id, _, html, refers_to in pages:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    assert round_trip(spark, tmp_path, [page[:3] for page in pages]) == sort_rows(
        expected
    )


def test_empty_input_round_trips(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []


def test_record_has_required_fields(spark):
    pages = table(spark, [(1, "http://example.org/", "<p>é")], SCHEMAS["pages"])
    header, block = (
        warc.build_page_records(pages, datetime(2021, 3, 4, tzinfo=UTC))
        .first()
        .record.split("\r\n\r\n", 1)
    )
    fields = dict(line.split(": ") for line in header.split("\r\n")[1:])
    assert header.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (fields["WARC-Date"], int(fields["Content-Length"])) == (
        "2021-03-04T00:00:00Z",
        len(block.encode()),
    )
    assert block.startswith("HTTP/1.1 200 OK\r\n") and block.endswith(
        "Content-Length: 5\r\n\r\n<p>é"
    )
