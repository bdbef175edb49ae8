"""Tests comparing the zip upload queries with a plain Python reference implementation."""

import hashlib
from collections import Counter
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from tallygrove.datasets import read_table
from tallygrove.plans.deliveries.uploads import (
    read_zipped_trials,
    stage_zip_uploads,
    unpack_trials,
    unreadable_uploads,
)
from tallygrove.plans.reports.trial_report import trial_report_from_archives
from tallygrove.sources.archives import stage_members, unpack_text
from tallygrove.streaming.ingest import stream_zip_ingest
from tests import brute_force
from tests.support import assert_same_rows, read_stored_rows, table, build_zip


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_staging_lists_every_member(spark, data_dir):
    expected = []
    for upload in read_stored_rows(data_dir, "zip_uploads"):
        files = brute_force.members(upload["zip_bytes"])
        if files is None:
            expected.append((upload["upload_id"], None, False, None, None))
        else:
            expected += [
                (upload["upload_id"], name, True, len(data), sha256(data))
                for name, data in files.items()
            ]
    assert_same_rows(stage_zip_uploads(spark, data_dir), expected)


def test_staging_prevents_path_traversal_and_rerun_repairs_files(
    spark, awkward_dir, tmp_path
):
    uploads = read_table(spark, awkward_dir, "zip_uploads")
    staging_dir = tmp_path / "deep" / "staging 100%"
    manifest = stage_members(uploads, str(staging_dir)).filter("readable").collect()
    expected = {Path(row.path.removeprefix("file:")): row.sha256 for row in manifest}

    def compute_checksums():
        return {
            path: sha256(path.read_bytes())
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    assert compute_checksums() == expected and len(expected) == len(manifest)
    assert all(path.resolve().parent.parent == staging_dir for path in expected)

    next(iter(expected)).write_bytes(b"cut off by a stopped run")
    stage_members(uploads, str(staging_dir)).collect()
    assert compute_checksums() == expected


def test_unreadable_uploads(spark, data_dir):
    uploads = read_stored_rows(data_dir, "zip_uploads")
    expected = [
        tuple(upload.values())[:3]
        for upload in uploads
        if brute_force.members(upload["zip_bytes"]) is None
    ]
    assert_same_rows(unreadable_uploads(spark, data_dir), expected)


def test_unpack_trials_reports_unreadable_archives(spark, awkward_dir):
    unique_uploads = brute_force.deduplicate_uploads(
        read_stored_rows(awkward_dir, "zip_uploads")
    )
    expected = [
        (upload_id,)
        for data, upload_id in unique_uploads.items()
        if brute_force.members(data) is None
    ]
    unreadable = unpack_trials(read_table(spark, awkward_dir, "zip_uploads"))[
        "unreadable"
    ]
    assert_same_rows(unreadable.select("upload_id"), expected)


def test_zipped_trials(spark, data_dir):
    expected = []
    for data, upload_id in brute_force.deduplicate_uploads(
        read_stored_rows(data_dir, "zip_uploads")
    ).items():
        for name, text in brute_force.read_member_texts(data, "trials").items():
            header, *records = brute_force.parse_quoted_records(text, "|")
            data_records = [
                fields
                for fields in records
                if fields != header and "|".join(fields).strip(" ")
            ]
            expected += [
                (upload_id, name, *brute_force.pad_or_truncate_fields(fields, 8))
                for fields in data_records
            ]
    assert_same_rows(read_zipped_trials(spark, data_dir), expected)


def test_large_member_is_split_across_partitions_at_record_boundaries(spark):
    records = [
        f'{number}|"first half\r\n{"x" * 90} ""second"" half"'
        for number in range(30_000)
    ]
    archives = table(
        spark,
        [(build_zip(("big.csv", "\n".join(["h", *records]))),)],
        "zip_bytes binary",
    )
    text = unpack_text(
        archives.selectExpr("1 AS upload_id", "*"),
        ["*.csv"],
        quoted_separator="|",
        large_bytes=999,
    )
    lines = text.lines().select("line_text", spark_partition_id()).collect()
    assert sorted(line for line, _ in lines) == sorted(records)
    assert len({partition_id for _, partition_id in lines}) > 3


def test_trial_report_matches_brute_force(spark, data_dir):
    archives = brute_force.deduplicate_uploads(
        read_stored_rows(data_dir, "zip_uploads")
    )

    def read_lines(prefix):
        texts = [
            text
            for data in archives
            for text in brute_force.read_member_texts(data, prefix).values()
        ]
        return [line for text in texts for line in brute_force.data_lines(text)]

    trials = [
        brute_force.pad_or_truncate_fields(line.split("|"), 8)
        for line in read_lines("trials")
        if line.count("|") >= 7
    ]
    parent_companies = {
        brute_force.parse_csv_fields(line, ",", 2)[1] for line in read_lines("pharma")
    } - {None}
    answers = {
        "studies": [(1, None, len({trial[0] for trial in trials} - {None}))],
        "types": brute_force.rank_by_frequency(trial[5] for trial in trials),
        "conditions": brute_force.rank_by_frequency(
            filter(None, ",".join(trial[7] or "" for trial in trials).split(","))
        )[:5],
        "sponsors": brute_force.rank_by_frequency(
            trial[1] for trial in trials if trial[1] not in parent_companies
        )[:10],
        "months": brute_force.rank_by_frequency(
            t[4]
            for t in trials
            if t[2] == "Completed" and (t[4] or "").endswith("2021")
        ),
    }
    expected = [
        (question, *row) for question, ranked in answers.items() for row in ranked
    ]
    assert_same_rows(trial_report_from_archives(spark, data_dir), expected)


def test_streaming_ingest(spark, data_dir):
    expected = []
    for data, n_uploads in Counter(
        upload["zip_bytes"] for upload in read_stored_rows(data_dir, "zip_uploads")
    ).items():
        texts = brute_force.read_member_texts(data, "trials").values()
        n_lines = sum(len(brute_force.data_lines(text)) for text in texts)
        expected.append(
            (
                sha256(data),
                n_uploads,
                brute_force.members(data) is not None,
                len(texts),
                n_lines,
            )
        )
    assert_same_rows(stream_zip_ingest(spark, data_dir), expected)
