"""Tests that jobs writing tables are idempotent, including after a partial failure."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallygrove.datasets import read_table
from tallygrove.plans.deliveries.validation import TrialStore
from tallygrove.plans.registry.snapshots import (
    SNAPSHOT_TABLE,
    merge_trial_snapshots,
    rebuild_snapshot_table,
    rebuild_snapshots,
)
from tallygrove.plans.reports.catalog_report import trial_report_from_catalog
from tallygrove.sources.catalog import Database
from tallygrove.storage import new_scratch_path, get_shared_folder
from tests.awkward_tables import TRIAL_HEADER
from tests.support import line_table, rows

# Synthetic lines, one per validation failure reason.
INVALID_LINES = {
    'T2|"open': "bad_quoting",
    "T3|x": "wrong_field_count",
    '""|||||||': "missing_id",
    "T4||||soon|||": "bad_completion",
}
DELIVERY = [
    TRIAL_HEADER,
    'T1|"North | Clinic"|||"Mar 2021"|||',
    " ",
    *INVALID_LINES,
    TRIAL_HEADER,
]


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_stub_session(master, None))


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert (
        first_path != second_path
        and get_shared_folder(spark).removeprefix("file:") in first_path
    )


def test_validated_load_accepts_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path
):
    store = TrialStore(spark, f"{tmp_path}/store")
    store.load(line_table(spark, {"a.csv": DELIVERY}))
    assert rows(store.accepted()) == [
        ("a.csv", 2, "T1", "North | Clinic", None, None, "Mar 2021", None, None, None)
    ]
    assert rows(store.quarantine()) == [
        ("a.csv", line_no, *failure)
        for line_no, failure in enumerate(INVALID_LINES.items(), 4)
    ]


def test_validated_load_is_incremental_and_idempotent(spark, tmp_path):
    lines_df = line_table(spark, {"a.csv": DELIVERY, "b.csv": DELIVERY})
    store = TrialStore(spark, f"{tmp_path}/store")
    store.load(lines_df.filter("line_id <= 5"))
    store.load(lines_df)
    store.load(lines_df)
    assert [row[0] for row in rows(store.outcomes())] == list(
        range(1, 2 * len(DELIVERY) + 1)
    )
    assert (store.accepted().count(), store.quarantine().count()) == (
        2,
        2 * len(INVALID_LINES),
    )


def test_corrected_file_replaces_previously_loaded_lines(spark, tmp_path):
    store = TrialStore(spark, f"{tmp_path}/store")
    valid_line = "T1|||||||"
    other_lines = [TRIAL_HEADER, "T9|||||||"]
    original = [TRIAL_HEADER, "T3|x", "stray", valid_line]
    corrected = [TRIAL_HEADER, "T3|||||||", valid_line]
    store.load(line_table(spark, {"a.csv": original, "b.csv": other_lines}))
    for lines, expected_ids, n_quarantined in [
        (corrected, ["T1", "T3", "T9"], 0),
        (original, ["T1", "T9"], 2),
    ]:
        store.load(line_table(spark, {"a.csv": lines}))
        assert rows(store.accepted().select("id")) == list(zip(expected_ids))
        assert store.quarantine().count() == n_quarantined


def test_rebuild_fails_on_unregistered_location_and_preserves_its_files(spark):
    database = Database.open(spark)
    unmanaged_file = Path(
        spark.catalog.getDatabase(database.name).locationUri.removeprefix("file:"),
        "unknown",
        "notes.txt",
    )
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not the library's")
    with pytest.raises(Exception, match="LOCATION_ALREADY_EXISTS"):
        database.rebuild_managed("unknown", "id bigint", spark.range(1))
    assert unmanaged_file.exists()


def test_rebuild_creates_managed_table_and_removes_orphan_files(spark, awkward_dir):
    trials_df = read_table(spark, awkward_dir, "trials")
    database = Database.open(spark)
    initial_df = rebuild_snapshots(trials_df, database)
    data_file = Path(initial_df.inputFiles()[0].removeprefix("file://"))
    orphan_file = data_file.with_name("left-by-a-stopped-insert.parquet")
    orphan_file.write_bytes(data_file.read_bytes())

    rebuilt_df = rebuild_snapshots(trials_df, Database.open(spark, database.name))
    assert rows(rebuilt_df.drop("completion_month")) == rows(trials_df)
    assert (
        rebuilt_df.dtypes[-1] == ("completion_month", "date")
        and not orphan_file.exists()
    )
    assert (
        spark.catalog.getTable(database.full_name(SNAPSHOT_TABLE)).tableType
        == "MANAGED"
    )
