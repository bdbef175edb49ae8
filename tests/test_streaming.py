"""Tests that streaming results match batch results despite out-of-order input, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallygrove.datasets import SCHEMAS, read_table, get_table_path
from tallygrove.queries import equivalent_sql
from tallygrove.storage import read_parquet
from tallygrove.streaming import faults, ingest, registry
from tallygrove.streaming.live import (
    ROCKSDB,
    STATE_STORE_SETTING,
    UpsertLog,
    read_stream,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    rows,
    settings,
    table,
    build_zip,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def deliver_files_incrementally(data_dir: Path, table_name: str, n_files: int = 4):
    """Shuffle the rows of an edge-case table and write one Parquet file per iteration."""
    records = generate_edge_case_tables()[table_name]
    random.Random(1).shuffle(records)
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True)
    for i in range(n_files):
        pq.write_table(
            arrow_table(records[i::n_files], SCHEMAS[table_name]),
            table_dir / f"{i}.parquet",
        )
        yield


def inject_failure_after(monkeypatch, sink_class: type, method_name: str) -> None:
    """Patch a sink method to raise after it completes, simulating a crash before the batch is committed."""
    original_method = getattr(sink_class, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise RuntimeError("killed")

    monkeypatch.setattr(sink_class, method_name, call_then_fail)


def run_with_failure_and_replay(
    spark, tmp_path, source: str, build_stream, sink: tuple[type, str]
):
    """Run a stream once cleanly and once with a failure, then restart it to replay the failed batch and process two more."""

    def catch_up():
        return build_stream(
            read_stream(spark, f"{tmp_path}/data", source, max_files=1),
            f"{tmp_path}/live",
        ).catch_up()

    files = deliver_files_incrementally(tmp_path / "data", source)
    next(files)
    catch_up()
    next(files)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        inject_failure_after(monkeypatch, *sink)
        catch_up()
    list(files)
    return catch_up()


@pytest.mark.parametrize(
    "query",
    [
        registry.stream_distinct_studies,
        registry.stream_type_frequencies,
        registry.stream_condition_counts,
        registry.stream_non_pharma_sponsors,
        registry.stream_completed_per_month,
        faults.stream_fault_rates,
    ],
)
def test_aggregates_match_batch_after_out_of_order_input_and_restart(
    spark, awkward_dir, tmp_path, query
):
    pharma_df = read_table(spark, awkward_dir, "pharma")
    build_stream = {
        registry.stream_distinct_studies: registry.live_distinct_studies,
        registry.stream_type_frequencies: registry.live_type_frequencies,
        registry.stream_condition_counts: registry.live_condition_counts,
        registry.stream_non_pharma_sponsors: lambda trials_df, path: registry.live_non_pharma_sponsors(
            trials_df, pharma_df, path
        ),
        registry.stream_completed_per_month: lambda trials_df, path: registry.live_completed_per_month(
            trials_df, 2021, path
        ),
        faults.stream_fault_rates: faults.live_fault_rates,
    }[query]
    source = "fault_readings" if query is faults.stream_fault_rates else "trials"
    result_df = run_with_failure_and_replay(
        spark, tmp_path, source, build_stream, (UpsertLog, "write")
    )
    assert_matches_sql(result_df, equivalent_sql(query), awkward_dir)


@pytest.mark.parametrize(
    "killed_in", ["_write", "load"], ids=["before publishing", "after publishing"]
)
def test_each_archive_is_loaded_exactly_once(spark, awkward_dir, tmp_path, killed_in):
    sink = (ingest.ArchiveStore, killed_in)
    result_df = run_with_failure_and_replay(
        spark, tmp_path, "zip_uploads", ingest.live_archive_ingest, sink
    )
    assert rows(result_df) == rows(ingest.stream_zip_ingest(spark, awkward_dir))
    line_counts_df = (
        ingest.ArchiveStore(spark, f"{tmp_path}/live").lines().groupBy("sha256").count()
    )
    assert rows(line_counts_df) == rows(
        result_df.filter("n_lines > 0").select("sha256", "n_lines")
    )


def test_upload_batch_reads_bounded_number_of_ledger_directories(
    spark, tmp_path, monkeypatch
):
    def read_parquet_spy(session, folders, schema):
        folder_counts.append(len(folders))
        return read_parquet(session, folders, schema)

    store = ingest.ArchiveStore(spark, str(tmp_path), compact_every=2)
    folder_counts = []
    monkeypatch.setattr(ingest, "read_parquet", read_parquet_spy)
    for batch_id, study in enumerate("abaca"):
        upload = (
            batch_id,
            "trials.zip",
            None,
            build_zip(("trials.csv", f"header\n{study}")),
        )
        store.load(table(spark, [upload], SCHEMAS["zip_uploads"]), batch_id)
    assert rows(store.archives().select("n_uploads", "n_lines")) == [
        (1, 1),
        (1, 1),
        (3, 1),
    ]
    assert max(folder_counts) == 2
    assert rows(store.lines().select("line_text")) == [("a",), ("b",), ("c",)]


def test_uses_rocksdb_state_store_on_cluster(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tallygrove.streaming.live.is_local", lambda spark: False)
    session = spark.newSession()
    result_df = run_with_failure_and_replay(
        session,
        tmp_path,
        "trials",
        registry.live_type_frequencies,
        (UpsertLog, "write"),
    )
    assert session.conf.get(STATE_STORE_SETTING) == ROCKSDB
    assert_matches_sql(
        result_df, equivalent_sql(registry.stream_type_frequencies), awkward_dir
    )


def test_upsert_log_is_consistent_across_replays_and_compactions(spark, tmp_path):
    schema, expected_state = "name string, n int", {}
    log = UpsertLog(
        spark, str(tmp_path), table(spark, [], schema).schema, ["name"], compact_every=2
    )
    assert rows(log.read()) == []
    batches = [{"a": 1, None: 1}, {"a": 2, "b": None}, {}, {None: 3}, {"a": 0}]
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        log.write(table(spark, batches[batch_id].items(), schema), batch_id)
        expected_state |= batches[batch_id]
        assert rows(log.read()) == rows(table(spark, expected_state.items(), schema))
    assert {Path(file).parent.name for file in log.read().inputFiles()} == {
        "v000003",
        "batch_id=4",
    }


def test_result_can_be_read_while_the_stream_runs(spark, awkward_dir, tmp_path):
    files = deliver_files_incrementally(tmp_path / "data", "trials", n_files=2)
    next(files)
    stream = registry.live_condition_counts(
        read_stream(spark, f"{tmp_path}/data", "trials"), f"{tmp_path}/live"
    )
    query = stream.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert stream.read().count() > 0
    finally:
        query.stop()
    next(files)
    assert_matches_sql(
        stream.catch_up(), equivalent_sql(registry.stream_condition_counts), awkward_dir
    )
