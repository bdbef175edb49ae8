"""Tests for sharding by proportional stratified interleaving."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygrove.llm.queries import stratified_shards
from tallygrove.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    documents_table,
    with_clashing_columns,
)
from tests.support import sort_rows, rows, settings, read_stored_rows

SIZES = {"web": 700, "books": 200, "code": 83, None: 16, "rare": 4}


@pytest.fixture(scope="module")
def mixture(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return documents_table(
        spark, [(n, f"text {n}", "en", source, 0) for n, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_and_windows_preserve_source_proportions(mixture, either_plan):
    assignments = rows(assign_shards(mixture, 7).select("shard", "slot", "source"))
    assert_balanced_and_contiguous([row[:2] for row in assignments], 7)
    shards = [[row for row in assignments if row[0] == shard] for shard in range(7)]
    for window in [
        *shards,
        *(assignments[start : start + 50] for start in range(0, 950, 17)),
    ]:
        counts = Counter(source for _, _, source in window)
        assert all(
            abs(counts[source] - len(window) * size / len(assignments)) < 2.5
            for source, size in SIZES.items()
        )


def test_order_depends_on_seed_not_partitioning(spark, mixture):
    def get_doc_order(docs, seed):
        return [
            doc_id
            for *_, doc_id in rows(
                assign_shards(docs, 4, seed=seed).select("shard", "slot", "doc_id")
            )
        ]

    baseline = get_doc_order(mixture, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert get_doc_order(mixture.repartition(5), 1) == baseline
    assert get_doc_order(mixture, 2) != baseline
    assert (
        web_ids := [doc_id for doc_id in baseline if doc_id < SIZES["web"]]
    ) != sorted(web_ids)


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = [(n, "", "en", f"host{n}" if n % 2 else "large", 0) for n in range(800)]
    shard_counts = (
        assign_shards(documents_table(spark, docs), 4)
        .filter("source <> 'large'")
        .groupBy("shard")
        .count()
    )
    assert [80 <= n <= 120 for _, n in rows(shard_counts)] == [True] * 4


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    sharded = assign_shards(
        with_clashing_columns(documents(spark, ["only"]), "Shard", "slot"), 3
    )
    assert rows(sharded) == [(0, "only", "en", "site", 4, *CLASHING_NAMES, 0, 0)]


def test_shard_files_are_sorted_by_slot(mixture, tmp_path):
    write_shards(assign_shards(mixture, 3), f"{tmp_path}/out")
    for shard, size in enumerate([335, 334, 334]):
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_query_assigns_every_row_to_a_shard(spark, corpus_dir):
    assignments = rows(stratified_shards(spark, corpus_dir))
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_stored_rows(corpus_dir, "documents")
    ]
    assert [row[:4] for row in assignments] == sort_rows(
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts
    )
    assert_balanced_and_contiguous([row[4:6] for row in assignments], 8)
