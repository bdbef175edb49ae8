"""Tests for running totals, ranking, sampling and dataset splits."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from tallygrove.operators.frequency import group_count
from tallygrove.operators.ordering import (
    assign_range_slices,
    add_running_totals,
    running_sum_within_slices,
)
from tallygrove.operators.ranking import rank_all, top_k
from tallygrove.operators.sampling import assign_splits, sample_rows, shuffle_rows
from tests import brute_force
from tests.support import LARGE_TABLE_PLANS, assert_same_rows, rows, settings, table

ITEMS = ["b"] * 3 + ["a", "B", None, "～", "😀", ""] * 2 + ["z"]


def test_running_totals_carry_across_slices(spark, either_plan):
    groups = {"large": range(-50, 400), None: range(30), "single": [7]}
    df = table(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, x bigint",
    )
    expected = [
        (name, x, running_total, sum(xs))
        for name, xs in groups.items()
        for x, running_total in zip(reversed(xs), accumulate(reversed(xs)), strict=True)
    ]
    totals_df = add_running_totals(df, ["x"], [desc("x")], by=["name"])
    assert_same_rows(totals_df.select("name", "x", "x_so_far", "x_total"), expected)


def test_running_sum_spreads_large_group_across_partitions(spark):
    df = spark.range(16_000).withColumn("name", lit("only"))
    with settings(spark, LARGE_TABLE_PLANS):
        totals_df = running_sum_within_slices(
            assign_range_slices(df, ["id"], ["name"]), {"sum": "id"}, ["id"], ["name"]
        )
        partition_sizes = Counter(
            row[0] for row in totals_df.select(spark_partition_id(), "sum").collect()
        )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 3_000


def test_rank_all_breaks_ties_by_code_point_with_nulls_last(spark, either_plan):
    counts_df = group_count(
        table(spark, [(item,) for item in ITEMS], "item string"), "item"
    )
    assert_same_rows(
        rank_all(counts_df, "item").select("place", "item", "n"),
        brute_force.rank_by_frequency(ITEMS),
    )


@pytest.mark.parametrize(("k", "skip"), [(3, 0), (5, 1), (0, 0), (5000, 2)])
def test_top_k_pagination(spark, k, skip):
    counts_df = group_count(
        table(spark, [(item,) for item in ITEMS], "item string"), "item"
    )
    page_df = top_k(counts_df, "item", k, skip=skip).select("place", "item", "n")
    assert_same_rows(page_df, brute_force.rank_by_frequency(ITEMS)[skip : skip + k])


def test_splits_are_complete_proportional_and_independent_of_partitioning(spark):
    weights = {"train": 6, "none": 0, "test": 4}
    assignments = rows(assign_splits(spark.range(5000), "id", weights))
    assert assignments == rows(
        assign_splits(spark.range(5000).repartition(3), "id", weights)
    )
    assert assignments != rows(assign_splits(spark.range(5000), "id", weights, seed=1))
    assert [key for key, _ in assignments] == list(range(5000))
    assert Counter(name for _, name in assignments) == pytest.approx(
        {"train": 3000, "test": 2000}, rel=0.05
    )


def test_smaller_sample_is_subset_of_larger_sample(spark):
    empty, small, large, full = (
        set(rows(sample_rows(spark.range(2000), "id", fraction)))
        for fraction in (0, 0.2, 0.5, 1)
    )
    assert not empty and small < large < full
    assert len(small) == pytest.approx(400, rel=0.15) and len(full) == 2000


def test_shuffle_is_a_permutation_independent_of_input_order_and_partitioning(
    spark, either_plan
):
    positions = rows(shuffle_rows(spark.range(1000), "id"))
    assert sorted(position for _, position in positions) == list(range(1, 1001))
    assert positions == rows(shuffle_rows(spark.range(999, -1, -1, 3), "id"))


@pytest.mark.parametrize(
    "call",
    [
        lambda df: sample_rows(df, "id", 1.5),
        lambda df: assign_splits(df, "id", {"a": -1, "b": 2}),
        lambda df: assign_splits(df, "id", {}),
        lambda df: top_k(df, "id", -1),
    ],
)
def test_invalid_arguments_raise_value_error(spark, call):
    with pytest.raises(ValueError):
        call(spark.range(1))
