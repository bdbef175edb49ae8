"""Tests that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tallygrove.datasets import SENSORS
from tallygrove.operators.sketches import (
    QUANTILE_RANK_ERROR,
    approx_distinct,
    frequent_items,
    sketched_quantiles,
)
from tallygrove.plans.faults.profile import approx_box_stats
from tallygrove.plans.registry.conditions import approx_frequent_conditions
from tallygrove.plans.registry.records import approx_distinct_studies
from tests.support import read_stored_rows


def assert_reports_frequent_items(result_rows, exact_counts: Counter):
    total = exact_counts.total()
    estimates = {item: estimate for item, estimate, _ in result_rows}
    assert all(n_total == total for *_, n_total in result_rows) and len(
        estimates
    ) == len(result_rows)
    assert {
        item for item, n in exact_counts.items() if n >= 0.005 * total
    } <= estimates.keys()
    assert all(exact_counts[item] >= 0.004 * total for item in estimates)
    assert all(
        abs(estimate - exact_counts[item]) <= math.ceil(0.001 * total)
        for item, estimate in estimates.items()
    )


def test_approx_distinct_studies_and_sponsors(spark, data_dir):
    trials = read_stored_rows(data_dir, "trials")
    estimates = approx_distinct_studies(spark, data_dir).collect()
    assert Counter(row.file_year for row in estimates) == Counter(
        {None, *[row["file_year"] for row in trials]}
    )
    for year, n_rows, *approx_counts in estimates:
        snapshot = [row for row in trials if year in (None, row["file_year"])]
        exact_counts = [
            len({row[column] for row in snapshot} - {None})
            for column in ("id", "sponsor")
        ]
        assert n_rows == len(snapshot)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_overall_distinct_count_deduplicates_across_groups(spark, either_plan):
    df = spark.range(900_000).selectExpr(
        "id % 3 AS part", "string(id % 400000) AS value", "'' AS blank"
    )
    overall = (
        approx_distinct(df, {"values": "value", "blanks": "blank"}, "part")
        .filter("part IS NULL")
        .first()
    )
    assert overall[1:] == (900_000, pytest.approx(400_000, rel=0.03), 1)


def test_approx_frequent_conditions(spark, data_dir):
    condition_lists = [
        row["conditions"] or "" for row in read_stored_rows(data_dir, "trials")
    ]
    exact_counts = Counter(
        condition
        for conditions in condition_lists
        for condition in conditions.split(",")
        if condition
    )
    assert_reports_frequent_items(
        approx_frequent_conditions(spark, data_dir).collect(), exact_counts
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, either_plan):
    items_df = spark.range(0, 600_000, 1, 12).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out' WHEN id < 4000 THEN 'early only'
                WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS item"""
    )
    exact_counts = Counter(items_df.toArrow()["item"].to_pylist())
    assert_reports_frequent_items(
        frequent_items(items_df, "item", 0.005, 0.001).collect(), exact_counts
    )


def test_quantile_rank_error_is_bounded_across_many_partitions(spark):
    n_rows = 2_000_000
    probabilities = np.linspace(0, 1, 41)
    df = spark.range(0, n_rows, 1, 40).selectExpr(
        "0 AS part", f"double(id * 7919 % {n_rows}) AS x"
    )
    result = sketched_quantiles(df, "x", probabilities, ["part"]).first()
    assert result.n == n_rows
    assert np.array(result.quantiles) / n_rows == pytest.approx(
        probabilities, abs=QUANTILE_RANK_ERROR
    )


def test_approx_box_stats(spark, data_dir):
    readings = read_stored_rows(data_dir, "fault_readings")
    columns = {
        sensor: np.array([row[sensor] for row in readings], float) for sensor in SENSORS
    }
    finite_values = {
        sensor: values[np.isfinite(values)]
        for sensor, values in columns.items()
        if np.isfinite(values).any()
    }
    actual = approx_box_stats(spark, data_dir).collect()
    assert sorted(row.sensor for row in actual) == sorted(finite_values)
    for row in actual:
        values, iqr_margin = finite_values[row.sensor], 1.5 * (row.q3 - row.q1)
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_outliers == np.sum(
            (values < row.q1 - iqr_margin) | (values > row.q3 + iqr_margin)
        )
        for p, quartile in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert quartile in values
            assert np.sum(values < quartile) <= (p + 0.001) * row.n + 1
            assert np.sum(values <= quartile) >= (p - 0.001) * row.n - 1
