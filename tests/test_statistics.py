"""Tests for column profiles, quantiles, histograms and density estimates, using NumPy as the reference."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrove.operators.distributions import histograms, kernel_density
from tallygrove.operators.profiling import describe_columns, profile_missing_values
from tallygrove.operators.quantiles import box_stats, exact_quantiles
from tests.support import assert_same_rows, rows, table

INVALID_VALUES = [None, math.nan, math.inf, -math.inf]


def make_single_column_df(spark, values):
    return table(
        spark,
        [(value,) for value in [*map(float, values), *INVALID_VALUES]],
        "x double",
    ).repartition(5)


def test_missing_value_profile_handles_mixed_types_and_special_column_names(spark):
    df = table(
        spark,
        [(1.0, "NaN"), (math.nan, ""), (None, None), (math.inf, "x")],
        "`a.b` double, `it's` string",
    )
    assert rows(profile_missing_values(df)) == [
        ("a.b", "double", 4, 1, 1, 2),
        ("it's", "string", 4, 1, 0, 1),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, None, None, None, None)),
        ([2], (1, 2.0, None, 2.0, 2.0)),
        ([0.1] * 999, (999, 0.1, 0.0, 0.1, 0.1)),
        ([1e9 + 1, 1e9 + 2, 1e9 + 3], (3, 1e9 + 2, 1.0, 1e9 + 1, 1e9 + 3)),
    ],
)
def test_statistics_ignore_null_and_non_finite_values(spark, values, expected):
    assert_same_rows(
        describe_columns(make_single_column_df(spark, values), ["x"]),
        [("x", *expected)],
    )


def test_quantiles_are_exact_across_group_sizes_and_distributions(spark, either_plan):
    rng = np.random.default_rng(3)
    groups = {
        "smooth": rng.normal(size=60_001),
        "heavy tail": rng.pareto(0.3, size=20_000),
        "a third tied": np.where(rng.random(30_000) < 1 / 3, 0.5, rng.random(30_000)),
        "gap at the median": np.r_[rng.random(5_000), 100 + rng.random(5_000)],
        "just bracketed": rng.random(2_002),
        "constant": np.zeros(4_000),
        None: np.array([4.0, 1.0]),
        "single": np.array([7.0]),
    }
    probabilities = {
        "least": 0,
        "q1": 0.25,
        "near": 0.251,
        "median": 0.5,
        "rare": 0.9999,
        "greatest": 1,
    }
    df = table(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, x double",
    ).repartition(7)
    expected = [
        (name, "x", len(xs), *np.quantile(xs, list(probabilities.values())).tolist())
        for name, xs in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["x"], probabilities, by=["name"]), expected)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    stats_df = box_stats(
        make_single_column_df(spark, [-1.5, -1, 2, 2, 3, 4, 4, 7, 7.5]), ["x"]
    )
    assert rows(stats_df) == [("x", 9, 2.0, 3.0, 4.0, -1.0, 7.0, 2)]


@given(
    values=st.lists(st.integers(-1000, 1000), min_size=2, unique=True),
    bins=st.sampled_from([1, 4, 32]),
)
def test_histogram_matches_numpy(spark, values, bins):
    (counts, edges), (densities, _) = np.histogram(values, bins), np.histogram(
        values, bins, density=True
    )
    expected = zip(
        ["x"] * bins,
        range(bins),
        edges[:-1],
        edges[1:],
        counts.tolist(),
        densities,
        strict=True,
    )
    assert_same_rows(
        histograms(make_single_column_df(spark, values), ["x"], bins), expected
    )


@pytest.mark.parametrize("bandwidth", [None, 0.01])
def test_kernel_density_matches_brute_force_sum(spark, bandwidth):
    rng = np.random.default_rng(5)
    values = np.r_[rng.normal(size=3000), rng.normal(9, 0.05, size=500), 40.0]
    sigma = bandwidth or values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 101)
    expected = np.exp(-(((grid[:, None] - values) / sigma) ** 2) / 2).mean(axis=1) / (
        sigma * math.sqrt(2 * math.pi)
    )
    actual = (
        kernel_density(make_single_column_df(spark, values), ["x"], bandwidth=bandwidth)
        .orderBy("point_no")
        .collect()
    )
    assert [row.density for row in actual] == pytest.approx(
        np.where(expected < 1e-12, 0, expected), rel=1e-10, abs=0
    )


def test_histogram_and_density_handle_constant_and_all_null_columns(spark):
    df = table(spark, [(3, None), (3, None)], "constant int, empty double")
    assert rows(histograms(df, df.columns)) == [("constant", 0, 3.0, 3.0, 2, None)]
    assert rows(kernel_density(df, df.columns)) == [("constant", 0, 3.0, None, None)]
