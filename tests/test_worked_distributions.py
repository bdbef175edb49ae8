"""Test seeded sampling and distribution queries on six readings against hand-computed results."""

import math

import pytest

from tallygrove.plans.faults import preparation, profile
from tests.support import assert_same_rows, rows, write_tables

# The seeded random values for these IDs are 0.188, 0.324, 0.931, 0.044, 0.102 and 0.99995.
FIRST_SENSOR = {1: 0.0, 2: 36.0, 4: math.inf, 19: 4.0, 25: 20.0, 9724: 20.0}


@pytest.fixture(scope="module")
def six_readings(spark, tmp_path_factory) -> str:
    """Write six readings with FIRST_SENSOR values, a constant second sensor and nulls in the remaining columns."""
    readings = [
        (reading_id, None, None, value, 7.0, *[None] * 11)
        for reading_id, value in FIRST_SENSOR.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("six-readings"), {"fault_readings": readings}
    )


def test_sample_keeps_rows_with_random_value_below_fraction(spark, six_readings):
    assert rows(
        preparation.sample_readings(spark, six_readings).select("reading_id")
    ) == [(1,), (19,), (25,)]


def test_shuffle_orders_by_random_value(spark, six_readings):
    shuffled_df = preparation.shuffle_readings(spark, six_readings).select(
        "place", "reading_id"
    )
    assert rows(shuffled_df) == list(enumerate([19, 25, 1, 2, 4, 9724], 1))


def test_split_assigns_rows_by_random_value_range(spark, six_readings):
    train = [(reading_id, "train", 4) for reading_id in (1, 2, 19, 25)]
    assert_same_rows(
        preparation.split_readings(spark, six_readings),
        [*train, (4, "test", 1), (9724, "predict", 1)],
    )


def test_histogram_includes_max_value_in_last_bin(spark, six_readings):
    counts = dict.fromkeys(range(36), 0) | {0: 1, 4: 1, 20: 2, 35: 1}
    bins = [
        ("s01", bin_index, float(bin_index), bin_index + 1.0, n, n / 5)
        for bin_index, n in counts.items()
    ]
    assert_same_rows(
        profile.column_histograms(spark, six_readings),
        [*bins, ("s02", 0, 7.0, 7.0, 6, None)],
    )


def test_sampled_histogram_uses_sample_range(spark, six_readings):
    bins = [
        ("s01", bin_index, 2.0 * bin_index, int(bin_index in (0, 2, 9)))
        for bin_index in range(10)
    ]
    assert_same_rows(
        profile.sampled_column_histograms(spark, six_readings),
        [*bins, ("s02", 0, 7.0, 3)],
    )


def test_kernel_density_is_mean_of_gaussian_kernels(spark, six_readings):
    # The five finite values have a mean of 16 and a sum of squared deviations of 832.
    bandwidth = math.sqrt(832 / 4) * 5**-0.2

    def compute_density(x: int) -> float:
        kernels = (
            math.exp(-(((x - value) / bandwidth) ** 2) / 2)
            for value in (0, 4, 20, 20, 36)
        )
        return sum(kernels) / 5 / bandwidth / math.sqrt(math.tau)

    expected_curve = [
        ("s01", 25 * step, 9.0 * step, bandwidth, compute_density(9 * step))
        for step in range(5)
    ]
    actual_df = profile.column_kernel_density(spark, six_readings).filter(
        "point_no % 25 = 0"
    )
    assert_same_rows(actual_df, [*expected_curve, ("s02", 0, 7.0, None, None)])
