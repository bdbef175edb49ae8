"""Tests for binary classification metrics."""

import math

import numpy as np
import pytest
from tallygrove.plans.faults.alarms import binned_roc_curve
from tests import brute_force
from tests.support import rows, read_stored_rows, table

SCHEMA = "score double, label int"
SIX_ROWS = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.3, 0), (0.1, 0)]
INVALID_ROWS = [(None, 1), (math.nan, 0), (math.inf, 1), (0.5, None), (0.5, 2)]


def assert_approximates_roc_curve(curve_df, scores, labels):
    points = curve_df.orderBy("point_no").collect()
    thresholds = [point.threshold for point in points[1:]]
    positives = np.sort(scores[labels == 1])
    negatives = np.sort(scores[labels == 0])
    assert [point.point_no for point in points] == list(
        range(len(points))
    ) and 500 < len(points) <= 1001
    assert points[0][1:4] == (None, 0, 0)
    assert (
        thresholds == sorted(set(thresholds) & set(scores), reverse=True)
        and thresholds[-1] == scores.min()
    )
    assert [point.tpr for point in points[1:]] == [
        np.mean(positives >= threshold) for threshold in thresholds
    ]
    assert [point.fpr for point in points[1:]] == [
        np.mean(negatives >= threshold) for threshold in thresholds
    ]

    ((auc, n_positive, n_negative),) = {point[4:] for point in points}
    n_negatives_below = (
        np.searchsorted(negatives, positives, "left")
        + np.searchsorted(negatives, positives, "right")
    ) / 2
    assert (n_positive, n_negative) == (len(positives), len(negatives))
    assert auc == pytest.approx(
        brute_force.trapezoid_area([(point.fpr, point.tpr) for point in points])
    )
    assert auc == pytest.approx(n_negatives_below.mean() / len(negatives), abs=0.002)


def test_binned_roc_curve_for_primary_sensor(spark, sample_dir):
    pairs = np.array(
        [
            (row["s01"], row["fault_detected"])
            for row in read_stored_rows(sample_dir, "fault_readings")
        ],
        float,
    )
    scores, labels = pairs[np.isfinite(pairs[:, 0]) & np.isin(pairs[:, 1], (0, 1))].T
    assert_approximates_roc_curve(binned_roc_curve(spark, sample_dir), scores, labels)
