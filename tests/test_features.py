"""Tests for feature vector normalisation across extreme reading magnitudes."""

import pytest

from tallygrove.plans.faults.preparation import prepare_features
from tests.support import rows, write_tables


def test_scaling_a_reading_changes_only_its_norm(spark, tmp_path):
    factors = [1.0, 1e200, 1e-200]
    readings = [
        (i, 1, None, 3 * factor, -4 * factor, *[0.0] * 10, 1)
        for i, factor in enumerate(factors)
    ]
    features = rows(
        prepare_features(spark, write_tables(tmp_path, {"fault_readings": readings}))
    )
    for (_, _, norm, *unit_vector), factor in zip(features, factors, strict=True):
        assert norm / factor == pytest.approx(5)
        assert unit_vector == pytest.approx([0.6, -0.8, *[0.0] * 10])
