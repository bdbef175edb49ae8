"""Tests for features, classifiers, tuning and model persistence, using synthetic readings."""

import math
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallygrove.datasets import LABEL, SCHEMAS, SENSORS
from tallygrove.ml.examples import TRAINING_PARTITIONS_CONF, prepare_examples
from tallygrove.streaming.faults import live_predictions
from tests.support import rows, settings, table

SCHEMA = SCHEMAS["fault_readings"]


def generate_readings(count: int = 900) -> list[tuple]:
    """Generate readings labelled as faults when sensor 1 exceeds sensor 2, with 10% label noise, and append five edge cases."""
    rng = np.random.default_rng(8)
    sensors = rng.random((count, 12))
    labels = (sensors[:, 0] > sensors[:, 1]) ^ (rng.random(count) < 0.1)
    values = [
        (*row, int(label)) for row, label in zip(sensors.tolist(), labels, strict=True)
    ]
    values += [
        (*[0.0] * 12, 0),
        (*[1.0] * 12, None),
        *[(invalid, *[1.0] * 11, 1) for invalid in (None, math.nan, math.inf)],
    ]
    return [(reading_id, None, None, *row) for reading_id, row in enumerate(values)]


def build_examples(readings):
    return prepare_examples(readings, "reading_id", SENSORS, LABEL)


@pytest.fixture(scope="module")
def readings(spark):
    return table(spark, generate_readings(), SCHEMA)


@pytest.fixture(scope="module")
def examples(readings):
    return build_examples(readings)


def test_only_valid_training_rows_are_vectorized(examples):
    assert sum(examples.sizes.values()) == 901
    assert rows(examples.vectors.select("reading_id")) == rows(
        examples.split("train").select("reading_id")
    )


def test_training_uses_multiple_partitions_by_default_and_is_configurable(
    spark, readings, examples
):
    assert examples.vectors.rdd.getNumPartitions() == 2
    with settings(spark, {TRAINING_PARTITIONS_CONF: "5"}):
        assert build_examples(readings).vectors.rdd.getNumPartitions() == 5
