"""Prepare readings for training: validation, feature vectors, sampling and splitting."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, expr, size

from tallygrove.datasets import LABEL, SENSORS, read_table
from tallygrove.functions.numbers import euclidean_norm
from tallygrove.functions.text import empty_to_null
from tallygrove.ml.examples import SPLIT_WEIGHTS, Examples, prepare_examples
from tallygrove.ml.features import FEATURES, unusable_rows, with_features
from tallygrove.operators.frequency import group_count
from tallygrove.operators.sampling import assign_splits, sample_rows, shuffle_rows

SAMPLE_FRACTION = 0.2


def prepare_reading_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Split the readings with twelve finite sensor values and a label of 0 or 1 into train, test and predict sets."""
    return prepare_examples(
        read_table(spark, data_dir, "fault_readings"), "reading_id", SENSORS, LABEL
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that cannot be converted to labelled feature vectors, flagging the invalid sensors or label."""
    invalid_readings = unusable_rows(
        read_table(spark, data_dir, "fault_readings"), "reading_id", SENSORS, LABEL
    )
    return invalid_readings.select(
        "reading_id",
        size("bad_columns").alias("n_bad_sensors"),
        empty_to_null(array_join("bad_columns", ",")).alias("bad_sensors"),
        "bad_label",
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading's label, Euclidean ``norm``, and unit-length feature vector as ``v01`` to ``v12``."""
    features_df = with_features(
        read_table(spark, data_dir, "fault_readings"), SENSORS, LABEL
    )
    return features_df.withColumn("unit", vector_to_array(col(FEATURES))).select(
        "reading_id",
        "label",
        euclidean_norm(SENSORS).alias("norm"),
        *[expr(f"unit[{index}] AS v{index + 1:02d}") for index in range(len(SENSORS))],
    )


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 20% sample of the readings."""
    sample = sample_rows(
        read_table(spark, data_dir, "fault_readings"), "reading_id", SAMPLE_FRACTION
    )
    return sample.select("reading_id", "machine_id", "read_at", LABEL)


def shuffle_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its position in a reproducible random order."""
    readings = read_table(spark, data_dir, "fault_readings")
    return shuffle_rows(readings, "reading_id").select("reading_id", "place", LABEL)


def split_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its split (train, test or predict) and the size of that split."""
    readings = read_table(spark, data_dir, "fault_readings")
    with_splits = assign_splits(readings, "reading_id", SPLIT_WEIGHTS)
    split_sizes = broadcast(
        group_count(with_splits, "split_name").withColumnRenamed("n", "split_size")
    )
    return with_splits.join(split_sizes, "split_name", "left").select(
        "reading_id", "split_name", "split_size"
    )
