"""Baselines for trained models: single-sensor fault scores and threshold alarms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tallygrove.datasets import LABEL, SENSORS, read_table
from tallygrove.functions.names import string_array_literal
from tallygrove.functions.numbers import all_finite
from tallygrove.operators import roc
from tallygrove.operators.profiling import unpivot_finite_values, restore_column_names

MAIN_SENSOR = "s01"

# An alarm predicts a fault when its sensor's value is at or above the threshold.
ALARM_THRESHOLDS = {"s01": 0.5, "s02": 0.4}


def sensor_scores(readings: DataFrame) -> DataFrame:
    """Return ``label``, the sensor's ``column_no`` and ``score`` for each finite sensor value."""
    return unpivot_finite_values(readings, SENSORS, keep=[LABEL]).toDF(
        "label", "column_no", "score"
    )


def alarm_scores(readings: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Return each alarm's ``scorer``, ``score`` and ``prediction`` for readings where all alarm sensors are finite."""
    prediction_structs = [
        struct(
            lit(sensor).alias("scorer"),
            col(sensor).alias("score"),
            (col(sensor) >= threshold).cast("int").alias("prediction"),
        )
        for sensor, threshold in thresholds.items()
    ]
    valid_readings = readings.filter(all_finite(list(thresholds)))
    return valid_readings.select(
        "machine_id", col(LABEL).alias("label"), inline(array(*prediction_structs))
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main sensor's exact ROC curve, with one point per distinct value."""
    curve = roc.roc_curve(_read_main_alarm_scores(spark, data_dir))
    return curve.select("threshold", "true_positives", "false_positives", "tpr", "fpr")


def binned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main sensor's ROC curve downsampled to at most 1,000 points, with a near-exact AUC."""
    return roc.binned_roc_curve(_read_main_alarm_scores(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each of the twelve sensors as a standalone fault predictor."""
    auc_df = roc.area_under_roc(
        sensor_scores(read_table(spark, data_dir, "fault_readings")), by=["column_no"]
    )
    sensors = spark.tvf.posexplode(string_array_literal(SENSORS)).toDF(
        "column_no", "sensor"
    )
    return (
        sensors.join(auc_df, "column_no", "left")
        .drop("column_no")
        .fillna(0, ["n_positive", "n_negative"])
    )


def best_alarm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alarm threshold with the highest accuracy for each sensor."""
    best_thresholds = roc.best_thresholds(
        sensor_scores(read_table(spark, data_dir, "fault_readings")), by=["column_no"]
    )
    return restore_column_names(best_thresholds, SENSORS, "sensor")


def alarm_accuracy_per_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of the main sensor's alarm for each machine."""
    return roc.confusion_counts(
        _read_main_alarm_scores(spark, data_dir), by=["machine_id"]
    )


def compare_alarm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two alarms by ROC AUC and accuracy on the same readings, and flag the best."""
    scores = alarm_scores(
        read_table(spark, data_dir, "fault_readings"), ALARM_THRESHOLDS
    )
    metrics = roc.compare_scorers(scores, "scorer", list(ALARM_THRESHOLDS))
    return metrics.select("scorer", "n", "auc", "accuracy", "is_best")


def _read_main_alarm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarm_scores(
        read_table(spark, data_dir, "fault_readings"),
        {MAIN_SENSOR: ALARM_THRESHOLDS[MAIN_SENSOR]},
    )
