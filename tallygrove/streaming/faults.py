"""Streaming fault-rate metrics and model scoring for sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide, window

from tallygrove.datasets import LABEL, SENSORS
from tallygrove.functions.numbers import any_missing, is_binary_label
from tallygrove.ml.classifiers import (
    boosted_trees,
    load_model,
    save_model,
    score,
    train,
)
from tallygrove.plans.faults.preparation import prepare_reading_examples
from tallygrove.storage import find, read_parquet, new_scratch_path
from tallygrove.streaming.live import LiveTable, upsert_streaming_aggregate, read_stream


def live_fault_rates(readings: DataFrame, folder: str) -> LiveTable:
    """Compute total, incomplete, labelled and fault counts, plus the fault rate, per hourly event-time window."""
    hourly_counts = readings.groupBy(window("read_at", "1 hour")).agg(
        count("*").alias("n"),
        count_if(any_missing(SENSORS)).alias("n_incomplete"),
        count_if(is_binary_label(col(LABEL))).alias("n_labelled"),
        count_if(col(LABEL) == 1).alias("n_faults"),
    )
    rates = hourly_counts.withColumns(
        {
            "hour_start": col("window.start"),
            "fault_rate": try_divide("n_faults", "n_labelled"),
        }
    )
    return upsert_streaming_aggregate(rates.drop("window"), ["hour_start"], folder)


def live_predictions(
    readings: DataFrame, model_location: str, folder: str
) -> LiveTable:
    """Score readings with the saved model, skipping those with missing or non-finite sensor values.

    The query is stateless and needs no shuffle, and Spark's file sink writes each prediction exactly once.
    """
    spark = readings.sparkSession
    output_path = f"{folder}/predictions"
    scored = score(load_model(spark, model_location), readings)
    predictions = scored.filter("scored").select(
        "reading_id", "probability", "prediction"
    )
    writer = predictions.writeStream.format("parquet").option("path", output_path)
    return LiveTable(
        writer,
        folder,
        lambda: read_parquet(spark, find(spark, output_path), predictions.schema),
    )


def stream_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings table and return hourly class balance and incomplete-reading counts."""
    readings = read_stream(spark, data_dir, "fault_readings")
    return live_fault_rates(readings, new_scratch_path(spark, "fault-rates")).catch_up()


def stream_score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a boosted-tree model, then use it to score the readings as a stream."""
    folder = new_scratch_path(spark, "predictions")
    save_model(
        spark,
        train(boosted_trees(), prepare_reading_examples(spark, data_dir)),
        f"{folder}/model",
    )
    return live_predictions(
        read_stream(spark, data_dir, "fault_readings"), f"{folder}/model", folder
    ).catch_up()
