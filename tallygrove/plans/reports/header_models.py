"""Fault classifiers for arbitrary sensor sets, with the feature and label columns inferred from file headers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tallygrove.datasets import FAULT_LAYOUT, get_table_path
from tallygrove.functions.names import string_array_literal
from tallygrove.functions.numbers import (
    all_finite,
    euclidean_norm,
    parse_binary_label,
    parse_double,
)
from tallygrove.functions.text import is_blank
from tallygrove.ml.classifiers import (
    check_can_save,
    feature_columns,
    load_model,
    save_model,
    score,
)
from tallygrove.ml.examples import SPLIT_WEIGHTS, prepare_examples
from tallygrove.ml.features import column_title, titled_columns
from tallygrove.operators.frequency import group_count
from tallygrove.operators.sampling import assign_splits
from tallygrove.plans.faults.models import train_contenders
from tallygrove.sources.delimited import flag_first_lines, read_lines
from tallygrove.sources.published import publish_tables
from tallygrove.sources.titled import HeaderMappedFiles, get_first_file_columns
from tallygrove.storage import new_scratch_path, stage_to_parquet

MODELS = ("forest", "boosted")

logger = logging.getLogger(__name__)


def train_by_header(
    spark: SparkSession, location: str, model_location: str, replace_model: bool = False
) -> dict[str, DataFrame]:
    """Train a random forest and gradient-boosted trees on the columns in the header, and score every usable line.

    The first file by name defines the schema: its last column is the label, and all others are features. Other files
    may differ in column case and order, and may have extra columns. A line is usable if it is not the first in its
    file, its features are finite decimal numbers and its label is ``0`` or ``1``.

    ``columns`` has each column's header name and role, ``skipped`` the files with missing columns, and ``lines`` the
    line count per kind. ``scores`` has each usable line's split, label, norm and both fault probabilities.
    The models are saved as ``forest`` and ``boosted`` under ``model_location``, with their feature names and
    preprocessing stages. If there is no training data, no model is saved and the probabilities are null; the other
    tables show the cause.
    """
    for name in MODELS:
        check_can_save(spark, f"{model_location}/{name}", replace_model)
    raw_lines = read_lines(spark, location)
    header_names = get_first_file_columns(raw_lines, FAULT_LAYOUT.separator)
    *feature_names, label_name = header_names or [""]
    logger.info(
        "The files at %s have the features %s and the label %r",
        location,
        feature_names,
        label_name,
    )
    features = titled_columns(feature_names)
    files = HeaderMappedFiles(
        raw_lines,
        FAULT_LAYOUT.separator,
        features | {"label": label_name},
        quoted=False,
    )
    files.warn_of_skipped(location)

    feature_cols = list(features)
    lines = stage_to_parquet(
        _classify_lines(files, raw_lines, feature_cols), "fault-lines"
    )
    usable_lines = assign_splits(
        lines.filter("kind = 'usable'"), "line_id", SPLIT_WEIGHTS
    )
    can_train = (
        feature_cols and not usable_lines.filter("split_name = 'train'").isEmpty()
    )
    models = (
        train_contenders(
            prepare_examples(usable_lines, "line_id", feature_cols, "label")
        )
        if can_train
        else {}
    )
    if not models:
        logger.warning(
            "The files at %s hold nothing to train on, so no model is saved", location
        )
    for name, model in models.items():
        save_model(spark, model, f"{model_location}/{name}", replace_model)

    return {
        "columns": _build_column_roles(spark, header_names),
        "skipped": files.skipped(),
        "lines": group_count(lines, "kind"),
        "scores": _score_lines(usable_lines, feature_cols, models),
    }


def score_by_header(
    spark: SparkSession, location: str, model_location: str
) -> dict[str, DataFrame]:
    """Score new files with a model saved by ``train_by_header``. Its feature columns are required; labels are not.

    ``predictions`` has one row per record, and ``skipped`` lists the files missing any of the model's features.
    """
    model = load_model(spark, model_location)
    lineage_cols = ["file_name", "line_no"]
    features = {name: column_title(name) for name in feature_columns(model)}
    files = HeaderMappedFiles(
        read_lines(spark, location), FAULT_LAYOUT.separator, features, quoted=False
    )
    files.warn_of_skipped(location)
    records = files.records(keep=lineage_cols).withColumns(
        {name: parse_double(col(name)) for name in features}
    )
    predictions = score(model, records).select(
        *lineage_cols, "scored", "probability", "prediction"
    )
    return {"predictions": predictions, "skipped": files.skipped()}


def fault_models_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers on the features in the header and return each usable line's fault probabilities."""
    output_dir = new_scratch_path(spark, "fault-models")
    report = train_by_header(
        spark, get_table_path(data_dir, "fault_lines"), f"{output_dir}/models"
    )
    return publish_tables(spark, report, f"{output_dir}/report")["scores"]


def _classify_lines(
    files: HeaderMappedFiles, raw_lines: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Parse each line's features and label, and set its ``kind``: usable, skipped, header, blank or unusable."""
    flagged = flag_first_lines(raw_lines, files.lines()).withColumn(
        "is_blank", is_blank("line_text")
    )
    fields = files.fields(
        flagged, keep=["line_id", "is_skipped", "is_first", "is_header", "is_blank"]
    )
    parsed = {name: parse_double(col(name)) for name in feature_cols} | {
        "label": parse_binary_label(col("label"))
    }
    kind = (
        when(col("is_skipped"), "skipped")
        .when(~col("is_first") & all_finite(list(parsed)), "usable")
        .when(col("is_header"), "header")
        .when(col("is_blank"), "blank")
        .otherwise("unusable")
    )
    return fields.withColumns(parsed).select("line_id", *parsed, kind.alias("kind"))


def _score_lines(
    usable_lines: DataFrame,
    feature_cols: Sequence[str],
    models: Mapping[str, PipelineModel],
) -> DataFrame:
    """Score the lines with both models in a single pass."""
    scored = usable_lines
    for name in MODELS:
        preds = (
            score(models[name], scored)
            if models
            else scored.withColumn("probability", expr("double(NULL)"))
        )
        scored = preds.select(
            *scored.columns, col("probability").alias(f"{name}_probability")
        )
    return scored.select(
        "line_id",
        "split_name",
        "label",
        lit(len(feature_cols)).alias("n_features"),
        euclidean_norm(feature_cols).alias("norm"),
        *[f"{name}_probability" for name in MODELS],
    )


def _build_column_roles(spark: SparkSession, header_names: Sequence[str]) -> DataFrame:
    columns_df = spark.tvf.posexplode(
        string_array_literal(header_names).cast("array<string>")
    ).toDF("position", "title")
    return columns_df.withColumn(
        "role",
        when(col("position") < len(header_names) - 1, "feature").otherwise("label"),
    )
