"""Labelled datasets, split and prepared once for reuse across training runs."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallygrove.functions.draws import DEFAULT_SEED
from tallygrove.functions.numbers import all_finite, is_binary_label
from tallygrove.ml.features import FEATURES, feature_preparation
from tallygrove.operators.frequency import group_count
from tallygrove.operators.sampling import assign_splits
from tallygrove.storage import materialize

# Fractions of rows used for training, evaluation and a small holdout for trial predictions.
SPLIT_WEIGHTS = {"train": 0.7, "test": 0.2997, "predict": 0.0003}

TRAINING_PARTITIONS_CONF = "spark.tallygrove.trainingPartitions"

# Training runs one job per tree level, so overhead dominates small tasks, while large tasks are slow to retry.
_ROWS_PER_SQUARED_PARTITION = 2_500
_MAX_ROWS_PER_PARTITION = 2_000_000

# Declare both classes so that MLlib skips the scan to count them and can handle single-class data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Examples:
    """Training and evaluation data for a classifier.

    ``rows`` contains the ``key``, finite feature ``columns``, a 0/1 ``label`` and a ``split_name``. ``sizes`` holds
    the row count per split. ``vectors`` holds the key, label and prepared features of the train split.
    """

    rows: DataFrame
    key: str
    columns: tuple[str, ...]
    sizes: Mapping[str, int]
    vectors: DataFrame

    def split(self, name: str) -> DataFrame:
        """Return the rows of the named split."""
        return self.rows.filter(col("split_name") == name)

    @property
    def test(self) -> DataFrame:
        """The test split, used for evaluation."""
        return self.split("test")

    def size_columns(self, *names: str) -> list[Column]:
        """Return a literal ``n_<name>`` column with the row count of each named split."""
        return [
            lit(self.sizes[name]).cast("bigint").alias(f"n_{name}") for name in names
        ]


def prepare_examples(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    weights: Mapping[str, float] = SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> Examples:
    """Filter ``df`` to valid rows, split them by key, and materialise the training vectors in shared storage.

    MLlib samples per partition and in row order, so the vectors are partitioned and sorted by key, with a partition
    count derived only from the row count. This makes seeded training independent of input order and cluster setup.
    ``spark.tallygrove.trainingPartitions`` overrides the partition count, which affects results like changing the seed.
    """
    valid_df = df.filter(all_finite(feature_cols) & is_binary_label(col(label_col)))
    labelled_df = valid_df.select(
        key_col,
        *feature_cols,
        col(label_col).cast("int").alias("label", metadata=_BINARY_LABEL_METADATA),
    )
    splits_df = assign_splits(labelled_df, key_col, weights, seed)
    split_sizes = dict.fromkeys(weights, 0) | dict(
        group_count(splits_df, "split_name").collect()
    )
    if not split_sizes["train"]:
        raise ValueError(
            "The train split has no row with finite features and a label of 0 or 1"
        )

    n_partitions = int(
        df.sparkSession.conf.get(TRAINING_PARTITIONS_CONF, None)
        or get_training_partition_count(split_sizes["train"])
    )
    train_df = (
        splits_df.filter(col("split_name") == "train")
        .repartition(n_partitions, key_col)
        .sortWithinPartitions(key_col)
    )
    vectors_df = materialize(
        feature_preparation(feature_cols)
        .transform(train_df)
        .select(key_col, "label", FEATURES)
    )
    return Examples(splits_df, key_col, tuple(feature_cols), split_sizes, vectors_df)


def get_training_partition_count(n_rows: int) -> int:
    """Return the number of training partitions, which is at least two.

    Partition count and size both scale with the square root of ``n_rows``, up to two million rows per partition.
    """
    balanced_count = math.sqrt(n_rows / _ROWS_PER_SQUARED_PARTITION)
    return math.ceil(max(2, balanced_count, n_rows / _MAX_ROWS_PER_PARTITION))
