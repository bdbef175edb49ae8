"""Gradient boosting that trains all hyperparameter settings and cross-validation folds in shared Spark jobs.

Training separately needs one job per fit, round and tree level. Here groups of fits run each round together, growing
their trees as in PLANET (Panda et al. 2009). The root and all other large nodes are split using histograms aggregated
across partitions. Rows are then shuffled by node, and each small node is grown to full depth within a single task.
Validation rows are shuffled with them and scored in the same task, so complete trees are never collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import cycle, islice
from operator import add, or_
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, posexplode

from tallygrove.ml.histograms import best_splits, bin_edges, leaf_means, node_histograms
from tallygrove.session import run_concurrently

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[leaf_means.__module__])

# Maximum rows of one node sent to a single task. Larger nodes are split without shuffling their rows.
NODE_ROWS_CONF = "spark.tallygrove.nodeRows"

_DEFAULT_NODE_ROWS = 250_000
_ROWS_PER_TASK = 2_000_000
_ROWS_PER_BATCH = 50_000
_ROUNDS_PER_CHECKPOINT = 8
_NODES_PER_REDUCE_TASK = 16

# While one group of fits is between jobs, another group's tasks keep the cores busy.
_MAX_CONCURRENT_GROUPS = 2

# As in MLlib, bin edges are estimated from a sample of this many rows, or the bin count squared if that is larger.
_EDGE_SAMPLE_ROWS = 10_000

# Targets are quantised to this step. None exceeds 4, so sums stay exact for 2^23 rows per task and 2^33 in total.
_QUANTISATION_STEP = 2.0**-28

# The children of node n are 2n and 2n + 1, which leaves 0 as the key for a fit's correct and validation row counts.
_ROOT_NODE_ID = 1
_METRICS_NODE_ID = 0


class FoldFit(NamedTuple):
    """Parameters for boosted trees with logistic loss, validated on ``fold`` and trained on all other folds."""

    fold: int
    max_depth: int
    max_bins: int
    step: float

    def levels_below(self, node_id: int) -> int:
        """Return the remaining tree depth allowed below a node."""
        return self.max_depth - (node_id.bit_length() - 1)


class _Block(NamedTuple):
    """A batch of binned rows for one fit, with validation rows last. ``signs`` holds the labels as -1 and 1."""

    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray
    n_fitted: int

    def take(self, rows: np.ndarray) -> _Block:
        """Return the rows at the given indices, which must be sorted."""
        return _Block(
            *(values.take(rows, axis=0) for values in self[:-1]),
            int(rows.searchsorted(self.n_fitted)),
        )

    def targets(self, round_no: int) -> np.ndarray:
        """Return quantised targets: the labels in the first round, and the negative loss gradient afterwards."""
        signs = self.signs[: self.n_fitted]
        margins = self.margins[: self.n_fitted]
        raw_targets = (
            signs if round_no == 1 else 4 * signs / (1 + np.exp(2 * signs * margins))
        )
        return np.rint(raw_targets / _QUANTISATION_STEP)

    def histograms(self, round_no: int, n_bins: int) -> np.ndarray:
        """Compute separate histograms for training and validation rows, using targets of 0 for the latter."""
        train_bins, validation_bins = np.split(self.bins, [self.n_fitted])
        groups = [
            (train_bins, self.targets(round_no)),
            (validation_bins, np.zeros(len(validation_bins))),
        ]
        return np.hstack(
            [node_histograms(bins, targets, n_bins) for bins, targets in groups]
        ).astype(np.int64)


class _Node(NamedTuple):
    """A partial tree node: internal if it has a ``split``, a leaf if it has a ``mean``, otherwise not yet grown."""

    n_rows: int
    split: tuple[int, int] | None = None
    mean: float | None = None


_PartialTrees = Mapping[tuple[FoldFit, int], _Node]


def compute_fold_accuracies(
    rows: DataFrame, fits: Sequence[FoldFit], n_rounds: int, seed: int
) -> dict[FoldFit, list[float]]:
    """Return each fit's validation accuracy after every round. The session needs a checkpoint directory.

    ``rows`` must have a ``fold``, a ``label`` of 0 or 1 and an array of feature ``values``.
    """
    spark = rows.sparkSession
    fold_sizes = [size for _, size in rows.groupBy("fold").count().collect()]
    max_node_rows = int(spark.conf.get(NODE_ROWS_CONF, None) or _DEFAULT_NODE_ROWS)
    n_rows = sum(fold_sizes)
    n_cores = spark.sparkContext.defaultParallelism
    edges = _estimate_bin_edges(rows, fold_sizes, fits, seed)
    input_rdd = rows.select("fold", "label", "values").rdd

    def train_group(group: Sequence[FoldFit]) -> dict[FoldFit, list[float]]:
        n_tasks = n_cores * math.ceil(n_rows * len(group) / _ROWS_PER_TASK / n_cores)
        return _run_boosting_rounds(
            input_rdd.mapPartitions(partial(_build_binned_blocks, group, edges)),
            group,
            n_rounds,
            max_node_rows,
            n_tasks,
        )

    # Each fit holds a copy of the rows, so large tables use smaller groups, which are queued.
    group_size = max(
        1,
        min(
            math.ceil(len(fits) / _MAX_CONCURRENT_GROUPS),
            n_cores * _ROWS_PER_TASK // n_rows,
        ),
    )
    sorted_fits = sorted(fits, key=lambda fit: (fit.fold, fit.max_bins))
    groups = [
        sorted_fits[start : start + group_size]
        for start in range(0, len(fits), group_size)
    ]
    return reduce(
        or_, run_concurrently(spark, train_group, groups, _MAX_CONCURRENT_GROUPS)
    )


def _run_boosting_rounds(
    blocks: RDD,
    fits: Sequence[FoldFit],
    n_rounds: int,
    max_node_rows: int,
    n_tasks: int,
) -> dict:
    """Train the fits together and return their accuracies after each round."""
    previous_blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    accuracies = {fit: [] for fit in fits}
    try:
        totals = _sum_by_key(
            blocks.flatMap(partial(_compute_metrics_and_root_histogram, 1)), len(fits)
        )
        for round_no in range(1, n_rounds + 1):
            partial_trees = _split_large_nodes(
                blocks,
                {(fit, _ROOT_NODE_ID): totals[fit, _ROOT_NODE_ID] for fit in fits},
                max_node_rows,
                round_no,
            )
            previous_blocks, blocks = blocks, _grow_small_nodes(
                blocks, partial_trees, max_node_rows, n_tasks, round_no
            )
            blocks.persist(StorageLevel.MEMORY_AND_DISK)
            if round_no % _ROUNDS_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            totals = _sum_by_key(
                blocks.flatMap(
                    partial(_compute_metrics_and_root_histogram, round_no + 1)
                ),
                len(fits),
            )
            for fit, history in accuracies.items():
                n_correct, n_validation = totals[fit, _METRICS_NODE_ID]
                history.append(float(n_correct / n_validation))
            # Each round shuffles all rows, which is too much data to leave on disk until the next garbage collection.
            blocks.cleanShuffleDependencies(blocking=True)
            previous_blocks.unpersist()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return accuracies


def _estimate_bin_edges(
    rows: DataFrame, fold_sizes: Sequence[int], fits: Sequence[FoldFit], seed: int
) -> dict:
    """Estimate bin edges per fold, bin count and feature, excluding each fold's own validation rows."""
    binnings = {(fit.fold, fit.max_bins) for fit in fits}
    sample_size = max(_EDGE_SAMPLE_ROWS, max(fit.max_bins for fit in fits) ** 2)
    sample = rows.sample(
        fraction=min(1.0, sample_size / (sum(fold_sizes) - max(fold_sizes))), seed=seed
    )
    feature_values = sample.select(
        "fold", posexplode("values").alias("feature", "value")
    )
    by_feature = feature_values.groupBy("feature").agg(
        collect_list(array("fold", "value"))
    )

    def compute_feature_edges(row) -> Iterator[tuple]:
        feature, (folds, values) = row[0], np.array(row[1]).T
        return (
            ((fold, n_bins, feature), bin_edges(values[folds != fold], n_bins))
            for fold, n_bins in binnings
        )

    return by_feature.rdd.flatMap(compute_feature_edges).collectAsMap()


def _build_binned_blocks(
    fits: Sequence[FoldFit], edges: Mapping, rows: Iterator
) -> Iterator[tuple[FoldFit, _Block]]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        folds, labels, values = map(np.array, zip(*batch, strict=True))
        signs = (2 * labels - 1).astype(np.int8)
        margins = np.zeros(len(batch))
        blocks = {}
        for fit in fits:
            if (binning := (fit.fold, fit.max_bins)) not in blocks:
                bin_indices = [
                    edges[*binning, feature].searchsorted(column)
                    for feature, column in enumerate(values.T)
                ]
                bins = np.column_stack(bin_indices).astype(
                    np.min_scalar_type(fit.max_bins)
                )
                is_validation = folds == fit.fold
                order = is_validation.argsort(kind="stable")
                blocks[binning] = _Block(
                    bins[order], signs[order], margins, np.count_nonzero(~is_validation)
                )
            yield fit, blocks[binning]


def _compute_metrics_and_root_histogram(
    round_no: int, item: tuple[FoldFit, _Block]
) -> Iterator[tuple]:
    """Evaluate the current ensemble and compute the next tree's root histograms in a single pass over a block."""
    fit, block = item
    is_correct = (block.margins[block.n_fitted :] > 0) == (
        block.signs[block.n_fitted :] > 0
    )
    yield (fit, _METRICS_NODE_ID), np.array(
        [np.count_nonzero(is_correct), len(is_correct)]
    )
    yield (fit, _ROOT_NODE_ID), block.histograms(round_no, fit.max_bins)


def _sum_by_key(partial_sums: RDD, n_nodes: int) -> dict:
    return partial_sums.reduceByKey(
        add, math.ceil(n_nodes / _NODES_PER_REDUCE_TASK)
    ).collectAsMap()


def _split_large_nodes(
    blocks: RDD, root_histograms: Mapping, max_node_rows: int, round_no: int
) -> _PartialTrees:
    """Grow partial trees from the root histograms down to leaves and nodes of at most ``max_node_rows`` rows.

    Each additional level takes one job, which aggregates only the smaller sibling and subtracts it from the parent
    to get the larger one.
    """
    partial_trees, large_node_histograms = {}, root_histograms
    while True:
        smaller_children = defaultdict(set)
        for (fit, node_id), histograms in large_node_histograms.items():
            partial_trees.update(_split_or_make_leaf(fit, node_id, histograms))
            if partial_trees[fit, node_id].split:
                n_left = partial_trees[fit, 2 * node_id].n_rows
                n_right = partial_trees[fit, 2 * node_id + 1].n_rows
                if max(n_left, n_right) > max_node_rows:
                    smaller_children[fit].add(2 * node_id + (n_right < n_left))
        if not smaller_children:
            return partial_trees
        partial_histograms = blocks.flatMap(
            partial(
                _compute_partial_histograms, partial_trees, smaller_children, round_no
            )
        )
        child_histograms = _sum_by_key(
            partial_histograms, sum(map(len, smaller_children.values()))
        )
        child_histograms |= {
            (fit, node_id ^ 1): large_node_histograms[fit, node_id // 2] - histograms
            for (fit, node_id), histograms in child_histograms.items()
        }
        large_node_histograms = {
            key: histograms
            for key, histograms in child_histograms.items()
            if partial_trees[key].n_rows > max_node_rows
        }


def _route_rows_to_nodes(
    tops: _PartialTrees, fit: FoldFit, block: _Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node ID and row indices for each unsplit node that the block's rows reach."""
    stack = [(_ROOT_NODE_ID, np.arange(len(block.signs)))]
    while stack:
        node_id, row_indices = stack.pop()
        if not len(row_indices):
            continue
        if split := tops[fit, node_id].split:
            goes_right = block.bins[:, split[0]][row_indices] > split[1]
            stack += [
                (2 * node_id, row_indices.compress(~goes_right)),
                (2 * node_id + 1, row_indices.compress(goes_right)),
            ]
        else:
            yield node_id, row_indices


def _compute_partial_histograms(
    tops: _PartialTrees, wanted: Mapping, round_no: int, item: tuple[FoldFit, _Block]
) -> Iterator[tuple]:
    """Yield a block's partial histograms for the nodes that ``wanted`` lists for its fit."""
    fit, block = item
    if fit in wanted:
        for node_id, row_indices in _route_rows_to_nodes(tops, fit, block):
            if node_id in wanted[fit]:
                yield (fit, node_id), block.take(row_indices).histograms(
                    round_no, fit.max_bins
                )


def _split_or_make_leaf(
    fit: FoldFit, node_id: int, histograms: np.ndarray
) -> Iterator[tuple]:
    """Use a large node's aggregated histograms to yield either a leaf, or a split node and then its two children."""
    row_counts, (n_train, target_sum) = (
        histograms[0].sum(axis=0),
        histograms[:, 0, 0, -1],
    )
    n_rows, (feature, split_bin) = (
        int(row_counts[0, -1]),
        best_splits(histograms[:, :1])[:2, 0].tolist(),
    )
    if feature < 0 or not fit.levels_below(node_id):
        yield (fit, node_id), _Node(n_rows, mean=(target_sum / n_train).item())
    else:
        n_left = int(row_counts[feature, split_bin])
        yield (fit, node_id), _Node(n_rows, split=(feature, split_bin))
        yield (fit, 2 * node_id), _Node(n_left)
        yield (fit, 2 * node_id + 1), _Node(n_rows - n_left)


def _grow_small_nodes(
    blocks: RDD, tops: _PartialTrees, max_node_rows: int, n_tasks: int, round_no: int
) -> RDD:
    """Shuffle rows by node, finish the trees and add their predictions to the margins. Large leaves are sharded."""
    n_shards = {
        key: math.ceil(node.n_rows / max_node_rows)
        for key, node in tops.items()
        if not node.split
    }
    shard_costs = {
        (fit, node_id, shard): tops[fit, node_id].n_rows
        / count
        * (1 + fit.levels_below(node_id))
        for (fit, node_id), count in n_shards.items()
        for shard in range(count)
    }
    # Node sizes are too skewed for hash partitioning, so assign them round-robin in snake order, largest first.
    snake_order = cycle([*range(n_tasks), *reversed(range(n_tasks))])
    partition_by_shard = dict(
        zip(
            sorted(shard_costs, key=shard_costs.get, reverse=True),
            snake_order,
            strict=False,
        )
    )

    def shard_block(item: tuple[FoldFit, _Block]) -> Iterator[tuple]:
        fit, block = item
        for node_id, row_indices in _route_rows_to_nodes(tops, fit, block):
            for shard in range(min(len(row_indices), count := n_shards[fit, node_id])):
                yield (fit, node_id, shard), block.take(row_indices[shard::count])

    def grow_subtrees(items: Iterable[tuple]) -> Iterator[tuple[FoldFit, _Block]]:
        blocks_by_shard = defaultdict(list)
        for key, shard_part in items:
            blocks_by_shard[key].append(shard_part)
        while blocks_by_shard:
            (fit, node_id, _), node_blocks = blocks_by_shard.popitem()
            block = _concat_blocks(node_blocks)
            if (predictions := tops[fit, node_id].mean) is None:
                predictions = leaf_means(
                    block.bins,
                    block.targets(round_no),
                    fit.levels_below(node_id),
                    fit.max_bins,
                )
            weight = 1.0 if round_no == 1 else fit.step
            yield fit, block._replace(
                margins=block.margins + predictions * _QUANTISATION_STEP * weight
            )

    return (
        blocks.flatMap(shard_block)
        .partitionBy(n_tasks, partition_by_shard.get)
        .mapPartitions(grow_subtrees)
    )


def _concat_blocks(blocks: Sequence[_Block]) -> _Block:
    """Concatenate blocks, keeping validation rows last."""
    train_arrays = [
        [values[: block.n_fitted] for values in block[:-1]] for block in blocks
    ]
    validation_arrays = [
        [values[block.n_fitted :] for values in block[:-1]] for block in blocks
    ]
    return _Block(
        *map(np.concatenate, zip(*train_arrays, *validation_arrays, strict=True)),
        sum(block.n_fitted for block in blocks),
    )
