"""Verify candidate pairs from oversized LSH buckets in tiles, without collecting a whole bucket or all of its pairs."""

from __future__ import annotations

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from tallygrove.llm.minhash import shares_lsh_bucket
from tallygrove.llm.tables import join_aggregate
from tallygrove.session import shuffle_partitions
from tallygrove.storage import materialize

BLOCK_SHINGLES_CONF = "spark.tallygrove.blockShingles"
DEFAULT_BLOCK_SHINGLES = 400_000

# Fixed overhead added to each node's shingle count, which also bounds the number of nodes per block.
_NODE_WEIGHT = 200

Counts = TypeVar("Counts", Column, np.ndarray)


def is_similar(n_common: Counts, size_sum: Counts, threshold: Fraction) -> Counts:
    """Check whether two sets whose sizes total ``size_sum`` meet the Jaccard threshold, using exact arithmetic."""
    return (
        n_common * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def find_cross_group_links(
    nodes: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough links (``a``, ``b``) to connect all groups that share a verified candidate pair.

    ``nodes`` has the columns ``group``, ``neighbourhood``, ``halves`` and ``n_shingles``, and ``shingle_sets`` has each
    node's ``shingles``. Candidate pairs never cross neighbourhoods. Each neighbourhood is split into blocks, and a tile
    is a pair of blocks. The largest group in a neighbourhood gets dedicated blocks, which need not be compared with
    each other.
    """
    with_blocks = _assign_blocks(materialize(nodes)).join(shingle_sets, "node")
    block, n_minor = col("block"), col("n_minor")
    partner_blocks = sequence(
        lit(0), when(block < n_minor, col("n_blocks")).otherwise(n_minor) - 1
    )
    replicated = with_blocks.withColumn("partner", explode(partner_blocks)).select(
        "neighbourhood",
        least(block, "partner").alias("left"),
        greatest(block, "partner").alias("right"),
        "block",
        "group",
        "halves",
        "shingles",
    )
    tile_key = ["neighbourhood", "left", "right"]
    tiles = replicated.repartition(
        shuffle_partitions(nodes.sparkSession), *tile_key
    ).groupBy(*tile_key)
    return tiles.applyInArrow(
        lambda tile: _find_links_in_tile(tile, threshold), "a bigint, b bigint"
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add ``block``, ``n_blocks`` and ``n_minor``, the number of leading blocks that hold all but the largest group."""
    block_size = int(
        nodes.sparkSession.conf.get(BLOCK_SHINGLES_CONF, str(DEFAULT_BLOCK_SHINGLES))
    )
    group_weights = nodes.groupBy("neighbourhood", "group").agg(
        F.sum(col("n_shingles") + _NODE_WEIGHT).alias("weight")
    )
    layouts = group_weights.groupBy("neighbourhood").agg(
        max_by("group", "weight").alias("largest"),
        ceil(F.max("weight") / block_size).alias("n_major"),
        ceil((F.sum("weight") - F.max("weight")) / block_size).alias("n_minor"),
    )
    block = expr(
        "if(group = largest, n_minor + pmod(xxhash64(node), n_major), pmod(xxhash64(node), n_minor))"
    )
    with_layout = join_aggregate(nodes, layouts.filter("n_minor > 0"), "neighbourhood")
    return with_layout.withColumns(
        {"block": block, "n_blocks": col("n_minor") + col("n_major")}
    )


def _find_links_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each node in the left block with its candidates in the right block, skipping already connected pairs."""
    block_ids = tile["block"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("left", "right")
    )
    is_diagonal = tile["left"][0] == tile["right"][0]
    halves = pc.list_flatten(tile["halves"]).to_numpy().reshape(len(tile), -1)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    shingles = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(encoded.dictionary), np.int32)

    links = []
    for node in left:
        candidates = right[right > node] if is_diagonal else right
        candidates = candidates[groups[candidates] != groups[node]]
        candidates = candidates[shares_lsh_bucket(halves[node], halves[candidates])]
        if not len(candidates):
            continue
        shingle_mask[shingles[node]] = 1
        matches = shingle_mask.take(
            np.concatenate([shingles[candidate] for candidate in candidates.tolist()])
        )
        shingle_mask[shingles[node]] = 0
        n_common = np.add.reduceat(
            matches, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int32
        ).astype(np.int64)
        for group in np.unique(
            groups[
                candidates[
                    is_similar(n_common, sizes[candidates] + sizes[node], threshold)
                ]
            ]
        ):
            links.append({"a": group, "b": groups[node]})
            groups[groups == group] = groups[node]
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))
