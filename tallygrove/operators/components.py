"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor 2020).

In each iteration every node adopts a neighbour's label or keeps its own, and nodes with the same label merge. The graph
shrinks by a constant factor per iteration on average, so a chain of n edges takes O(log n) iterations rather than n.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tallygrove.operators.joins import LookupTable
from tallygrove.storage import materialize

# A contracted graph with at most this many edges is solved in a single task, which saves the last few iterations.
MAX_LOCAL_EDGES = 50_000


def connected_components(
    df: DataFrame,
    child_column: str,
    parent_column: str,
    max_local_edges: int = MAX_LOCAL_EDGES,
) -> DataFrame:
    """Return each non-null ``node`` in an edge list with its ``component``, identified by one of its member nodes.

    Edges are undirected, and an edge with one null endpoint only declares the other node. The first iteration follows
    edges from ``child_column`` to ``parent_column``, which contracts a parent and any number of children in one step.
    """
    edges = materialize(
        df.select(
            col(child_column).alias("a"), col(parent_column).alias("b")
        ).distinct()
    )
    leader_lookups = [LookupTable(_assign_parent_leaders(edges), ["node"])]
    edges = _contract_edges(edges, leader_lookups[-1])
    while edges.count() > max_local_edges:
        leader_lookups.append(
            LookupTable(
                _assign_random_leaders(edges, seed=len(leader_lookups)), ["node"]
            )
        )
        edges = _contract_edges(edges, leader_lookups[-1])

    components = _run_union_find(edges)
    for leaders in reversed(leader_lookups):
        joined = LookupTable(components, ["node"]).join(
            leaders.table, ["leader"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _assign_parent_leaders(edges: DataFrame) -> DataFrame:
    """Set each node's ``leader`` to its minimum parent, or to itself if it has no parent."""
    candidates = edges.selectExpr("stack(2, a, b, b, NULL) AS (node, parent)").filter(
        "node IS NOT NULL"
    )
    return candidates.groupBy("node").agg(
        coalesce(F.min("parent"), "node").alias("leader")
    )


def _assign_random_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``leader`` to the node with the lowest seeded hash among itself and its neighbours."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    return candidates.groupBy("node").agg(
        min_by("choice", xxhash64(lit(seed), "choice")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: LookupTable) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    source_mapped = leaders.join(edges, ["a"]).select(col("leader").alias("a"), "b")
    leader_edges = leaders.join(source_mapped, ["b"]).filter("a <> leader")
    return materialize(
        leader_edges.selectExpr(
            "least(a, leader) AS a", "greatest(a, leader) AS b"
        ).distinct()
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task. The caller must check that the graph is small enough."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch.schema.field("a").type
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parents[find_root(a)] = find_root(b)
        if nodes := list(parents):
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find_root, nodes), node_type),
            ]
            yield pa.record_batch(columns, ["node", "component"])

    type_name = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {type_name}, component {type_name}"
    )
