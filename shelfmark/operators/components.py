"""Connected components of items that share labels."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import salted_join
from shelfmark.operators.kernels import contract_to_stars, rebatch
from shelfmark.sources.scratch import materialize

EDGES_PER_BATCH = 500_000


def connected_components_by_label(
    node_labels: DataFrame, edges_per_batch: int = EDGES_PER_BATCH
) -> DataFrame:
    """Group ``node, label`` rows into components that are transitively connected by shared labels.

    Returns ``node, leader`` for every node except the leader, the smallest node in its component. Each
    node is linked to the smallest node with the same label, so n nodes produce O(n) edges, not all pairs.
    """
    label_leaders = node_labels.groupBy("label").agg(
        F.min("node").alias("leader"), F.count("*").alias("uses")
    )
    edges = salted_join(
        node_labels, label_leaders.filter("uses > 1"), "label", "node"
    ).filter("node != leader")
    edges = _contract_edges(edges, edges_per_batch)
    while not _has_converged(edges):
        edges = _contract_edges(_pointer_jump(edges), edges_per_batch)
    return edges


def _pointer_jump(edges: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, preserving components and halving the distance to their leaders.

    Edges always point to a smaller node. Each node is repointed to its smallest leader's own leader,
    if there is one. The node's other leaders are linked to its smallest leader.
    """
    min_leaders = edges.groupBy("node").agg(F.min("leader").alias("least"))
    jumps = salted_join(
        min_leaders.toDF("node", "leader"),
        min_leaders.toDF("leader", "beyond"),
        "leader",
        "node",
        "left",
        edges,
    )
    other_edges = salted_join(edges, min_leaders, "node", "leader").filter(
        "leader != least"
    )
    return jumps.selectExpr("node", "coalesce(beyond, leader) AS leader").union(
        other_edges.select("leader", "least")
    )


def _contract_edges(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    """Contract components locally within each batch of edges, which avoids most of the global passes."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, edges_per_batch):
            yield from contract_to_stars(batch).to_batches()

    node_type = edges.schema["node"].dataType.simpleString()
    rebalanced = edges.select("node", "leader").hint("rebalance", "node")
    return materialize(
        rebalanced.mapInArrow(
            contract_partition, f"node {node_type}, leader {node_type}"
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one leader and no leader has a leader of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, leader, false) AS (id, follows)")
    degrees = endpoints.groupBy("id").agg(
        F.count_if("follows").alias("leaders"), F.count("*").alias("edges")
    )
    return degrees.filter("leaders > 0 AND edges > 1").isEmpty()
