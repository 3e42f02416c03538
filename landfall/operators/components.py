"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landfall.operators.joins import enrich, skew_safe_join
from landfall.runtime.scratch import materialize

# Maximum number of edges a task merges at once, regardless of partition size.
EDGES_PER_MERGE = 2_000_000


def _merge_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Run union-find on these edges, mapping each `node` to the smallest node connected to it (`root`)."""
    nodes, node_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while not np.array_equal(parent[left], parent[right]):
        roots = np.sort([parent[left], parent[right]], axis=0)
        np.minimum.at(parent, roots[1], roots[0])
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def _local_roots(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = pa.table(
            {"source": pa.array([], pa.int64()), "target": pa.array([], pa.int64())}
        )
        for batch in batches:
            buffer = pa.concat_tables(
                [buffer, pa.table(batch.columns, schema=buffer.schema)]
            )
            while len(buffer) >= edges_per_merge:
                chunk, buffer = buffer.slice(0, edges_per_merge), buffer.slice(
                    edges_per_merge
                )
                yield _merge_edges(*(column.to_numpy() for column in chunk.columns))
        yield _merge_edges(*(column.to_numpy() for column in buffer.columns))

    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    # Co-locating a node's edges is only an optimization, so rebalancing can safely split a high-degree node.
    partitioned = symmetric_edges.hint("rebalance", "source").sortWithinPartitions(
        "source"
    )
    return partitioned.mapInArrow(merge_partition, "node bigint, root bigint")


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each `node` in the long columns `source` and `target` with the smallest node ID in its `component`.

    Each task contracts its local edges. When a node is assigned conflicting roots, those roots become the
    edges of a much smaller graph, which is solved recursively until no conflicts remain.
    Each iteration is materialized to shared storage to truncate the lineage.
    """
    local_roots = materialize(_local_roots(edges, edges_per_merge))
    roots = local_roots.groupBy("node").agg(
        expr("min(root) AS component"), expr("max(root) AS rival")
    )
    if roots.filter("component <> rival").isEmpty():
        return roots.drop("rival")

    conflicts = skew_safe_join(local_roots, roots, ["node"]).filter("root <> component")
    contracted_edges = conflicts.selectExpr(
        "root AS source", "component AS target"
    ).distinct()
    merged = connected_components(contracted_edges, edges_per_merge).toDF(
        "component", "merged"
    )
    labels = enrich(roots, merged, ["component"]).selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    return materialize(labels)
