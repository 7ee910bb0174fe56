"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.sources.workspace import checkpoint_table

# Number of Arrow batches a task processes at a time: a million edges by default.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    ``edges`` has the bigint columns ``a`` and ``b``. Each task finds the local components of its
    edges, and every node is then merged into the lowest-hash node that any task connected it to.
    That removes at least a constant fraction of the nodes, even along a chain, so the recursion
    depth is logarithmic in the graph size rather than tied to its diameter. High-degree nodes add
    no cost, as the merge target is chosen by aggregation. Once no edges remain, the labels are
    propagated back to the original nodes.
    """
    edges = checkpoint_table(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.isEmpty():
        return edges.toDF("node", "component").limit(0)

    merge_targets = checkpoint_table(
        edges.selectExpr(
            "*",
            *(f"xxhash64({endpoint}, {seed}) AS {endpoint}_draw" for endpoint in "ab"),
        )
        .mapInArrow(_find_local_components, "node long, lowest long, draw long")
        .groupBy("node")
        .agg(F.min_by("lowest", "draw").alias("merged"))
    )
    contracted_edges = (
        edges.join(merge_targets.toDF("a", "merged_a"), "a")
        .join(merge_targets.toDF("b", "merged_b"), "b")
        .selectExpr("merged_a AS a", "merged_b AS b")
    )
    labels = connected_components(contracted_edges, seed + 1).withColumnRenamed(
        "node", "merged"
    )
    labelled = merge_targets.join(labels, "merged", "left")
    return labelled.selectExpr("node", "coalesce(component, merged) AS component")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression per chunk, rooting each tree at its lowest-hash node."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        ids, hashes = (
            np.append(edges[f"a{suffix}"], edges[f"b{suffix}"])
            for suffix in ("", "_draw")
        )
        _, first_indices, inverse_indices = np.unique(
            ids, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices])
        a, b = np.argsort(hash_order)[inverse_indices].reshape(2, -1)
        root = np.arange(len(first_indices))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        node_indices = first_indices[hash_order]
        root_indices = first_indices[hash_order[root]]
        yield pa.record_batch(
            {
                "node": ids[node_indices],
                "lowest": ids[root_indices],
                "draw": hashes[root_indices],
            }
        )
