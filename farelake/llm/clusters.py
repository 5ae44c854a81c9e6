"""Connected components of a document graph, each labeled by its smallest id."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import mix64
from farelake.llm.frames import salted_join
from farelake.llm.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (``left``, ``right``) with its ``component``'s smallest id.

    Edges are partitioned round-robin, so high-degree nodes cause no skew. Each task contracts its
    partition to trees. Trees that share a node are connected by their roots, forming a smaller
    graph for the next iteration. Roots are chosen in hash order: in id order, a chain of ascending
    ids would shrink by only one edge per iteration.
    """
    levels: list[DataFrame] = []
    edges = materialize(edges.select("left", "right"))
    while num_edges := edges.count():
        num_tasks = math.ceil(num_edges / edges_per_task)
        trees = materialize(
            edges.repartition(num_tasks).mapInArrow(
                _contract_edges, "node long, root long, rank long"
            )
        )
        if num_tasks == 1:
            levels.append(trees.drop("rank"))
            break
        # Each node has at most one row per task.
        levels.append(
            materialize(
                trees.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
            )
        )
        root_pairs = trees.toDF("node", "left", "rank").join(
            levels[-1].toDF("node", "right"), "node"
        )
        edges = materialize(
            root_pairs.select("left", "right").filter("left != right").distinct()
        )

    roots = levels.pop() if levels else edges.toDF("node", "root")
    for level in reversed(levels):
        root_map = materialize(
            level.groupBy("root").count().join(roots.toDF("root", "outer"), "root")
        )
        joined = salted_join(level, root_map, ["root"], "count", "left")
        roots = materialize(
            joined.select("node", F.coalesce("outer", "root").alias("root"))
        )
    labels = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, materialize(labels), ["root"], "size").select(
        "node", "component"
    )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the union-find roots (smallest index per component) after adding the given edges."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["left"], batch["right"]]) for batch in batches]
    if not edges:
        return
    ids = np.concatenate(edges).ravel()
    hashes = mix64(ids.view(np.uint64)).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = ids[first_indices]
    roots = union_components(np.arange(len(nodes)), inverse[0::2], inverse[1::2])
    yield pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})
