"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected edge list (``left``, ``right``).

    Returns ``node`` and ``component``, which is an arbitrary node of the same component. Nodes that
    only have self-loops are omitted.

    Each iteration labels every node with the lowest-hashing node among itself and its neighbours,
    using a new seed, then contracts nodes that share a label (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The graph shrinks by a constant factor per
    iteration in expectation, so even a long chain needs only O(log n) iterations. Adjacency lists
    are never built: a high-degree node costs a partial min aggregation and a skewed join that Spark
    can split.
    """
    mappings: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        mapping = materialise(_assign_components(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, mapping, "left"), mapping, "right")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("component", "outer"), "component", "left")
        labels = joined.select(
            "node", F.coalesce("outer", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, and materialise the result."""
    endpoints = (
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialise(
        edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
    )


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("left", "right")
    )
    endpoints = F.explode(F.array("left", "right"))
    return (
        edges.select(endpoints.alias("node"), F.least(*ranked_endpoints).alias("by"))
        .groupBy("node")
        .agg(F.min("by")["node"].alias("component"))
    )


def _relabel(edges: DataFrame, mapping: DataFrame, endpoint: str) -> DataFrame:
    joined = edges.withColumnRenamed(endpoint, "node").join(mapping, "node")
    return joined.drop("node").withColumnRenamed("component", endpoint)
