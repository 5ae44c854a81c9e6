"""Rank locations by running PageRank on the ride-weighted route graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import union_by_name
from farelake.rides import valid_trips
from farelake.session import materialise

# Virtual node that represents all dangling nodes. Real location IDs are positive.
_HUB = 0

# Materialise the scores after this many iterations to truncate the query plan.
_ITERATIONS_PER_PLAN = 5


def rank_locations(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``flow_score`` for each pickup and drop location of a valid trip; scores sum to 1.

    In each iteration, a location distributes its score in proportion to its outgoing rides.
    Dangling nodes (no outgoing rides) distribute theirs uniformly across all locations. Trips are
    scanned once; each iteration is one join and one aggregation over the routes.
    """
    routes = materialise(
        valid_trips(trips)
        .filter((F.col("pickup_location_id") > 0) & (F.col("drop_location_id") > 0))
        .groupBy("pickup_location_id", "drop_location_id")
        .count()
        .toDF("node", "target", "rides")
    )
    locations = materialise(
        union_by_name(
            [
                routes.select("node", "rides"),
                routes.select(F.col("target").alias("node")),
            ]
        )
        .groupBy("node")
        .agg(F.sum("rides").alias("leaving"))
    )
    uniform_weight = F.lit(1 / max(locations.count(), 1))
    edges = materialise(_build_transition_edges(routes, locations, uniform_weight))

    initial_scores = locations.select("node", uniform_weight.alias("score"))
    dangling_scores = locations.select(F.lit(_HUB), _if_dangling_node(uniform_weight))
    scores = (
        initial_scores.union(dangling_scores)
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )
    teleport = F.when(F.col("node") == _HUB, 1 - damping).otherwise(0)
    next_score = F.sum(F.col("share") * (damping * F.col("score") + teleport)).alias(
        "score"
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialise(scores)
        scores = (
            edges.join(scores, "node")
            .groupBy("target")
            .agg(next_score)
            .toDF("node", "score")
        )
    return scores.filter(F.col("node") != _HUB).toDF("location_id", "flow_score")


def _build_transition_edges(
    routes: DataFrame, locations: DataFrame, uniform_weight: Column
) -> DataFrame:
    """Compute the transition weight (``share``) from each ``node`` to each ``target``.

    The hub distributes its score uniformly, and every contribution to a dangling node is also sent
    to the hub. The hub therefore always holds the total dangling score, which avoids a separate
    aggregation in each iteration.
    """
    route_edges = routes.join(locations, "node").select(
        "node", "target", (F.col("rides") / F.col("leaving")).alias("share")
    )
    edges_from_hub = locations.select(
        F.lit(_HUB).alias("node"),
        F.col("node").alias("target"),
        uniform_weight.alias("share"),
    )
    direct_edges = route_edges.unionByName(edges_from_hub)
    edges_to_hub = (
        direct_edges.join(locations.withColumnRenamed("node", "target"), "target")
        .groupBy("node")
        .agg(F.sum(_if_dangling_node(F.col("share"))).alias("share"))
        .withColumn("target", F.lit(_HUB))
    )
    return direct_edges.unionByName(edges_to_hub)


def _if_dangling_node(value: Column) -> Column:
    return F.when(F.col("leaving").isNull(), value).otherwise(0)
