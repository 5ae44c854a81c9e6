"""Identify fleets: groups of cabs connected directly or transitively by shared drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.components import connected_components
from farelake.session import materialise


def find_fleets(trips: DataFrame) -> DataFrame:
    """Return each cab's fleet ID (the fleet's lowest cab number), cab count and driver count.

    Each cab driven under a licence is linked to that licence's lowest cab number, its anchor. This
    gives the same components as linking every pair of its cabs, with only one edge per cab.
    """
    cab = F.col("cab_number")
    licence = F.col("driver_license_number")
    identified_trips = trips.filter((cab != "") & (licence != ""))
    cab_drivers = materialise(identified_trips.select(cab, licence).distinct())
    anchors = materialise(cab_drivers.groupBy(licence).agg(F.min(cab).alias("anchor")))
    edges = cab_drivers.join(anchors, "driver_license_number")
    components = connected_components(edges.select(cab, "anchor").toDF("left", "right"))

    members = materialise(
        edges.groupBy(cab)
        .agg(F.count_if(cab == F.col("anchor")).alias("anchored"))
        .join(components, cab == F.col("node"), "left")
        .select(cab, "anchored", F.coalesce("component", cab).alias("component"))
    )
    # Materialise the totals as a plain join input so Spark can split a large fleet's skewed partition.
    fleets = materialise(
        members.groupBy("component").agg(
            F.min(cab).alias("fleet_id"),
            F.count("*").alias("fleet_cabs"),
            F.sum("anchored").alias("fleet_drivers"),
        )
    )
    return members.join(fleets, "component").drop("component", "anchored")
