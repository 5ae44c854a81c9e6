"""Gold-layer aggregations: rides, distance and revenue per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.ranges import bucket_index
from farelake.schemas import PICKUP_DATE_PARTS, ROUTE

TOTAL_COLUMN_NAMES = ("total_rides", "total_distance", "total_amount")


def summarise(trips: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate rides, distance and revenue per group, including groups with null keys."""
    return trips.groupBy(*group_cols).agg(
        F.count("*").alias("total_rides"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("total_amount").alias("total_amount"),
    )


def summed_totals() -> list[Column]:
    """Return the aggregate expressions that roll up a summary's total columns."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMN_NAMES]


def by_location(trips: DataFrame) -> DataFrame:
    """Aggregate trips by pickup and drop location."""
    return summarise(trips, *ROUTE)


def by_date(trips: DataFrame) -> DataFrame:
    """Aggregate trips by pickup date, using the Silver layer's date columns."""
    return summarise(trips, *PICKUP_DATE_PARTS)


def by_zone(totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up the ``totals`` per pickup location to zone name and borough.

    A ride is counted once per matching zone row: unmatched rides are dropped, and duplicate
    location IDs fan out. The input is pre-aggregated to one row per location, so busy locations do
    not skew the join.
    """
    joined = totals.join(zones, F.col("pickup_location_id") == F.col("location_id"))
    return joined.groupBy("zone_name", "borough").agg(*summed_totals())


def by_zone_as_of(
    trips: DataFrame, zones: DataFrame, zone_versions: DataFrame
) -> DataFrame:
    """Aggregate trips by zone and zone version, using the version in effect at pickup time.

    ``zone_versions`` lists every ``valid_from``, since even a version with no usable rows in
    ``zones`` supersedes the previous one. There are few versions, so each ride is assigned one by
    binary search, and rides are aggregated before a single equi-join. Rides with no pickup time or
    applicable version are dropped.
    """
    start_times = (
        zone_versions.select(F.unix_micros("valid_from")).dropna().distinct().collect()
    )
    split_points = sorted(start for (start,) in start_times)
    versioned_trips = trips.withColumn(
        "edition", bucket_index("unix_micros(pickup_time)", split_points)
    )
    totals = summarise(
        versioned_trips, "edition", F.col("pickup_location_id").alias("location_id")
    )
    zones = zones.withColumn(
        "edition", bucket_index("unix_micros(valid_from)", split_points)
    )
    joined = totals.join(zones.filter(F.col("edition") > 0), ["edition", "location_id"])
    return joined.groupBy("valid_from", "zone_name", "borough").agg(*summed_totals())


def compare_summaries(
    before: DataFrame, after: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return rides and revenue of two summary versions side by side, with 0 for missing groups."""

    def select_measures(summary: DataFrame, suffix: str) -> DataFrame:
        return summary.select(
            *group_cols,
            F.col("total_rides").alias(f"rides_{suffix}"),
            F.col("total_amount").alias(f"amount_{suffix}"),
        )

    measures = ("rides_before", "rides_after", "amount_before", "amount_after")
    return (
        select_measures(before, "before")
        .unionByName(select_measures(after, "after"), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )
