"""Summaries beyond the Gold tables: borough flows, roll-ups, top routes and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.times import utc_date
from farelake.functions.values import is_finite_positive, non_empty
from farelake.operators.summaries import (
    TOTAL_COLUMN_NAMES,
    by_location,
    summarise,
    summed_totals,
)
from farelake.rides import valid_zones, valid_trips
from farelake.schemas import PICKUP_DATE_PARTS, ROUTE

# Maximum number of partitions in an IN filter. Above it, use a join for dynamic partition pruning.
MAX_LISTED_PARTITIONS = 5_000

# 2**13 HyperLogLog registers give a standard error of 1.2%, in at most 8 KB per sketch.
SKETCH_BITS = 13

# Approximate quantiles have a relative rank error of at most 1/5000 within each group.
QUANTILE_ACCURACY = 5_000


def borough_daily_totals(
    silver: DataFrame, zones: DataFrame, borough: str
) -> DataFrame:
    """Return daily totals per pickup location in a borough, scanning only matching partitions."""
    locations = (
        valid_zones(zones)
        .filter(F.col("borough") == borough)
        .select(F.col("location_id").alias("pickup_location_id"))
        .distinct()
    )
    location_ids = [row[0] for row in locations.take(MAX_LISTED_PARTITIONS + 1)]
    if len(location_ids) <= MAX_LISTED_PARTITIONS:
        rides = silver.filter(F.col("pickup_location_id").isin(location_ids))
    else:
        rides = silver.join(locations, "pickup_location_id", "left_semi")
    return summarise(
        rides, "pickup_location_id", utc_date("pickup_time").alias("pickup_date")
    )


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate rides, distance and revenue by pickup and drop-off borough.

    As in the zone summary, an unmatched location drops the trip and a duplicate zone id fans it out.
    Each endpoint is joined and re-aggregated in turn to avoid a cross product of duplicate ids.
    """
    zone_counts = valid_zones(zones).groupBy("location_id", "borough").count()

    def aggregate_by_borough(
        totals: DataFrame, endpoint: str, group_key: str
    ) -> DataFrame:
        return (
            totals.join(
                zone_counts, F.col(f"{endpoint}_location_id") == F.col("location_id")
            )
            .groupBy(group_key, F.col("borough").alias(f"{endpoint}_borough"))
            .agg(
                *(
                    F.sum(F.col(name) * F.col("count")).alias(name)
                    for name in TOTAL_COLUMN_NAMES
                )
            )
        )

    pickup_totals = aggregate_by_borough(
        by_location(valid_trips(trips)), "pickup", "drop_location_id"
    )
    return aggregate_by_borough(pickup_totals, "drop", "pickup_borough")


def calendar_rollup(rides: DataFrame) -> DataFrame:
    """Return daily, monthly, yearly and overall totals per vendor, plus a grand total.

    Rides are pre-aggregated by day so that the rollup does not expand them five-fold.
    ``rollup_level`` distinguishes nulls in the data from nulls that mark subtotals.
    """
    group_keys = ("vendor_id", *PICKUP_DATE_PARTS)
    levels = F.lit(["day", "month", "year", "vendor", "all"])
    return (
        summarise(_with_pickup_date(rides), *group_keys)
        .rollup(*group_keys)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("rollup_level"),
            *summed_totals(),
        )
        .select("rollup_level", *group_keys, *TOTAL_COLUMN_NAMES)
    )


def top_routes(trips: DataFrame, count: int = 3) -> DataFrame:
    """Return the most frequent destinations per pickup location and month; the lower id wins ties."""
    partition_keys = ("pickup_year", "pickup_month", "pickup_location_id")
    origin_window = Window.partitionBy(*partition_keys)
    rank = F.row_number().over(
        origin_window.orderBy(F.desc("total_rides"), "drop_location_id")
    )
    trips_with_route = valid_trips(trips).dropna(subset=["pickup_time", *ROUTE])
    return (
        summarise(
            _with_pickup_date(trips_with_route), *partition_keys, "drop_location_id"
        )
        .select(
            *partition_keys,
            rank.alias("route_rank"),
            "drop_location_id",
            "total_rides",
            "total_amount",
            (F.col("total_rides") / F.sum("total_rides").over(origin_window)).alias(
                "ride_share"
            ),
        )
        .filter(F.col("route_rank") <= count)
    )


def active_cabs(trips: DataFrame) -> DataFrame:
    """Estimate distinct cabs and drivers per pickup location, for each month and for ``all``.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable: sketches are built
    once per month, and the overall estimate comes from their union.
    """
    sketch_columns = {
        "approx_cabs": "cab_number",
        "approx_drivers": "driver_license_number",
    }
    monthly_sketches = (
        valid_trips(trips)
        .filter(F.col("pickup_time").isNotNull())
        .groupBy(
            "pickup_location_id",
            F.trunc(utc_date("pickup_time"), "month").alias("month"),
        )
        .agg(
            F.count("*").alias("total_rides"),
            *(
                F.hll_sketch_agg(non_empty(F.col(column)), SKETCH_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
    )
    time_spans = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly_sketches.withColumn("time_span", F.explode(time_spans))
        .groupBy("pickup_location_id", "time_span")
        .agg(
            F.sum("total_rides").alias("total_rides"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def amount_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of ``total_amount`` per pickup location."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "total_amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        trips.filter(
            is_finite_positive("total_amount") & is_finite_positive("trip_distance")
        )
        .groupBy("pickup_location_id")
        .agg(
            F.count("*").alias("total_rides"),
            *(
                quantiles[index].alias(f"amount_p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {name: F.expr(sql) for name, sql in PICKUP_DATE_PARTS.items()}
    )
