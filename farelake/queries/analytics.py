"""Analytics queries and models over the ride data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import pricing
from farelake.models import anomalies, demand, fleets, flow_rank
from farelake.queries.workspace import FEBRUARY, Workspace, read_source
from farelake.reports import traffic
from farelake.rides import current_rides
from farelake.schemas import RIDE_KEY


def borough_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, distance and revenue by pickup and drop-off borough."""
    return traffic.borough_flows(
        read_source(spark, data_dir, "taxi_trips"),
        read_source(spark, data_dir, "taxi_zones"),
    )


def vendor_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current rides per vendor by day, month and year, with vendor and grand totals."""
    return traffic.calendar_rollup(
        current_rides(read_source(spark, data_dir, "trip_feed"))
    )


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations per pickup location and month."""
    return traffic.top_routes(read_source(spark, data_dir, "taxi_trips"))


def approx_active_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cab and driver counts per pickup location, by month and overall."""
    return traffic.active_cabs(read_source(spark, data_dir, "taxi_trips"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of trip amounts per pickup location."""
    return traffic.amount_quantiles(read_source(spark, data_dir, "taxi_trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations with PageRank on the pickup-to-drop-off graph, weighted by ride count."""
    return flow_rank.rank_locations(read_source(spark, data_dir, "taxi_trips"))


def cab_driver_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cab to a fleet: a connected component of cabs linked by shared drivers."""
    return fleets.find_fleets(read_source(spark, data_dir, "taxi_trips"))


def trip_amount_model(
    spark: SparkSession, data_dir: str, score_from: datetime = FEBRUARY
) -> DataFrame:
    """Train and save a fare model on trips before ``score_from``, then score the later trips."""
    workspace = Workspace(spark, data_dir)
    trips_df = workspace.source("taxi_trips")
    pricing.train_amount_model(workspace.lake, trips_df, before=score_from)
    return pricing.price_trips(workspace.lake, trips_df, since=score_from).select(
        *RIDE_KEY, "pickup_time", "trip_distance", "total_amount", "predicted_amount"
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 2, 15),
) -> DataFrame:
    """Return forecast and actual daily rides per location for the two weeks after ``last_day``."""
    return demand.forecast_demand(
        read_source(spark, data_dir, "taxi_trips"), first_day, last_day
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by their time-of-day demand profile."""
    return demand.cluster_locations(read_source(spark, data_dir, "taxi_trips"))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers among the valid trips, ranked most anomalous first, each with a reason."""
    return anomalies.find_suspicious(read_source(spark, data_dir, "taxi_trips"))
