"""Audit the change feed's effect on Silver: versions, changes, ties, stale rides and late arrivals.

Rows are aggregated by delivery before any per-ride window. Window size therefore depends only on
the number of deliveries, however many rows a faulty terminal sends under one ride id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farelake.functions.times import utc_date
from farelake.operators.expectations import meets_all
from farelake.operators.joins import join_on_keys
from farelake.rides import TRIP_DROP_RULES, current_rides, valid_trips
from farelake.schemas import RIDE_FACTS, RIDE_KEY


def version_history(feed: DataFrame) -> DataFrame:
    """Return the SCD Type 2 history of each ride, with versions numbered from 1.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    for the current version. This allows point-in-time queries with a single filter, even after the
    corresponding Silver version has been removed. An unchanged, resent row creates no new version.
    """
    return (
        _delivered_versions(feed)
        .filter(~F.col("version").eqNullSafe(F.col("previous")))
        .select(
            *RIDE_KEY,
            F.row_number().over(_intake_order_window()).alias("version_number"),
            "version.*",
            F.col("created_on").alias("valid_from"),
            F.lead("created_on").over(_intake_order_window()).alias("valid_to"),
        )
    )


def changes_per_delivery(feed: DataFrame) -> DataFrame:
    """Count inserts, updates, unchanged resends and pickup location changes per ingestion time."""
    version = F.col("version")
    previous = F.col("previous")
    has_previous = previous.isNotNull()
    location_changed = ~version["pickup_location_id"].eqNullSafe(
        previous["pickup_location_id"]
    )
    return (
        _delivered_versions(feed)
        .groupBy("created_on")
        .agg(
            F.sum("row_count").alias("valid_rows"),
            F.count_if(~has_previous).alias("inserted"),
            F.count_if(has_previous & (version != previous)).alias("changed"),
            F.count_if(version == previous).alias("unchanged"),
            F.count_if(has_previous & location_changed).alias("moved"),
        )
    )


def sequence_ties(feed: DataFrame) -> DataFrame:
    """Find rides with conflicting versions at the same ingestion time, which need a tiebreaker.

    ``decides_current`` marks the ties that no later version has superseded.
    """
    last_ingested_at = F.max("created_on").over(Window.partitionBy(*RIDE_KEY))
    return (
        valid_trips(feed)
        .groupBy(*RIDE_KEY, "created_on", *RIDE_FACTS)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*RIDE_KEY, "created_on")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("variants"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
        )
        .withColumn("decides_current", F.col("created_on") == last_ingested_at)
        .filter(F.col("variants") > 1)
    )


def stale_rides(feed: DataFrame) -> DataFrame:
    """Find rides still in Silver for which the rules dropped a newer version, such as a void."""
    is_refund = F.col("total_amount") < 0
    rejected_df = (
        feed.filter(~meets_all(TRIP_DROP_RULES))
        .groupBy(*RIDE_KEY, F.col("created_on").alias("rejected_on"))
        .agg(F.count("*").alias("row_count"), F.count_if(is_refund).alias("refunds"))
    )
    current_df = current_rides(feed).select(*RIDE_KEY, "created_on", "total_amount")
    return (
        join_on_keys(current_df, rejected_df, RIDE_KEY)
        .filter(F.col("rejected_on") > F.col("created_on"))
        .groupBy(*current_df.columns)
        .agg(
            F.sum("row_count").alias("rejected_rows"),
            F.max("rejected_on").alias("last_rejected_on"),
            (F.sum("refunds") > 0).alias("has_refund"),
        )
    )


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Count first- and later-delivery rows per vendor and delay in days, with cumulative share."""
    delay = F.datediff(utc_date("created_on"), utc_date("pickup_time")).alias(
        "delay_days"
    )
    first_ingested_at = F.min("created_on").over(Window.partitionBy(*RIDE_KEY))
    is_first = F.col("is_first")
    row_count = F.col("row_count")
    counts_by_delay = (
        feed.groupBy(*RIDE_KEY, "created_on", delay)
        .agg(F.count("*").alias("row_count"))
        .withColumn("is_first", F.col("created_on") == first_ingested_at)
        .groupBy("vendor_id", "delay_days")
        .agg(
            F.sum(F.when(is_first, row_count).otherwise(0)).alias("first_rows"),
            F.sum(F.when(is_first, 0).otherwise(row_count)).alias("later_rows"),
        )
    )
    is_delay_known = F.col("delay_days").isNotNull()
    row_total = F.sum(F.when(is_delay_known, F.col("first_rows") + F.col("later_rows")))
    vendor_window = Window.partitionBy("vendor_id")
    share = row_total.over(vendor_window.orderBy("delay_days")) / row_total.over(
        vendor_window
    )
    return counts_by_delay.withColumn("arrived_share", F.when(is_delay_known, share))


def _delivered_versions(feed: DataFrame) -> DataFrame:
    """Return the valid row count, winning ``version`` and ``previous`` per ride and delivery."""
    return (
        valid_trips(feed)
        .groupBy(*RIDE_KEY, "created_on")
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.struct(*RIDE_FACTS)).alias("version"),
        )
        .withColumn("previous", F.lag("version").over(_intake_order_window()))
    )


def _intake_order_window() -> WindowSpec:
    return Window.partitionBy(*RIDE_KEY).orderBy("created_on")
