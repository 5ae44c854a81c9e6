"""Reconciliation reports for rides that are dropped, duplicated or changed between layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.expectations import Rule, meets_all
from farelake.operators.frames import union_by_name
from farelake.operators.summaries import TOTAL_COLUMN_NAMES, summarise
from farelake.rides import TRIP_DROP_RULES, ZONE_RULES, valid_zones, valid_trips
from farelake.schemas import RIDE_FACTS, RIDE_KEY


def rides_without_zone(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Report the rides silently dropped by the zone summary, per pickup location, with the reason."""
    zone_validity = zones.groupBy(F.col("location_id").alias("pickup_location_id")).agg(
        F.bool_or(meets_all(ZONE_RULES)).alias("is_usable")
    )
    reason = (
        F.when(F.col("pickup_location_id").isNull(), "no_location")
        .when(F.col("is_usable").isNull(), "zone_missing")
        .otherwise("zone_rejected")
    )
    return (
        summarise(rides, "pickup_location_id")
        .join(zone_validity, "pickup_location_id", "left")
        .filter(~F.col("is_usable").eqNullSafe(True))
        .select("pickup_location_id", reason.alias("reason"), *TOTAL_COLUMN_NAMES)
    )


def repeated_zone_ids(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Report duplicate zone ids and the extra rides that their join fan-out adds to the summary."""
    ride_counts = rides.groupBy(
        F.col("pickup_location_id").alias("location_id")
    ).count()
    return (
        valid_zones(zones)
        .groupBy("location_id")
        .agg(
            F.count("*").alias("zone_rows"),
            F.count_distinct(F.struct("zone_name", "borough")).alias("distinct_names"),
        )
        .filter(F.col("zone_rows") > 1)
        .join(ride_counts, "location_id", "left")
        .withColumn("rides", F.coalesce("count", F.lit(0)))
        .withColumn("surplus_rides", F.col("rides") * (F.col("zone_rows") - 1))
        .drop("count")
    )


def reconcile_layers(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Reconcile row counts per vendor from Bronze to the zone summary in a single scan.

    Dropped, superseded and Silver rows add up to the Bronze rows. Gold rides equal the Silver
    rows minus those with no matching zone, plus the join fan-out from duplicate zone ids.
    """
    is_valid = meets_all(TRIP_DROP_RULES)
    location_counts = (
        feed.groupBy(*RIDE_KEY)
        .agg(
            F.count("*").alias("bronze"),
            F.count_if(is_valid).alias("valid"),
            F.max(F.when(is_valid, _version_sort_key())).alias("current"),
        )
        .groupBy(
            "vendor_id", F.col("current.facts.pickup_location_id").alias("location_id")
        )
        .agg(
            F.sum("bronze").alias("bronze"),
            F.sum("valid").alias("valid"),
            F.count("current").alias("silver"),
        )
    )
    zone_counts = valid_zones(zones).groupBy("location_id").count()
    silver_count = F.col("silver")
    match_count = F.coalesce("count", F.lit(0))
    return (
        location_counts.join(zone_counts, "location_id", "left")
        .groupBy("vendor_id")
        .agg(
            F.sum("bronze").alias("bronze_rows"),
            F.sum(F.col("bronze") - F.col("valid")).alias("dropped_rows"),
            F.sum(F.col("valid") - silver_count).alias("superseded_rows"),
            F.sum(silver_count).alias("silver_rows"),
            F.sum(F.when(match_count == 0, silver_count).otherwise(0)).alias(
                "unmatched_rows"
            ),
            F.sum(silver_count * F.greatest(match_count - 1, F.lit(0))).alias(
                "surplus_rides"
            ),
            F.sum(silver_count * match_count).alias("gold_rides"),
        )
    )


def reconcile_routes(trips: DataFrame, feed: DataFrame) -> DataFrame:
    """Count missing, matching and differing rides per vendor across complete and incremental loads.

    Both sides are unioned and aggregated to avoid a join. All of a ride's complete-load rows equal
    its current version if and only if their minimum and maximum both do.
    """
    combined = union_by_name(
        [
            valid_trips(trips).select(
                *RIDE_KEY, F.struct(*RIDE_FACTS).alias("complete")
            ),
            valid_trips(feed).select(*RIDE_KEY, _version_sort_key().alias("version")),
        ]
    )
    current = F.col("current")
    finding = (
        F.when(current.isNull(), "only_complete")
        .when(F.col("complete_rows") == 0, "only_incremental")
        .when((F.col("least") == current) & (F.col("greatest") == current), "same")
        .otherwise("different")
    )
    return (
        combined.groupBy(*RIDE_KEY)
        .agg(
            F.count("complete").alias("complete_rows"),
            F.min("complete").alias("least"),
            F.max("complete").alias("greatest"),
            F.max("version")["facts"].alias("current"),
        )
        .groupBy("vendor_id", finding.alias("finding"))
        .agg(
            F.count("*").alias("ride_keys"),
            F.sum("complete_rows").alias("complete_rows"),
        )
    )


def compare_rules(
    feed: DataFrame, current_rules: Sequence[Rule], proposed_rules: Sequence[Rule]
) -> DataFrame:
    """Dry-run a rebuild of Silver under the proposed drop rules.

    Per vendor and ``effect``, count the rides that would be ``added``, ``removed``, ``replaced`` by
    another version or left ``unchanged``, with their revenue before and after.
    """
    before, after = F.col("before"), F.col("after")
    effect = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "unchanged")
        .otherwise("replaced")
    )
    return (
        feed.filter(meets_all(current_rules) | meets_all(proposed_rules))
        .groupBy(*RIDE_KEY)
        .agg(
            F.max(F.when(meets_all(current_rules), _version_sort_key()))["facts"].alias(
                "before"
            ),
            F.max(F.when(meets_all(proposed_rules), _version_sort_key()))[
                "facts"
            ].alias("after"),
        )
        .groupBy("vendor_id", effect.alias("effect"))
        .agg(
            F.count("*").alias("rides"),
            F.coalesce(F.sum("before.total_amount"), F.lit(0)).alias("amount_before"),
            F.coalesce(F.sum("after.total_amount"), F.lit(0)).alias("amount_after"),
        )
    )


def _version_sort_key() -> Column:
    """Build a sortable struct from a change row; the maximum is the ride's current version."""
    return F.struct("created_on", F.struct(*RIDE_FACTS).alias("facts"))
