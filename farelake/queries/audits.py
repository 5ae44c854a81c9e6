"""Data quality metrics and audits of the raw trips, the change feed and the zone lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import quality
from farelake.operators.expectations import Action, Rule
from farelake.queries.workspace import Workspace, read_source
from farelake.reports import change_audits, deliveries, raw_trips, reconciliation
from farelake.rides import TRIP_DROP_RULES, TRIP_RULES, ZONE_RULES, current_rides

# Candidate rules that reject implausibly high amounts and allow zero-distance rides.
PROPOSED_RULES = (
    Rule("Valid_TotalAmount", "total_amount > 0 AND total_amount <= 1000", Action.DROP),
    Rule("Valid_TripDistance", "trip_distance >= 0", Action.DROP),
)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return per-rule pass and violation counts for trips, backfill rows and zones."""
    workspace = Workspace(spark, data_dir)
    source_rules = {
        "taxi_trips": TRIP_RULES,
        "trip_backfill": TRIP_RULES,
        "taxi_zones": ZONE_RULES,
    }
    metrics_df = quality.log_quality(
        workspace.lake,
        {name: (workspace.source(name), rules) for name, rules in source_rules.items()},
    )
    return metrics_df.select(
        F.col("dataset_name").alias("source_name"),
        "rule_name",
        "rule_action",
        "passed",
        "violated",
    )


def quarantine_bad_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the backfill into clean and quarantine tables and return the quarantined rows."""
    workspace = Workspace(spark, data_dir)
    return quality.quarantine(
        workspace.lake, "backfill", workspace.source("trip_backfill"), TRIP_RULES
    )


def file_provenance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total rows, valid rows and time range of each file in the feed."""
    return raw_trips.file_provenance(read_source(spark, data_dir, "trip_feed"))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride IDs in landed trips: exact duplicates, conflicts, cross-vendor IDs."""
    return raw_trips.repeated_ride_ids(read_source(spark, data_dir, "taxi_trips"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, non-positive values and the range of each landed trip column per vendor."""
    return raw_trips.profile_columns(read_source(spark, data_dir, "taxi_trips"))


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides and revenue where the total does not match the sum of individual charges."""
    return raw_trips.reconcile_charges(read_source(spark, data_dir, "taxi_trips"))


def identifier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspelt cab and licence numbers in the landed trips, with their canonical forms."""
    return raw_trips.misspelt_identifiers(read_source(spark, data_dir, "taxi_trips"))


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily deliveries per vendor, flagging gaps, low or high volume and poor quality."""
    return deliveries.delivery_health(read_source(spark, data_dir, "trip_feed"))


def ride_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each ride with its validity interval (SCD Type 2)."""
    return change_audits.version_history(read_source(spark, data_dir, "trip_feed"))


def rule_change_impact(
    spark: SparkSession, data_dir: str, proposed_rules: Sequence[Rule] = PROPOSED_RULES
) -> DataFrame:
    """Return the rides that the proposed drop rules would add, remove or replace in Silver."""
    feed_df = read_source(spark, data_dir, "trip_feed")
    return reconciliation.compare_rules(feed_df, TRIP_DROP_RULES, proposed_rules)


def upsert_change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged and moved rides in each delivery."""
    return change_audits.changes_per_delivery(read_source(spark, data_dir, "trip_feed"))


def sequence_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with conflicting versions at the same ingestion time."""
    return change_audits.sequence_ties(read_source(spark, data_dir, "trip_feed"))


def stale_ride_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose current version is stale because the rules dropped a newer one."""
    return change_audits.stale_rides(read_source(spark, data_dir, "trip_feed"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days from pickup to ingestion for each vendor's rides and corrections."""
    return change_audits.arrival_delays(read_source(spark, data_dir, "trip_feed"))


def unmatched_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current rides excluded from the zone summary, with the reason."""
    rides_df = current_rides(read_source(spark, data_dir, "trip_feed"))
    return reconciliation.rides_without_zone(
        rides_df, read_source(spark, data_dir, "taxi_zones")
    )


def duplicate_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate zone IDs and how much their join fan-out inflates the zone summary."""
    rides_df = current_rides(read_source(spark, data_dir, "trip_feed"))
    return reconciliation.repeated_zone_ids(
        rides_df, read_source(spark, data_dir, "taxi_zones")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's row counts across layers, from Bronze to the zone summary."""
    return reconciliation.reconcile_layers(
        read_source(spark, data_dir, "trip_feed"),
        read_source(spark, data_dir, "taxi_zones"),
    )


def complete_vs_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and mismatched rides between the complete and incremental pipelines."""
    return reconciliation.reconcile_routes(
        read_source(spark, data_dir, "taxi_trips"),
        read_source(spark, data_dir, "trip_feed"),
    )
