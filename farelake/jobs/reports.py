"""Audit and analytics reports, defined as materialized tables over the lake's datasets.

They are not part of the regular updates; :meth:`TripJobs.publish_reports` refreshes them on demand.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from farelake.functions.csv_cells import DEFAULT_DIALECT, Dialect
from farelake.models import anomalies, demand, fleets, flow_rank
from farelake.plans.datasets import Mode, Stored
from farelake.reports import (
    change_audits,
    csv_audits,
    deliveries,
    raw_trips,
    reconciliation,
    traffic,
)
from farelake.storage.versions import TableSpec

_TRIPS = "bronze_complete"
_CHANGES = "bronze_incremental"
_RIDES = "silver_incremental"
_ZONES = "zones_bronze"
_FILES = "trip_csv_texts"


def _define_report(name: str, query: Callable[..., DataFrame], *inputs: str) -> Stored:
    return Stored(TableSpec(name), Mode.COMPLETE, inputs, query)


_CSV_AUDITS = {
    "csv_file_validation": csv_audits.validate_files,
    "csv_bad_cells": csv_audits.rescue_bad_cells,
    "csv_schema_inference": csv_audits.infer_column_types,
    "resent_csv_files": csv_audits.resent_files,
}

_TABLE_REPORTS = (
    _define_report("primary_key_audit", raw_trips.repeated_ride_ids, _TRIPS),
    _define_report("column_profile", raw_trips.profile_columns, _TRIPS),
    _define_report("charge_reconciliation", raw_trips.reconcile_charges, _TRIPS),
    _define_report("identifier_spellings", raw_trips.misspelt_identifiers, _TRIPS),
    _define_report("file_provenance_summary", raw_trips.file_provenance, _CHANGES),
    _define_report("delivery_health", deliveries.delivery_health, _CHANGES),
    _define_report("ride_version_history", change_audits.version_history, _CHANGES),
    _define_report(
        "upsert_change_metrics", change_audits.changes_per_delivery, _CHANGES
    ),
    _define_report("sequence_tie_audit", change_audits.sequence_ties, _CHANGES),
    _define_report("stale_ride_audit", change_audits.stale_rides, _CHANGES),
    _define_report("late_arrival_report", change_audits.arrival_delays, _CHANGES),
    _define_report(
        "layer_reconciliation", reconciliation.reconcile_layers, _CHANGES, _ZONES
    ),
    _define_report(
        "complete_vs_incremental", reconciliation.reconcile_routes, _TRIPS, _CHANGES
    ),
    _define_report(
        "unmatched_trip_zones", reconciliation.rides_without_zone, _RIDES, _ZONES
    ),
    _define_report(
        "duplicate_zone_keys", reconciliation.repeated_zone_ids, _RIDES, _ZONES
    ),
    _define_report("vendor_calendar_rollup", traffic.calendar_rollup, _RIDES),
    _define_report("borough_flow_summary", traffic.borough_flows, _TRIPS, _ZONES),
    _define_report("top_routes_by_month", traffic.top_routes, _TRIPS),
    _define_report("approx_active_cabs", traffic.active_cabs, _TRIPS),
    _define_report("approx_amount_quantiles", traffic.amount_quantiles, _TRIPS),
    _define_report("zone_flow_rank", flow_rank.rank_locations, _TRIPS),
    _define_report("cab_driver_fleets", fleets.find_fleets, _TRIPS),
    _define_report("zone_demand_clusters", demand.cluster_locations, _TRIPS),
    _define_report("trip_anomaly_scores", anomalies.find_suspicious, _TRIPS),
)


def declare_reports(dialect: Dialect = DEFAULT_DIALECT) -> tuple[Stored, ...]:
    """Return all report definitions, using ``dialect`` for the CSV audits."""
    audits = (
        (name, partial(audit, dialect=dialect)) for name, audit in _CSV_AUDITS.items()
    )
    return (
        *(_define_report(name, audit, _FILES) for name, audit in audits),
        *_TABLE_REPORTS,
    )
