"""Streaming monitors on the incremental Bronze table, keyed by output table name."""

from __future__ import annotations

from farelake.plans.taxi import BRONZE_INCREMENTAL, ZONES_BRONZE
from farelake.storage.lake import Lake
from farelake.streaming.borough_hourly import BOROUGH_HOURLY, count_borough_hours
from farelake.streaming.cab_shifts import CAB_SHIFTS, track_cab_shifts
from farelake.streaming.resent_rows import DISTINCT_TRIPS, drop_resent_rows
from farelake.streaming.rule_counts import DELIVERY_QUALITY, track_rule_counts
from farelake.streaming.runner import StreamSource, TableStream


def _count_by_published_zones(
    lake: Lake, changes: StreamSource, interval: str | None
) -> TableStream:
    return count_borough_hours(lake, changes, lake.read(ZONES_BRONZE.name), interval)


MONITORS = {
    DELIVERY_QUALITY.name: track_rule_counts,
    BOROUGH_HOURLY.name: _count_by_published_zones,
    DISTINCT_TRIPS.name: drop_resent_rows,
    CAB_SHIFTS.name: track_cab_shifts,
}


def start_monitor(lake: Lake, name: str, interval: str | None = None) -> TableStream:
    """Resume one of the :data:`MONITORS` from its checkpoint; ``interval`` keeps it running."""
    return MONITORS[name](lake, lake.open(BRONZE_INCREMENTAL.name), interval)
