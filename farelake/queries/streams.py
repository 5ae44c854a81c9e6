"""Streaming queries that monitor the change feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import utc_date
from farelake.jobs.monitors import start_monitor
from farelake.operators.changes import diff_versions
from farelake.plans.taxi import GOLD_BY_LOCATION_CURRENT
from farelake.plans.update import Update
from farelake.queries.workspace import (
    FEBRUARY,
    JANUARY,
    ROUTE_COLUMNS,
    TOTAL_COLUMNS,
    Workspace,
    empty_on_rule_violation,
)
from farelake.schemas import BRONZE_TRIP
from farelake.storage.versions import Version
from farelake.streaming.borough_hourly import BOROUGH_HOURLY
from farelake.streaming.cab_shifts import CAB_SHIFTS, track_cab_shifts
from farelake.streaming.resent_rows import DISTINCT_TRIPS
from farelake.streaming.rule_counts import DELIVERY_QUALITY, track_rule_counts


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming quality log: pass and violation counts per delivery and rule."""
    workspace = Workspace(spark, data_dir)
    track_rule_counts(workspace.lake, workspace.feed_stream()).wait()
    return workspace.lake.read(DELIVERY_QUALITY.name)


def stream_cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's pickups into shifts; a gap of more than two hours ends a shift."""
    workspace = Workspace(spark, data_dir)
    track_cab_shifts(workspace.lake, workspace.feed_stream()).wait()
    return workspace.lake.read(CAB_SHIFTS.name)


@empty_on_rule_violation(f"{ROUTE_COLUMNS}, {TOTAL_COLUMNS}")
def stream_gold_maintenance(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (JANUARY, FEBRUARY),
) -> DataFrame:
    """Maintain the location summary incrementally, retracting the old values of corrected rides.

    The feed arrives in several deliveries, and the stream is stopped and resumed between them.
    """
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs_on_deliveries(GOLD_BY_LOCATION_CURRENT)
    pipeline = jobs.pipeline.leading_to(GOLD_BY_LOCATION_CURRENT.name)
    for delivery in workspace.feed_deliveries(*cutoffs):
        workspace.deliver(delivery)
        Update(pipeline, workspace.lake, by_differences=True).run()
    return workspace.lake.read(GOLD_BY_LOCATION_CURRENT.name)


def stream_borough_hourly(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Count distinct rides per borough and pickup hour, using rows at most three days late."""
    workspace = Workspace(spark, data_dir)
    workspace.jobs().update("zones_bronze")
    return _replay_with_restart(workspace, BOROUGH_HOURLY.name, cutoff)


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Deduplicate the raw feed by dropping resent rows."""
    workspace = Workspace(spark, data_dir)
    return _replay_with_restart(workspace, DISTINCT_TRIPS.name, cutoff).select(
        *BRONZE_TRIP.names
    )


@empty_on_rule_violation(
    "hour_start timestamp, borough string, rides_before bigint, rides_after bigint"
)
def hourly_counts_after_withdrawal(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 15),
    last_day: date = date(2024, 1, 21),
) -> DataFrame:
    """Withdraw the files ingested in a UTC date range and return the hourly counts that change.

    A ride is still counted if another file also reported it on time.
    """
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs_on_deliveries()
    counts = workspace.lake.table(BOROUGH_HOURLY)

    def update_counts() -> Version:
        start_monitor(workspace.lake, BOROUGH_HOURLY.name).wait()
        return counts.latest()

    workspace.deliver(workspace.source("trip_feed"))
    jobs.refresh_incremental()
    before = update_counts()
    in_period = utc_date("created_on").between(first_day, last_day)
    jobs.withdraw_files(workspace.bronze.read().filter(in_period))
    diff_df = diff_versions(
        counts, before, update_counts(), ("hour_start", "borough"), ("rides",)
    )
    return diff_df.withColumns(
        {
            "rides_before": F.zeroifnull("old.rides"),
            "rides_after": F.zeroifnull("new.rides"),
        }
    )


def _replay_with_restart(
    workspace: Workspace, monitor_name: str, cutoff: datetime
) -> DataFrame:
    """Replay the feed in two deliveries, restart the monitor between them, and read its table."""
    for delivery in workspace.feed_deliveries(cutoff):
        workspace.deliver(delivery)
        start_monitor(workspace.lake, monitor_name).wait()
    return workspace.lake.read(monitor_name)
