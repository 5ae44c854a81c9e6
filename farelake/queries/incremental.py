"""Queries that validate the change feed, upsert it into Silver and build the Gold summaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import utc_date
from farelake.operators.changes import diff_versions
from farelake.operators.frames import union_by_name
from farelake.operators.summaries import compare_summaries, summarise
from farelake.plans.datasets import Mode, Stored
from farelake.plans.taxi import SILVER_INCREMENTAL, SILVER_WITH_VOIDS, VIEW_INCREMENTAL
from farelake.queries.workspace import (
    DATE_COLUMNS,
    FEBRUARY,
    JANUARY,
    RESTATED_COLUMNS,
    TOTAL_COLUMNS,
    ZONE_COLUMNS,
    Workspace,
    empty_on_rule_violation,
    source_path,
)
from farelake.rides import VALID_RIDE_ID, VALID_TOTAL_AMOUNT, VALID_TRIP_DISTANCE
from farelake.schemas import (
    INCREMENTAL_SILVER_TRIP,
    PICKUP_DATE_PARTS,
    RIDE_FACTS,
    RIDE_KEY,
)
from farelake.storage.versions import TableSpec


@empty_on_rule_violation(INCREMENTAL_SILVER_TRIP)
def checked_trips_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the validated view and return each output row exactly once."""
    sink_table = Stored(
        TableSpec("checked_trips", INCREMENTAL_SILVER_TRIP),
        Mode.INCREMENTAL,
        inputs=(VIEW_INCREMENTAL.name,),
    )
    jobs = Workspace(spark, data_dir).jobs_on_feed(sink_table)
    return jobs.update(sink_table.name).read(sink_table.name)


@empty_on_rule_violation(INCREMENTAL_SILVER_TRIP)
def silver_trips_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (JANUARY, FEBRUARY),
) -> DataFrame:
    """Stream the feed into Silver one batch at a time, keeping each ride's latest version."""
    workspace = Workspace(spark, data_dir)
    for batch_df in workspace.feed_deliveries(*cutoffs):
        workspace.deliver(batch_df)
        workspace.jobs_on_deliveries().update("silver_incremental")
    return workspace.lake.read("silver_incremental")


@empty_on_rule_violation(
    f"delivery_number int, pickup_location_id int, {TOTAL_COLUMNS}"
)
def upsert_out_of_order(
    spark: SparkSession,
    data_dir: str,
    start: datetime = JANUARY,
    end: datetime = FEBRUARY,
) -> DataFrame:
    """Upsert batches out of order and return the totals per pickup location after each one.

    Applies the period from ``start`` to ``end``, all later rows and all earlier rows, then replays
    the period. Ingestion time, not arrival order, determines which version of a ride is kept.
    """
    workspace = Workspace(spark, data_dir)
    silver_table = workspace.lake.table(SILVER_INCREMENTAL.spec)
    earlier_df, period_df, later_df = workspace.feed_deliveries(start, end)
    summaries = []
    for batch_number, batch_df in enumerate(
        (period_df, later_df, earlier_df, period_df), start=1
    ):
        version = workspace.jobs().apply_changes(batch_df)
        totals_df = summarise(silver_table.read(version), "pickup_location_id")
        summaries.append(totals_df.withColumn("delivery_number", F.lit(batch_number)))
    return union_by_name(summaries)


@empty_on_rule_violation(f"{DATE_COLUMNS}, {TOTAL_COLUMNS}")
def gold_by_date_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily summary of the latest version of each ride."""
    jobs = Workspace(spark, data_dir).jobs_on_feed()
    return jobs.update("gold_by_date_current").read("gold_by_date_current")


@empty_on_rule_violation(f"{ZONE_COLUMNS}, {TOTAL_COLUMNS}")
def gold_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary of the latest ride versions per valid pickup zone."""
    return (
        Workspace(spark, data_dir)
        .jobs_on_feed()
        .update("gold_by_zone")
        .read("gold_by_zone")
    )


@empty_on_rule_violation(
    "ride_id bigint, vendor_id int, change_kind string, changed_columns string, "
    "old_amount double, new_amount double"
)
def silver_version_diff(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Return rides inserted or updated between Silver before ``cutoff`` and its final version."""
    workspace = Workspace(spark, data_dir)
    silver_table = workspace.lake.table(SILVER_INCREMENTAL.spec)
    old_version, new_version = map(
        workspace.jobs().apply_changes, workspace.feed_deliveries(cutoff)
    )
    return diff_versions(
        silver_table, old_version, new_version, RIDE_KEY, RIDE_FACTS
    ).withColumns(
        {
            "old_amount": F.col("old.total_amount"),
            "new_amount": F.col("new.total_amount"),
        }
    )


@empty_on_rule_violation(INCREMENTAL_SILVER_TRIP)
def snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed Silver once from the Parquet trips, then keep it current from the change stream."""
    jobs = Workspace(spark, data_dir).jobs_on_feed()
    jobs.seed_silver()
    return jobs.update("silver_incremental").read("silver_incremental")


@empty_on_rule_violation(f"pickup_date date, {RESTATED_COLUMNS}")
def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted backfill files into Silver; compare the daily summary before and after."""
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs_on_feed().leading_to("gold_by_date_current")
    before_df = jobs.update().read("gold_by_date_current")
    after_df = jobs.merge_backfill(workspace.source("trip_backfill")).read(
        "gold_by_date_current"
    )
    return compare_summaries(before_df, after_df, list(PICKUP_DATE_PARTS)).withColumn(
        "pickup_date", F.make_date(*PICKUP_DATE_PARTS)
    )


@empty_on_rule_violation(f"{ZONE_COLUMNS}, {RESTATED_COLUMNS}")
def zone_revision_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch to the revised zone lookup table; compare the zone summary before and after."""
    workspace = Workspace(spark, data_dir)
    before_df = workspace.jobs_on_feed().update("gold_by_zone").read("gold_by_zone")
    revised_jobs = workspace.jobs_on_feed(
        zones=source_path(data_dir, "taxi_zones_revised")
    )
    after_df = revised_jobs.restate_zones().read("gold_by_zone")
    return compare_summaries(before_df, after_df, ["zone_name", "borough"])


@empty_on_rule_violation(f"{DATE_COLUMNS}, {TOTAL_COLUMNS}")
def incremental_full_rebuild(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Relax the distance rule to allow zero at ``cutoff``, rebuild Silver and resume the stream.

    Returns the daily summary with the new rule applied retroactively.
    """
    workspace = Workspace(spark, data_dir)
    earlier_df, later_df = workspace.feed_deliveries(cutoff)
    workspace.deliver(earlier_df)
    workspace.jobs_on_deliveries().update("silver_incremental")

    relaxed_rule = replace(VALID_TRIP_DISTANCE, condition="trip_distance >= 0")
    view = replace(
        VIEW_INCREMENTAL, rules=(VALID_TOTAL_AMOUNT, relaxed_rule, VALID_RIDE_ID)
    )
    jobs = workspace.jobs_on_deliveries(view).leading_to("gold_by_date_current")
    jobs.rebuild_silver()
    workspace.deliver(later_df)
    return jobs.update().read("gold_by_date_current")


@empty_on_rule_violation(INCREMENTAL_SILVER_TRIP)
def silver_apply_voids(
    spark: SparkSession,
    data_dir: str,
    start: datetime = JANUARY,
    end: datetime = FEBRUARY,
) -> DataFrame:
    """Return Silver with voids applied as deletes; only a strictly newer version restores a ride.

    Streams the period from ``start`` to ``end``, all later rows and all earlier rows, then replays
    the period. Both summaries are published after each batch.
    """
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs_on_deliveries(SILVER_WITH_VOIDS)
    earlier_df, period_df, later_df = workspace.feed_deliveries(start, end)
    for batch_df in (period_df, later_df, earlier_df, period_df):
        workspace.deliver(batch_df)
        jobs.refresh_incremental()
    return workspace.lake.read("silver_incremental")


@empty_on_rule_violation(f"valid_from timestamp, {ZONE_COLUMNS}, {TOTAL_COLUMNS}")
def gold_by_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone summary, joining each ride to the zone lookup as of its pickup time."""
    jobs = Workspace(spark, data_dir).jobs_on_feed()
    jobs.update("silver_incremental")
    return jobs.summarise_zone_editions().read("gold_by_zone_as_of")


@empty_on_rule_violation(
    "ride_id bigint, vendor_id int, outcome string, old_created_on timestamp, old_amount double, "
    "new_created_on timestamp, new_amount double"
)
def withdraw_applied_files(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 15),
    last_day: date = date(2024, 1, 21),
) -> DataFrame:
    """Publish the full feed, then roll back files with rows ingested in the given UTC date range.

    Returns the rides that were ``removed`` or ``reverted`` to another version as a result.
    """
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs_on_deliveries()
    silver_table = workspace.lake.table(SILVER_INCREMENTAL.spec)
    workspace.deliver(workspace.source("trip_feed"))
    jobs.refresh_incremental()
    old_version = silver_table.latest()
    in_period = utc_date("created_on").between(first_day, last_day)
    jobs.withdraw_files(workspace.bronze.read().filter(in_period))
    diff_df = diff_versions(
        silver_table,
        old_version,
        silver_table.latest(),
        RIDE_KEY,
        ("created_on", *RIDE_FACTS),
    )
    return diff_df.withColumns(
        {
            "outcome": F.when(F.col("new").isNull(), "removed").otherwise("reverted"),
            **{
                f"{side}_created_on": F.col(f"{side}.created_on")
                for side in ("old", "new")
            },
            **{
                f"{side}_amount": F.col(f"{side}.total_amount")
                for side in ("old", "new")
            },
        }
    )
