"""Recovery scenarios that report table state after rule violations, crashes and compaction."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs.side_loads import find_files_with_invalid_ride_ids
from farelake.jobs.trips import TripJobs
from farelake.operators.expectations import RuleViolation
from farelake.operators.frames import union_by_name
from farelake.operators.upkeep import live_files
from farelake.plans.logs import quality_log, update_log
from farelake.plans.taxi import GOLD_BY_DATE, SILVER_COMPLETE
from farelake.queries.workspace import (
    BRONZE_COPY,
    FEBRUARY,
    JANUARY,
    MID_JANUARY,
    Workspace,
    split_by_time,
    empty_on_rule_violation,
)
from farelake.rides import VALID_RIDE_ID
from farelake.schemas import TRIP
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Version


class InjectedFailure(Exception):
    """Raised to simulate a crash between writing data and committing it."""


@dataclass
class _Faults:
    """Fails the next ``left`` non-empty writes to a dataset, just before they are committed."""

    dataset: str
    left: float

    def __call__(self, table: Table, version: Version) -> None:
        if table.spec.name == self.dataset and version.input_rows and self.left:
            self.left -= 1
            raise InjectedFailure(
                f"before version {version.table_version} of {self.dataset}"
            )

    def striking(self, jobs: TripJobs) -> TripJobs:
        return replace(
            jobs, lake=Lake(jobs.lake.spark, jobs.lake.root.path, audit=self)
        )


def failed_refresh_keeps_version(
    spark: SparkSession, data_dir: str, cutoff: datetime = JANUARY
) -> DataFrame:
    """Show that a failed complete refresh leaves the last published tables available.

    Three refreshes read the backfill rows before ``cutoff``, then all of them, then only the files
    with no invalid ride id. Returns one row per run with its input and published row counts.
    """
    workspace = Workspace(spark, data_dir)
    backfill = workspace.source("trip_backfill")
    refresh_inputs = (
        split_by_time(backfill, "created_on", cutoff)[0],
        backfill,
        backfill.join(
            find_files_with_invalid_ride_ids(backfill), "file_name", "left_anti"
        ),
    )
    silver = workspace.lake.table(SILVER_COMPLETE.spec)
    gold = workspace.lake.table(GOLD_BY_DATE.spec)
    runs = []
    for run_number, input_df in enumerate(refresh_inputs, start=1):
        folder = f"{workspace.root}/landing/trips_{run_number}"
        input_df.select(*TRIP.names).write.parquet(folder)
        try:
            run_id, status = (
                workspace.jobs(parquet_trips=folder).refresh_complete().run_id,
                "published",
            )
        except RuleViolation as violation:
            run_id, status = violation.run_id, "failed"
        gold_rides = (
            gold.read().agg(F.sum("total_rides")).first()[0] if gold.exists() else 0
        )
        run_metrics = (
            quality_log(workspace.lake).read().filter(F.col("run_id") == run_id)
        )
        runs.append(
            run_metrics.filter(F.col("rule_name") == VALID_RIDE_ID.name).select(
                F.lit(run_number).alias("run_number"),
                F.lit(status).alias("run_status"),
                (F.col("passed") + F.col("violated")).alias("input_rows"),
                F.col("violated").alias("violations"),
                F.lit(silver.latest().table_rows).cast("bigint").alias("silver_rows"),
                F.lit(gold_rides or 0).cast("bigint").alias("gold_rides"),
            )
        )
    return union_by_name(runs)


def failed_stream_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = JANUARY
) -> DataFrame:
    """Stream the backfill into Silver; if invalid ride ids fail it, withdraw them and resume."""
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs_on_deliveries()
    for delivery in split_by_time(
        workspace.source("trip_backfill"), "created_on", cutoff
    ):
        workspace.deliver(delivery)
        try:
            jobs.update("silver_incremental")
        except RuleViolation:
            jobs.update("silver_incremental", withdraw=True)
    return workspace.lake.read("silver_incremental")


@empty_on_rule_violation(
    "vendor_id int, bronze_rows bigint, silver_rows bigint, total_amount double"
)
def restart_after_crash(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Show that each row is applied exactly once when a job crashes mid-update and restarts.

    Files before ``cutoff`` are processed normally. On the remaining files, the job crashes once
    with Bronze data written but not committed, and once at the same point for Silver.
    """
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs().leading_to("silver_incremental")
    early_files, late_files = workspace.csv_deliveries(cutoff)
    workspace.land_csv(early_files)
    jobs.update()
    workspace.land_csv(late_files)
    _interrupt_before_publishing(jobs, "bronze_incremental")
    _interrupt_before_publishing(jobs, "silver_incremental")
    result = jobs.update()

    layers = [
        result.read("bronze_incremental").select(
            "vendor_id", F.lit(True).alias("in_bronze")
        ),
        result.read("silver_incremental").select("vendor_id", "total_amount"),
    ]
    return (
        union_by_name(layers)
        .groupBy("vendor_id")
        .agg(
            F.count("in_bronze").alias("bronze_rows"),
            F.count_if(F.col("in_bronze").isNull()).alias("silver_rows"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (JANUARY, MID_JANUARY, FEBRUARY),
) -> DataFrame:
    """Compact Bronze before the last delivery, with a downstream stream copying its rows.

    Returns, per vendor, the row counts after compaction, at the end and in the streamed copy, plus
    the file counts just before and after compaction.
    """
    workspace = Workspace(spark, data_dir)
    bronze = workspace.bronze
    jobs = workspace.jobs_on_deliveries(BRONZE_COPY)
    *early_deliveries, last_delivery = workspace.feed_deliveries(*cutoffs)
    for delivery in early_deliveries:
        workspace.deliver(delivery)
    jobs.update(BRONZE_COPY.name)
    uncompacted = bronze.latest()
    compacted = jobs.compact_bronze()
    workspace.deliver(last_delivery)
    streamed_df = jobs.update(BRONZE_COPY.name).read(BRONZE_COPY.name)

    dfs_by_metric = {
        "compacted_rows": bronze.read(compacted),
        "bronze_rows": bronze.read(),
        "streamed_rows": streamed_df,
        "files_before": live_files(bronze, uncompacted).withColumnRenamed(
            "partition", "vendor_id"
        ),
        "files_after": live_files(bronze, compacted).withColumnRenamed(
            "partition", "vendor_id"
        ),
    }
    return (
        union_by_name(
            df.select("vendor_id", F.lit(name).alias("of"))
            for name, df in dfs_by_metric.items()
        )
        .groupBy("vendor_id")
        .agg(*(F.count_if(F.col("of") == name).alias(name) for name in dfs_by_metric))
    )


@empty_on_rule_violation(
    "stage_number int, failed_attempts int, silver_rows bigint, gold_rides bigint, "
    "total_amount double"
)
def continuous_retry(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY, retries: int = 2
) -> DataFrame:
    """Show that a continuous run retries transient faults and keeps its tables on persistent ones.

    For files before ``cutoff``, Silver writes fail ``retries`` times. For the remaining files,
    every write fails and the run exhausts its retries. After a restart, it catches up. Returns one
    row per stage with the number of logged failures and the published totals.
    """
    workspace = Workspace(spark, data_dir)
    injector = _Faults("silver_incremental", retries)
    jobs = injector.striking(replace(workspace.jobs(), retries=retries))
    early_files, late_files = workspace.csv_deliveries(cutoff)
    stages, failure_counts = [], [0]

    def record_stage() -> None:
        attempts = (
            update_log(workspace.lake)
            .read()
            .filter(F.col("dataset_name") == injector.dataset)
        )
        failure_counts.append(
            attempts.filter(F.col("outcome").isin("failed", "retried")).count()
        )
        silver_rows = workspace.lake.open(injector.dataset).latest().table_rows
        totals = workspace.lake.read("gold_by_zone").agg(
            F.lit(len(stages) + 1).alias("stage_number"),
            F.lit(failure_counts[-1] - failure_counts[-2]).alias("failed_attempts"),
            F.lit(silver_rows).cast("bigint").alias("silver_rows"),
            F.zeroifnull(F.sum("total_rides")).alias("gold_rides"),
            F.zeroifnull(F.sum("total_amount")).alias("total_amount"),
        )
        stages.append(totals)

    with jobs.run_continuously("500 milliseconds") as continuous_run:
        workspace.land_csv(early_files)
        continuous_run.catch_up()
        record_stage()
        injector.left = math.inf
        workspace.land_csv(late_files)
        _expect_interruption(jobs, injector.dataset, continuous_run.catch_up)
    record_stage()
    with workspace.jobs().run_continuously("500 milliseconds") as continuous_run:
        continuous_run.catch_up()
    record_stage()
    return union_by_name(stages)


def _interrupt_before_publishing(jobs: TripJobs, dataset: str) -> None:
    _expect_interruption(jobs, dataset, _Faults(dataset, 1).striking(jobs).update)


def _expect_interruption(
    jobs: TripJobs, dataset: str, action: Callable[[], object]
) -> None:
    """Run ``action`` and require an injected failure, unless it writes no rows to ``dataset``."""
    table = jobs.lake.open(dataset)
    start_version = table.latest().table_version
    try:
        action()
    except InjectedFailure:
        return
    new_versions = range(start_version + 1, table.latest().table_version + 1)
    if any(table.version(number).input_rows for number in new_versions):
        raise RuntimeError(
            f"{dataset} took new rows although the drill was to interrupt it"
        )
