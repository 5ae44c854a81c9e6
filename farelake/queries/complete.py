"""Queries for the complete pipeline (each run overwrites every table) and the zone job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.frames import literal_rows, union_by_name
from farelake.queries.workspace import (
    DATE_COLUMNS,
    FEBRUARY,
    ROUTE_COLUMNS,
    TOTAL_COLUMNS,
    Workspace,
    split_by_time,
    empty_on_rule_violation,
)
from farelake.reports.traffic import borough_daily_totals
from farelake.schemas import COMPLETE_SILVER_TRIP
from farelake.storage.location import Location
from farelake.storage.table import Table

_LOCATED = "dataset_name string, table_location string, rows_by_name bigint, rows_at_location bigint"


@empty_on_rule_violation(
    f"gold_table string, {ROUTE_COLUMNS}, {DATE_COLUMNS}, {TOTAL_COLUMNS}"
)
def complete_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Parquet trips through Bronze and Silver; return the union of both Gold tables."""
    lake = Workspace(spark, data_dir).jobs().refresh_complete().lake
    return union_by_name(
        lake.read(table).withColumn("gold_table", F.lit(label))
        for label, table in (("location", "gold_by_location"), ("date", "gold_by_date"))
    )


def zones_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone file and return the validated view, read by its catalog name."""
    lake = Workspace(spark, data_dir, with_database=True).jobs().refresh_zones().lake
    return spark.table(f"{lake.database}.zones_silver")


def bronze_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw trips to Bronze with their source file and load time."""
    return (
        Workspace(spark, data_dir)
        .jobs()
        .update("bronze_complete")
        .read("bronze_complete")
    )


@empty_on_rule_violation(COMPLETE_SILVER_TRIP)
def silver_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid trips to Silver with a subset of columns and the derived pickup date."""
    return (
        Workspace(spark, data_dir)
        .jobs()
        .update("silver_complete")
        .read("silver_complete")
    )


@empty_on_rule_violation(f"{ROUTE_COLUMNS}, {TOTAL_COLUMNS}")
def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ride count, distance and revenue per pickup and drop-off location."""
    return (
        Workspace(spark, data_dir)
        .jobs()
        .update("gold_by_location")
        .read("gold_by_location")
    )


@empty_on_rule_violation(f"{DATE_COLUMNS}, {TOTAL_COLUMNS}")
def gold_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ride count, distance and revenue per pickup date."""
    return Workspace(spark, data_dir).jobs().update("gold_by_date").read("gold_by_date")


@empty_on_rule_violation(
    "run_number int, bronze_rows bigint, silver_rows bigint, location_rows bigint, "
    "date_rows bigint, total_amount double"
)
def complete_rerun(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Show that reruns overwrite the tables without duplicating rows.

    Trips before ``cutoff`` land before the first run and the rest before the second. The third
    run has no new data. Returns one row per run with the table row counts and total revenue.
    """
    workspace = Workspace(spark, data_dir)
    landing_dir = f"{workspace.root}/landing/trips"
    jobs = workspace.jobs(parquet_trips=landing_dir)
    table_by_count_column = {
        "bronze_rows": "bronze_complete",
        "silver_rows": "silver_complete",
        "location_rows": "gold_by_location",
        "date_rows": "gold_by_date",
    }
    earlier_df, later_df = split_by_time(
        workspace.source("taxi_trips"), "pickup_time", cutoff
    )
    run_metrics = []
    for run_number, batch_df in enumerate((earlier_df, later_df, None), start=1):
        if batch_df is not None:
            batch_df.write.parquet(landing_dir, mode="append")
        # Daily totals sum to Silver's: each row is in exactly one date group, including null dates.
        daily_df = jobs.refresh_complete().read("gold_by_date")
        row_counts = (
            F.lit(workspace.lake.open(table).latest().table_rows)
            .cast("bigint")
            .alias(column)
            for column, table in table_by_count_column.items()
        )
        revenue = F.sum("total_amount").alias("total_amount")
        run_metrics.append(
            daily_df.agg(F.lit(run_number).alias("run_number"), *row_counts, revenue)
        )
    return union_by_name(run_metrics)


@empty_on_rule_violation(f"pickup_location_id int, pickup_date date, {TOTAL_COLUMNS}")
def partition_pruned_read(
    spark: SparkSession, data_dir: str, borough: str = "Brindlequay"
) -> DataFrame:
    """Publish all of Silver, then compute one borough's daily totals using partition pruning."""
    workspace = Workspace(spark, data_dir)
    silver_df = workspace.jobs().update("silver_complete").read("silver_complete")
    return borough_daily_totals(silver_df, workspace.source("taxi_zones"), borough)


@empty_on_rule_violation(_LOCATED)
def dataset_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the complete job with each table stored at its own location outside the lake.

    Returns one row per table with its row count when read by name and directly by path.
    """
    workspace = Workspace(spark, data_dir)
    base_path = f"{workspace.root}/elsewhere/"
    subdirs = {
        "bronze_complete": "raw/trips",
        "silver_complete": "checked/trips",
        "gold_by_location": "marts/routes",
        "gold_by_date": "finance/daily",
    }
    workspace.jobs().storing(
        {name: base_path + subdir for name, subdir in subdirs.items()}
    ).refresh_complete()
    report_rows = []
    for name in subdirs:
        path = workspace.lake.open(name).root.path
        counts = (
            workspace.lake.read(name).count(),
            Table.open(Location(spark, path)).read().count(),
        )
        report_rows.append((name, path.removeprefix(base_path), *counts))
    return literal_rows(spark, report_rows, _LOCATED)
