"""The CSV landing folder: listing it, auditing its files, and the jobs that read it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from farelake.jobs.csv_schema import CSV_SCHEMA
from farelake.operators.frames import union_by_name
from farelake.queries.workspace import (
    BRONZE_COPY,
    DATE_COLUMNS,
    FEBRUARY,
    JANUARY,
    TOTAL_COLUMNS,
    ZONE_COLUMNS,
    Workspace,
    read_source,
    empty_on_rule_violation,
)
from farelake.reports import csv_audits
from farelake.schemas import BRONZE_TRIP, CHANGE_COLUMNS
from farelake.sources.landing import IntakeTime, land_files, list_files


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived files and list them from storage, including empty files."""
    workspace = Workspace(spark, data_dir)
    workspace.land_csv(workspace.source("trip_csv_files"))
    return list_files(spark, workspace.landing.csv_trips)


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed files into Bronze, casting by header name; malformed values become null."""
    workspace = Workspace(spark, data_dir)
    workspace.land_csv(workspace.source("trip_csv_files"))
    return workspace.jobs().update("bronze_incremental").read("bronze_incremental")


def triggered_ingest_runs(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Show that each triggered run appends only unprocessed files.

    Files before ``cutoff`` land before the first run and the rest before the third. The second
    run has no new files. Returns one row per run with the file and row counts added to Bronze.
    """
    workspace = Workspace(spark, data_dir)
    earlier_df, later_df = workspace.csv_deliveries(cutoff)
    run_metrics = []
    for run_number, batch_df in enumerate((earlier_df, None, later_df), start=1):
        if batch_df is not None:
            workspace.land_csv(batch_df)
        previous_snapshot = workspace.bronze.snapshot()
        workspace.jobs().update("bronze_incremental")
        appended_df = workspace.bronze.snapshot().without(previous_snapshot).read()
        run_metrics.append(
            appended_df.agg(
                F.lit(run_number).alias("run_number"),
                F.count_distinct("file_name").alias("new_files"),
                F.count("*").alias("new_rows"),
                F.lit(workspace.bronze.latest().table_rows)
                .cast("bigint")
                .alias("bronze_rows"),
            )
        )
    return union_by_name(run_metrics)


@empty_on_rule_violation(
    f"gold_table string, {DATE_COLUMNS}, {ZONE_COLUMNS}, {TOTAL_COLUMNS}"
)
def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into Bronze, upsert into Silver and return the union of both Gold tables."""
    workspace = Workspace(spark, data_dir)
    workspace.land_csv(workspace.source("trip_csv_files"))
    workspace.jobs().refresh_incremental()
    return union_by_name(
        workspace.lake.read(table).withColumn("gold_table", F.lit(label))
        for label, table in (("date", "gold_by_date_current"), ("zone", "gold_by_zone"))
    )


@empty_on_rule_violation(f"{ZONE_COLUMNS}, {TOTAL_COLUMNS}")
def continuous_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Run continuously while files from ``cutoff`` onward land; return the final zone summary."""
    workspace = Workspace(spark, data_dir)
    earlier_df, later_df = workspace.csv_deliveries(cutoff)
    workspace.land_csv(earlier_df)
    with workspace.jobs().run_continuously("500 milliseconds") as active_run:
        workspace.land_csv(later_df)
        active_run.catch_up()
    return workspace.lake.read("gold_by_zone")


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate each file against the trip schema and publish the rejected file list."""
    workspace = Workspace(spark, data_dir)
    findings_df = csv_audits.validate_files(workspace.source("trip_csv_files"))
    findings_df = workspace.lake.publish("csv_file_findings", findings_df)
    workspace.lake.publish("refused_csv_files", findings_df.filter(~F.col("accepted")))
    return findings_df


def csv_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw text of every malformed cell that ingestion converts to null."""
    workspace = Workspace(spark, data_dir)
    rescued_df = csv_audits.rescue_bad_cells(workspace.source("trip_csv_files"))
    return workspace.lake.publish("rescued_csv_cells", rescued_df.hint("rebalance"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file and publish the merged schema for later runs."""
    workspace = Workspace(spark, data_dir)
    types_df = csv_audits.infer_column_types(workspace.source("trip_csv_files"))
    types_df = workspace.lake.publish("csv_column_types", types_df)
    workspace.lake.table(CSV_SCHEMA).overwrite(
        types_df.select("column_name", "merged_type").distinct()
    )
    return types_df


def resent_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files resent under a new name, each with the earliest file of identical content."""
    return csv_audits.resent_files(read_source(spark, data_dir, "trip_csv_files"))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin the earliest files' schema; report added, missing or retyped columns in later files."""
    workspace = Workspace(spark, data_dir)
    files_df = workspace.source("trip_csv_files")
    landed_at_micros = F.unix_micros("landed_at")
    is_first_batch = landed_at_micros == F.lit(
        files_df.agg(F.min(landed_at_micros)).first()[0]
    )
    workspace.land_csv(files_df.filter(is_first_batch))
    workspace.jobs().check_csv_schema()
    workspace.land_csv(files_df.filter(~is_first_batch))
    return workspace.jobs().check_csv_schema()


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEBRUARY
) -> DataFrame:
    """Add ``booking_fee`` to Bronze at ``cutoff`` while ingestion and a downstream copy run.

    Returns the union of both tables. Earlier rows have a null fee; the copy keeps its old schema.
    """
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs(BRONZE_COPY)
    earlier_df, later_df = workspace.csv_deliveries(cutoff)
    workspace.land_csv(earlier_df)
    with jobs.run_continuously("200 milliseconds", BRONZE_COPY.name) as active_run:
        active_run.catch_up()
        jobs.add_bronze_column("booking_fee", DoubleType())
        workspace.land_csv(later_df)
        active_run.catch_up()
    return union_by_name(
        workspace.lake.read(table).select(F.lit(label).alias("dataset_name"), "*")
        for label, table in (
            ("bronze", "bronze_incremental"),
            ("downstream", BRONZE_COPY.name),
        )
    )


@empty_on_rule_violation(
    StructType([BRONZE_TRIP[name] for name in CHANGE_COLUMNS]).add(
        "intake_run", IntegerType()
    )
)
def intake_time_sequencing(
    spark: SparkSession,
    data_dir: str,
    start: datetime = JANUARY,
    end: datetime = FEBRUARY,
) -> DataFrame:
    """Sequence ride versions by processing time instead of file modification time.

    Late-arriving files therefore take precedence. Files from ``start`` to ``end`` are delayed until
    a second run. Returns Silver with the ``intake_run`` that ingested each row.
    """
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs(intake=IntakeTime.CLOCK)
    earlier_df, delayed_df, later_df = workspace.csv_deliveries(start, end)
    for files_df in (earlier_df.union(later_df), delayed_df):
        land_files(files_df, workspace.landing.csv_trips, stamped=False)
        last_run = jobs.update("silver_incremental")
    intake_run = F.when(F.col("created_on") < last_run.started_at, 1).otherwise(2)
    return last_run.read("silver_incremental").withColumn("intake_run", intake_run)
