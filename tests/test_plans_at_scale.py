"""Tests for the scan and shuffle properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from farelake.operators.summaries import by_zone, summarise
from farelake.operators.upkeep import live_files
from farelake.plans.taxi import SILVER_COMPLETE, SILVER_INCREMENTAL
from farelake.queries import analytics, audits, complete, complete_sql, csv_intake
from farelake.queries.workspace import FEBRUARY, Workspace, read_source
from farelake.reports import traffic
from farelake.rides import valid_zones, current_rides
from farelake.schemas import BRONZE_TRIP
from farelake.session import apply_defaults, materialise, shared_folder
from farelake.sources.csv_files import read_rows
from farelake.sources.landing import list_files
from tests.comparing import assert_matches_sql, get_executed_plan, get_scan_paths

REPORTS = [
    audits.file_provenance_summary,
    audits.upsert_change_metrics,
    audits.sequence_tie_audit,
    audits.stale_ride_audit,
    audits.late_arrival_report,
    audits.unmatched_trip_zones,
    audits.duplicate_zone_keys,
    audits.layer_reconciliation,
    audits.complete_vs_incremental,
    audits.identifier_spellings,
    audits.ride_version_history,
    audits.rule_change_impact,
    analytics.borough_flow_summary,
    analytics.vendor_calendar_rollup,
    analytics.top_routes_by_month,
    analytics.approx_active_cabs,
    analytics.approx_amount_quantiles,
]


@pytest.fixture(autouse=True)
def planned_as_large(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize("report", REPORTS)
def test_reports_prune_columns_and_aggregate_before_first_shuffle(
    spark, odd_dir, report
):
    plan = get_executed_plan(report(spark, odd_dir))
    assert not re.search("fare_amount|Cartesian|NestedLoop|Broadcast|Python", plan)
    assert get_scan_paths(plan)
    for scan_ancestors in get_scan_paths(plan):
        assert scan_ancestors.rfind("Aggregate") > scan_ancestors.rfind("Exchange")


def test_zone_summary_aggregates_before_join_and_pushes_down_filters(spark, odd_dir):
    rides_df = current_rides(read_source(spark, odd_dir, "trip_feed"))
    totals_df = summarise(rides_df, "pickup_location_id")
    plan = get_executed_plan(
        by_zone(totals_df, valid_zones(read_source(spark, odd_dir, "taxi_zones")))
    )
    assert plan.index("Join") < plan.index("Aggregate(keys=[pickup_location_id")
    assert (
        "GreaterThan(total_amount,0.0)" in plan and "GreaterThan(location_id,0)" in plan
    )


def test_csv_parsing_avoids_shuffle_and_splits_headers_once(spark, odd_dir):
    workspace = Workspace(spark, odd_dir)
    workspace.land_csv(workspace.source("trip_csv_files"))
    listing_df = materialise(
        list_files(spark, workspace.landing.csv_trips, with_uris=True)
    )
    files_df = listing_df.withColumnRenamed("modified_at", "landed_at")
    plan = get_executed_plan(
        read_rows(files_df, BRONZE_TRIP, FEBRUARY, workspace.landing)
    )
    parse_plan, _, read_plan = plan.partition("MapInArrow")
    assert (
        not re.search("Exchange|Python|InMemory", parse_plan)
        and parse_plan.count("translate(") == 1
    )
    assert "csv_text" not in read_plan.partition("Exchange")[2]


def test_primary_key_audit_scans_once_and_aggregates_before_first_shuffle(
    spark, odd_dir
):
    plan = get_executed_plan(audits.primary_key_audit(spark, odd_dir))
    (scan_ancestors,) = get_scan_paths(plan)
    assert "Join" not in plan and scan_ancestors.rfind(
        "Aggregate"
    ) > scan_ancestors.rfind("Exchange")


def test_inventory_lists_top_level_once_in_arrow_batches(spark, odd_dir):
    plan = get_executed_plan(csv_intake.landing_inventory(spark, odd_dir))
    assert (
        plan.count("Range (") == 1
        and plan.count("MapInArrow") == 2
        and "Python" not in plan
    )


def test_borough_read_falls_back_to_semi_join_above_partition_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(traffic, "MAX_LISTED_PARTITIONS", 1)
    daily_df = complete.partition_pruned_read(spark, odd_dir)
    assert "LeftSemi" in get_executed_plan(daily_df)
    assert_matches_sql(daily_df, odd_dir, complete_sql.PARTITION_PRUNED_READ)


def test_borough_read_prunes_partitions(spark, odd_dir):
    plan = get_executed_plan(complete.partition_pruned_read(spark, odd_dir))
    assert re.search(
        r"PartitionFilters: \[pickup_location_id#\d+ IN \((1,2|2,1)\)\]", plan
    )


@pytest.mark.parametrize(
    "dataset", [SILVER_COMPLETE, SILVER_INCREMENTAL], ids=lambda d: d.name
)
def test_skewed_location_is_written_by_multiple_tasks(spark, lake, set_conf, dataset):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(120_000, numPartitions=12).select(
        F.col("id").alias("ride_id"),
        *(
            F.lit(None).alias(name)
            for name in dataset.spec.schema.names
            if name != "ride_id"
        ),
    )
    skewed_location = F.when(F.col("ride_id") % 2 == 0, 83).otherwise(
        F.col("ride_id") % 20
    )
    table = lake.table(dataset.spec)
    table.overwrite(df.withColumn("pickup_location_id", skewed_location))
    rows_per_file_df = table.read().groupBy("_metadata.file_path").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 30_000
    assert live_files(table).count() < 40


def test_materialise_writes_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(folder in file for file in files)


def test_apply_defaults_preserves_existing_config(spark, set_conf):
    set_conf("spark.sql.files.openCostInBytes", "1m")
    assert apply_defaults(spark).conf.get("spark.sql.files.openCostInBytes") == "1m"


def test_query_preserves_caller_session_config(spark, odd_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    complete.zones_refresh(session, odd_dir).collect()
    assert session.conf.getAll == conf_before
