"""Compare queries with reference SQL, checking nondeterministic columns separately."""

import inspect
import shutil
from pathlib import Path

import pyarrow as pa
import pytest

from farelake.plans.taxi import taxi_pipeline
from farelake.queries import (
    complete,
    complete_sql,
    csv_intake,
    csv_intake_sql,
    incremental,
    recovery,
    recovery_sql,
    streams,
)
from farelake.schemas import BRONZE_TRIP, RIDE_FACTS, RIDE_KEY, TRIP
from tests.building import make_arrow_table, make_trip, utc, write_parquet
from tests.comparing import assert_matches_sql, to_tuples

REFUSING_QUERIES = [
    query
    for module in (complete, csv_intake, incremental, recovery, streams)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and hasattr(query, "__wrapped__")
]


@pytest.fixture(scope="module")
def bad_id_dir(tmp_path_factory, odd_dir):
    """Create source tables with an invalid ride ID (0) on a row the other rules would drop."""
    data_dir = tmp_path_factory.mktemp("bad_id")
    rows = [make_trip(1), make_trip(0, total_amount=None)]
    csv_files = {
        "file_name": ["a.csv"],
        "landed_at": [utc("2024-01-11")],
        "csv_text": ["RideId,TotalAmount,TripDistance\n1,5,1\n0,,1"],
    }
    write_parquet(data_dir / "taxi_trips.parquet", make_arrow_table(rows, TRIP))
    write_parquet(
        data_dir / "trip_feed.parquet" / "part.parquet", make_arrow_table(rows)
    )
    write_parquet(data_dir / "trip_csv_files.parquet", pa.table(csv_files))
    for table_path in Path(odd_dir).iterdir():
        if not (data_dir / table_path.name).exists():
            shutil.copy(table_path, data_dir)
    return str(data_dir)


def test_bronze_contains_all_rows_with_source_file_and_single_load_time(spark, odd_dir):
    bronze_df = complete.bronze_trips_load(spark, odd_dir)
    assert_matches_sql(
        bronze_df.drop("file_name", "created_on"), odd_dir, "FROM taxi_trips"
    )
    ((path, load_time),) = to_tuples(
        bronze_df.select("file_name", "created_on").distinct()
    )
    assert path.endswith("/taxi_trips.parquet") and load_time is not None


def test_silver_contains_valid_rows_with_single_load_time(spark, odd_dir):
    silver_df = complete.silver_trips_load(spark, odd_dir)
    assert_matches_sql(silver_df.drop("created_on"), odd_dir, complete_sql.SILVER_TRIPS)
    ((load_time,),) = to_tuples(silver_df.select("created_on").distinct())
    assert load_time is not None


def test_inventory_lists_all_files_with_size_in_bytes(spark, odd_dir):
    inventory_df = (
        csv_intake.landing_inventory(spark, odd_dir)
        .dropna()
        .drop("file_path", "modified_at")
    )
    assert_matches_sql(inventory_df, odd_dir, csv_intake_sql.LANDED_FILE_SIZES)


def test_compaction_preserves_rows_and_reduces_file_count(spark, odd_dir):
    report_df = recovery.bronze_compaction(spark, odd_dir)
    row_counts_df = report_df.drop("files_before", "files_after")
    assert_matches_sql(row_counts_df, odd_dir, recovery_sql.COMPACTED_ROW_COUNTS)
    assert all(row.files_before > row.files_after == 1 for row in report_df.collect())


def test_later_run_supersedes_earlier_run_by_ingestion_time(spark, odd_dir):
    silver_df = csv_intake.intake_time_sequencing(spark, odd_dir)
    assert_matches_sql(
        silver_df.drop("created_on"), odd_dir, csv_intake_sql.RIDES_BY_INTAKE_RUN
    )
    runs = sorted(to_tuples(silver_df.select("created_on", "intake_run").distinct()))
    assert [run for _, run in runs] == [1, 2]


@pytest.mark.parametrize("query", REFUSING_QUERIES)
def test_rejected_update_returns_no_rows_and_logs_violated_rule(
    spark, bad_id_dir, caplog, query
):
    assert query(spark, bad_id_dir).isEmpty()
    assert "Valid_RideId" in caplog.text


@pytest.mark.parametrize("query", [complete.gold_by_date, incremental.gold_by_zone])
def test_rejected_update_preserves_result_schema(spark, odd_dir, bad_id_dir, query):
    assert query(spark, bad_id_dir).dtypes == query(spark, odd_dir).dtypes


def test_restart_after_crash_raises_if_no_fault_is_injected(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(recovery._Faults, "__call__", lambda *_: None)
    with pytest.raises(RuntimeError, match="was to interrupt"):
        recovery.restart_after_crash(spark, odd_dir)
