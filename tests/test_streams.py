"""Tests for streams that read Bronze, covering late data, arbitrary batch boundaries and crash recovery."""

import pytest
from pyspark.sql import functions as F

from farelake.jobs.monitors import start_monitor
from farelake.operators.frames import literal_rows
from farelake.operators.summaries import by_location
from farelake.operators.upkeep import remove_rows
from farelake.plans.taxi import GOLD_BY_LOCATION_CURRENT
from farelake.plans.update import Update
from farelake.queries import streams_sql
from farelake.queries.workspace import Workspace
from farelake.schemas import TRIP
from farelake.storage.lake import Lake
from tests.building import INF, NAN, make_dataframe, make_trip, utc
from tests.comparing import assert_matches_sql, assert_rows_equal, to_tuples

EXPECTED_SQL = {
    "delivery_quality": streams_sql.STREAM_EXPECTATION_METRICS,
    "borough_hourly": streams_sql.STREAM_BOROUGH_HOURLY,
    "cab_shifts": streams_sql.STREAM_CAB_SHIFTS,
    "distinct_trips": f"SELECT DISTINCT {', '.join(TRIP.names)} FROM trip_feed",
}


@pytest.fixture
def work(spark, odd_dir):
    return Workspace(spark, odd_dir)


def make_crashing_lake(lake, table_name):
    def failing_audit(table, version):
        if table.spec.name == table_name and version.table_rows:
            raise OSError("the cluster went away")

    return Lake(lake.spark, lake.root.path, audit=failing_audit)


def withdraw(work, file_name):
    files_df = literal_rows(work.spark, [(file_name,)], "file_name string")
    remove_rows(work.bronze, files_df, files_df.columns)


def assert_stream_matches_sql(work, name):
    result = work.lake.read(name)
    if name == "distinct_trips":
        result = result.select(TRIP.names)
    assert_matches_sql(result, work.data_dir, EXPECTED_SQL[name])


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_output_is_independent_of_arrival_order_batch_boundaries_and_crashes(
    work, name
):
    work.jobs().update("zones_bronze")
    feed = work.source("trip_feed")
    for batch_index in range(3):
        work.deliver(feed.filter(f"pmod(hash(*), 3) = {batch_index}"))
        if batch_index == 1:
            with pytest.raises(OSError):
                start_monitor(make_crashing_lake(work.lake, name), name).wait()
        start_monitor(work.lake, name).wait()
    assert_stream_matches_sql(work, name)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_withdrawn_file_is_retracted_from_output_even_after_crash(spark, work, name):
    work.jobs().update("zones_bronze")
    feed = work.source("trip_feed")
    early_df, late_df = (
        feed.filter(f"pmod(hash(*), 2) = {batch_index}") for batch_index in range(2)
    )
    # The bad file contains one unique ride plus duplicates of rows that arrive before and after it.
    bad_file_df = feed.union(
        make_dataframe(spark, [make_trip(777, cab_number="CAB-777")])
    )
    work.deliver(
        early_df.union(bad_file_df.withColumn("file_name", F.lit("wrong.csv")))
    )
    start_monitor(work.lake, name).wait()
    published_version = work.lake.open(name).latest()

    withdraw(work, "wrong.csv")
    with pytest.raises(OSError):
        start_monitor(make_crashing_lake(work.lake, name), name).wait()
    assert work.lake.open(name).latest() == published_version

    work.deliver(late_df)
    start_monitor(work.lake, name).wait()
    assert_stream_matches_sql(work, name)


def test_running_monitor_clears_withdrawn_rows_and_keeps_processing(spark, work):
    work.deliver(make_dataframe(spark, [make_trip()]))
    monitor = start_monitor(work.lake, "cab_shifts", "100 milliseconds")

    def read_latest_cab_numbers():
        monitor.catch_up()
        return work.lake.read("cab_shifts").select("cab_number")

    try:
        assert_rows_equal(read_latest_cab_numbers(), [("CAB-1",)])
        withdraw(work, "a.csv")
        assert_rows_equal(read_latest_cab_numbers(), [])
        work.deliver(make_dataframe(spark, [make_trip(file_name="b.csv")]))
        assert_rows_equal(read_latest_cab_numbers(), [("CAB-1",)])
    finally:
        monitor.stop()


def test_late_arriving_pickup_merges_two_shifts(spark, work, tiny_buckets):
    def process_pickups(*times):
        work.deliver(
            make_dataframe(
                spark,
                [make_trip(pickup_time=utc(f"2024-01-10 {time}")) for time in times],
            )
        )
        start_monitor(work.lake, "cab_shifts").wait()
        return work.lake.read("cab_shifts").select("pickups")

    assert_rows_equal(
        process_pickups("01:00", "08:00", "10:00", "14:00", "16:00:00.000001"),
        [(2,)] + [(1,)] * 3,
    )
    assert_rows_equal(process_pickups("12:00", "12:00", "08:00"), [(1,), (4,), (1,)])


def test_location_summary_retracts_old_values_of_corrected_rides(
    spark, work, tiny_buckets
):
    jobs = work.jobs_on_deliveries(GOLD_BY_LOCATION_CURRENT)
    pipeline = jobs.pipeline.leading_to(GOLD_BY_LOCATION_CURRENT.name)

    def ingest_trips(day, *trips):
        overrides = {"created_on": utc(f"2024-01-{day}")}
        work.deliver(make_dataframe(spark, [row | overrides for row in trips]))

    def refresh_and_verify_summary():
        Update(pipeline, work.lake, by_differences=True).run()
        summary = work.lake.read(GOLD_BY_LOCATION_CURRENT.name)
        assert_rows_equal(
            summary, to_tuples(by_location(work.lake.read("silver_incremental")))
        )
        return summary

    amounts = enumerate([0.1, NAN, INF, INF, 1e300, 1e17], start=1)
    ingest_trips(
        11,
        make_trip(9, drop_location_id=None),
        *(make_trip(i, total_amount=amount) for i, amount in amounts),
    )
    refresh_and_verify_summary()
    ingest_trips(12, make_trip(2), make_trip(3), make_trip(9))
    with pytest.raises(OSError):
        crashing_lake = make_crashing_lake(work.lake, GOLD_BY_LOCATION_CURRENT.name)
        Update(pipeline, crashing_lake, by_differences=True).run()
    refresh_and_verify_summary()
    ingest_trips(13, make_trip(4), make_trip(5), make_trip(6))
    assert_rows_equal(refresh_and_verify_summary(), [(1, 2, 7, 14.0, 60.1)])
