"""Tests for building the date and zone summaries from one Silver scan. All trip data is synthetic."""

import pytest

from farelake.plans.taxi import SILVER_WITH_VOIDS
from farelake.plans.update import Update
from farelake.queries.workspace import Workspace
from tests.building import (
    INF,
    NAN,
    make_dataframe,
    make_trip,
    utc,
    write_parquet,
    make_zone_table,
)
from tests.comparing import assert_rows_equal
from tests.measuring import stages_run

BY_DATE = "gold_by_date_current"
BY_ZONE = "gold_by_zone"


@pytest.fixture
def work(spark, tmp_path):
    zones = make_zone_table(
        (1, "Quay", "North"), (2, None, "South"), (2, None, "South")
    )
    write_parquet(tmp_path / "taxi_zones.parquet", zones)
    return Workspace(spark, str(tmp_path))


def test_summaries_share_one_scan_and_single_summary_writes_no_intermediate_rows(
    spark, work
):
    jobs, ride_count = work.jobs_on_deliveries(), 200
    work.deliver(make_dataframe(spark, [make_trip(i + 1) for i in range(ride_count)]))
    jobs.update("silver_incremental", "zones_silver")
    with stages_run(spark) as combined_stages:
        Update(jobs.pipeline, work.lake).run([BY_DATE, BY_ZONE])
    assert (
        ride_count <= sum(stage.read_rows for stage in combined_stages) < 2 * ride_count
    )
    with stages_run(spark) as date_only_stages:
        Update(jobs.pipeline, work.lake).run([BY_DATE])
    assert sum(stage.written_rows for stage in date_only_stages) == 1


def test_summaries_include_edge_case_rides_and_exclude_voided_rides(spark, work):
    def ingest_and_refresh(*changes):
        work.deliver(make_dataframe(spark, changes).coalesce(1))
        work.jobs_on_deliveries(SILVER_WITH_VOIDS).refresh_incremental()
        return work.lake.read(BY_DATE), work.lake.read(BY_ZONE)

    rides = [
        make_trip(1, vendor_id=None),
        make_trip(1, vendor_id=None),
        make_trip(2, pickup_time=None),
        make_trip(3, pickup_location_id=None, total_amount=NAN),
        make_trip(
            4, pickup_location_id=2, pickup_time=utc("2024-01-11"), trip_distance=INF
        ),
    ]
    by_date_df, by_zone_df = ingest_and_refresh(*rides)
    null_date_row = (None, None, None, 1, 2.0, 10.0)
    assert_rows_equal(
        by_date_df,
        [(2024, 1, 10, 2, 4.0, NAN), (2024, 1, 11, 1, INF, 10.0), null_date_row],
    )
    assert_rows_equal(
        by_zone_df, [("Quay", "North", 2, 4.0, 20.0), (None, "South", 2, INF, 20.0)]
    )

    by_date_df, by_zone_df = ingest_and_refresh(
        *(ride | {"total_amount": -1.0} for ride in rides)
    )
    assert by_date_df.isEmpty() and by_zone_df.isEmpty()
