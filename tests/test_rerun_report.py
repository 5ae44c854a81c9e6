"""Tests for the complete job's rerun report. All trip data is synthetic."""

import pytest

from farelake.queries.complete import complete_rerun
from farelake.schemas import TRIP
from tests.building import INF, NAN, make_arrow_table, make_trip, utc, write_parquet
from tests.comparing import assert_rows_equal
from tests.measuring import stages_run


def run_complete_rerun(spark, data_dir, trips):
    write_parquet(data_dir / "taxi_trips.parquet", make_arrow_table(trips, TRIP))
    return complete_rerun(spark, str(data_dir))


def test_report_scans_one_row_per_day_not_per_ride(spark, tmp_path):
    report = run_complete_rerun(
        spark, tmp_path, [make_trip(ride_id) for ride_id in range(1, 51)]
    )
    with stages_run(spark) as stages:
        assert_rows_equal(report, [(run, 50, 50, 1, 1, 500.0) for run in (1, 2, 3)])
    assert sum(stage.read_rows for stage in stages) == 3


@pytest.mark.parametrize(("amount", "revenue"), [(5.0, 25.0), (INF, INF), (NAN, NAN)])
def test_revenue_is_null_without_rides_and_includes_edge_case_rides(
    spark, tmp_path, amount, revenue
):
    undated = make_trip(2, vendor_id=None, pickup_time=None, pickup_location_id=None)
    late = make_trip(3, pickup_time=utc("2024-02-02"), total_amount=amount)
    report = run_complete_rerun(
        spark, tmp_path, [make_trip(1, total_amount=None), undated, undated, late]
    )
    assert_rows_equal(
        report,
        [(1, 1, 0, 0, 0, None), (2, 4, 3, 2, 2, revenue), (3, 4, 3, 2, 2, revenue)],
    )
