"""Tests for data quality rules and the quality log."""

import pytest

from farelake.jobs.quality import log_quality, quarantine
from farelake.operators.expectations import RuleViolation, count_violations
from farelake.plans.gate import QualityGate
from farelake.plans.logs import quality_log
from farelake.plans.taxi import VIEW_INCREMENTAL
from farelake.rides import TRIP_RULES, valid_trips
from farelake.storage.versions import Batch
from tests.building import INF, NAN, make_dataframe, make_trip
from tests.comparing import assert_rows_equal, to_tuples


@pytest.mark.parametrize("column", ["total_amount", "trip_distance"])
def test_null_zero_and_negative_fail_while_nan_passes(spark, column):
    values = [None, 0.0, -0.0, -1.0, -INF, 0.01, NAN, INF]
    df = make_dataframe(spark, [make_trip(**{column: value}) for value in values])
    assert_rows_equal(valid_trips(df).select(column), [(0.01,), (NAN,), (INF,)])
    assert count_violations(df, TRIP_RULES).kept == 3


@pytest.mark.parametrize("ride_id", [None, 0, -5])
def test_invalid_ride_id_raises_even_if_row_would_be_dropped(spark, lake, ride_id):
    df = make_dataframe(spark, [make_trip(), make_trip(ride_id, total_amount=None)])
    with pytest.raises(RuleViolation, match="1 rows violate Valid_RideId"):
        QualityGate(lake, "run").check(VIEW_INCREMENTAL, df)
    assert_rows_equal(
        quality_log(lake).read().select("rule_name", "passed", "violated"),
        [
            ("Valid_RideId", 1, 1),
            ("Valid_TotalAmount", 1, 1),
            ("Valid_TripDistance", 2, 0),
        ],
    )


def test_replayed_batch_is_logged_once(spark, lake):
    for run_id in ("first", "retry"):
        QualityGate(lake, run_id).check(
            VIEW_INCREMENTAL, make_dataframe(spark, [make_trip()]), Batch("feed", 0)
        )
    assert_rows_equal(
        quality_log(lake).read().select("run_id", "batch_number"), [("first", 0)] * 3
    )


def test_every_run_appends_to_the_quality_log(spark, lake):
    assert quality_log(lake).read().isEmpty()
    for _ in range(2):
        run_metrics_df = log_quality(
            lake, {"nothing": (make_dataframe(spark, []), TRIP_RULES)}
        )
        assert_rows_equal(run_metrics_df.select("passed", "violated"), [(0, 0)] * 3)
    assert quality_log(lake).read().count() == 6


def test_union_of_quarantined_and_clean_rows_equals_input(spark, lake):
    invalid_trip = make_trip(None, trip_distance=None, total_amount=0.0)
    df = make_dataframe(
        spark,
        [
            make_trip(),
            make_trip(),
            invalid_trip,
            invalid_trip,
            make_trip(trip_distance=0.0),
        ],
    )
    quarantined_df = quarantine(lake, "trips", df, TRIP_RULES)
    assert_rows_equal(
        quarantined_df.select("broken_rules", "fails_update"),
        [("Valid_RideId,Valid_TotalAmount,Valid_TripDistance", True)] * 2
        + [("Valid_TripDistance", False)],
    )
    assert_rows_equal(
        lake.read("trips_clean").union(quarantined_df.select(df.columns)), to_tuples(df)
    )
