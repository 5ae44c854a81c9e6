"""Tests for reports, using small datasets with results that can be verified by hand."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from farelake.queries.audits import PROPOSED_RULES
from farelake.queries.workspace import FEBRUARY, JANUARY, read_source
from farelake.reports import change_audits, deliveries, raw_trips, reconciliation
from farelake.rides import TRIP_DROP_RULES, current_rides
from farelake.schemas import RIDE_FACTS, RIDE_KEY
from tests.building import NAN, make_dataframe, make_trip, utc
from tests.comparing import assert_rows_equal, to_tuples


@pytest.mark.parametrize("instant", [JANUARY, FEBRUARY], ids=str)
def test_version_history_matches_point_in_time_snapshot(spark, odd_dir, instant):
    feed = read_source(spark, odd_dir, "trip_feed")
    is_expired = F.coalesce(F.col("valid_to") <= instant, F.lit(False))
    as_of_df = change_audits.version_history(feed).filter(
        (F.col("valid_from") <= instant) & ~is_expired
    )
    expected_df = current_rides(feed.filter(F.col("created_on") <= instant))
    assert_rows_equal(
        as_of_df.select(*RIDE_KEY, *RIDE_FACTS),
        to_tuples(expected_df.drop("created_on")),
    )


def test_compare_rules_reports_added_removed_and_replaced_rides(spark):
    corrected_at = utc("2024-01-12")
    feed = [
        make_trip(1),
        make_trip(2, trip_distance=0.0),
        make_trip(3, total_amount=5_000.0),
        make_trip(4),
        make_trip(4, total_amount=2_000.0, created_on=corrected_at),
        make_trip(5, total_amount=None),
    ]
    assert_rows_equal(
        reconciliation.compare_rules(
            make_dataframe(spark, feed), TRIP_DROP_RULES, PROPOSED_RULES
        ),
        [
            (1, "unchanged", 1, 10.0, 10.0),
            (1, "added", 1, 0.0, 10.0),
            (1, "removed", 1, 5_000.0, 0.0),
            (1, "replaced", 1, 2_000.0, 10.0),
        ],
    )


def make_delivery(vendor_id, day_offset, row_count, rejected_count=1):
    overrides = {
        "vendor_id": vendor_id,
        "created_on": utc("2024-01-01") + timedelta(days=day_offset),
    }
    return [
        make_trip(**overrides, total_amount=float(i >= rejected_count))
        for i in range(row_count)
    ]


def test_volume_spike_and_long_outage_do_not_skew_baseline(spark):
    feed = [
        row
        for day in range(35)
        for row in make_delivery(1, day, 800 if day == 10 else 40)
    ]
    feed += [row for day in range(10) for row in make_delivery(2, day, 40)]
    alerts = deliveries.delivery_health(make_dataframe(spark, feed)).filter(
        "alert IS NOT NULL"
    )
    assert_rows_equal(
        alerts.select("vendor_id", "alert"),
        [(1, "high_volume")] + [(2, "missing")] * 25,
    )


def test_delivery_health_alerts_on_each_anomaly_type(spark):
    last_day_counts = {None: (0,), 1: (10,), 2: (100,), 3: (40, 20), 4: (30, 4)}
    feed = [
        row
        for vendor in last_day_counts
        for day in range(7)
        for row in make_delivery(vendor, day, 40)
    ]
    feed += [
        row
        for vendor, counts in last_day_counts.items()
        for row in make_delivery(vendor, 7, *counts)
    ]
    alerts = deliveries.delivery_health(make_dataframe(spark, feed)).filter(
        "alert IS NOT NULL"
    )
    assert_rows_equal(
        alerts.select("vendor_id", "alert"),
        [(None, "missing"), (1, "low_volume"), (2, "high_volume"), (3, "many_rejects")],
    )
    assert_rows_equal(
        alerts.select("intake_date", "usual_rows").distinct(),
        [(date(2024, 1, 8), 40.0)],
    )
    assert deliveries.delivery_health(make_dataframe(spark, [])).isEmpty()


def test_totals_are_reconciled_with_charges_to_the_cent(spark):
    amounts = [10.0, 10.004, 12.0, 9.5, -1.0]
    trips = [
        *(make_trip(total_amount=amount) for amount in amounts),
        make_trip(extra=None),
        make_trip(extra=NAN),
    ]
    findings = raw_trips.reconcile_charges(make_dataframe(spark, trips))
    assert_rows_equal(
        findings.select("finding", "total_rides", "unexplained_amount"),
        [
            ("balanced", 2, 0.0),
            ("overcharged", 1, 2.0),
            ("undercharged", 1, -0.5),
            ("unverifiable", 2, 0.0),
        ],
    )


def test_misspelt_cab_numbers_map_to_one_standard_spelling(spark):
    misspelt = ["cab-1", " CAB-1 ", "CAB\u20111", 'CAB-1 "spare", see garage']
    trips = [make_trip(cab_number=cab) for cab in (*misspelt, "CAB-1", " ", None)]
    result = raw_trips.misspelt_identifiers(make_dataframe(spark, trips))
    assert_rows_equal(
        result.select("spelling", "standard_spelling"),
        [*((cab, "CAB-1") for cab in misspelt), (" ", None)],
    )
