"""The trip jobs on a landing folder, through refusals, crashes, rebuilds and the command line."""

import threading
from dataclasses import replace
from pathlib import Path

import pytest

from farelake.cli import main
from farelake.jobs.reports import declare_reports
from farelake.jobs.side_loads import REJECTED_BACKFILL_FILES
from farelake.jobs.trips import TripJobs
from farelake.operators.conform import SchemaMismatch
from farelake.operators.expectations import RuleViolation
from farelake.plans.gate import quarantine_table_name
from farelake.plans.logs import quality_log, update_log
from farelake.plans.taxi import SILVER_WITH_VOIDS, VIEW_INCREMENTAL
from farelake.rides import VALID_RIDE_ID
from farelake.schemas import TRIP
from farelake.storage.lake import Lake
from tests.building import (
    make_arrow_table,
    make_dataframe,
    make_trip,
    utc,
    write_parquet,
    make_zone_table,
)
from tests.comparing import assert_rows_equal

COMPLETE = ("silver_complete", "gold_by_location", "gold_by_date")
INCREMENTAL = ("silver_incremental", "gold_by_date_current", "gold_by_zone")


class JobHarness:
    """A landing folder with a zone file, and the jobs that read it."""

    def __init__(self, spark, root: Path):
        self.landing = root / "landing"
        self.jobs = TripJobs.at(spark, str(self.landing), str(root / "lake"))
        self.lake = self.jobs.lake
        self.files = self.csv_files = 0
        self.land_zones((1, "Quay", "North"), (0, "Nowhere", "North"))
        (self.landing / "trip_csv").mkdir()

    def land_zones(self, *zones):
        write_parquet(self.landing / "taxi_zones.parquet", make_zone_table(*zones))

    def land_parquet(self, *trips, alter=lambda table: table):
        self.files += 1
        path = self.landing / "taxi_trips.parquet" / f"[part] {self.files}.parquet"
        write_parquet(path, alter(make_arrow_table(trips, TRIP)))

    def land_csv(self, *rides):
        """Write (ride ID, amount) pairs with no vendor to a CSV file newer than all previous ones."""
        self.csv_files += 1
        lines = [f"{ride_id},{amount},1,1" for ride_id, amount in rides]
        temp_file = self.landing / "trip_csv" / f".{self.csv_files}"
        temp_file.write_text(
            "\n".join(["RideId,TotalAmount,TripDistance,PickupLocationId", *lines])
        )
        temp_file.rename(
            temp_file.with_name(f"landed-{self.csv_files}-trips{self.csv_files}.csv")
        )

    def silver(self):
        return self.lake.read("silver_incremental").select("ride_id", "total_amount")

    def versions(self, *tables):
        return [self.lake.open(table).latest().table_version for table in tables]

    def failing_at(self, audit):
        return replace(
            self.jobs, lake=Lake(self.lake.spark, self.lake.root.path, audit=audit)
        )

    def crashing_at(self, table_name, times=float("inf")):
        """Return jobs whose next `times` non-empty writes to the given table fail."""
        failed_versions = []

        def inject_failure(table, version):
            if (
                table.spec.name == table_name
                and version.input_rows
                and len(failed_versions) < times
            ):
                failed_versions.append(version)
                raise OSError("the cluster went away")

        return self.failing_at(inject_failure)

    def revenue(self, *tables):
        return [
            self.lake.read(table).groupBy().sum("total_amount").first()[0]
            for table in tables
        ]

    def command(self, *args):
        return main(
            ["--landing", str(self.landing), "--lake", self.lake.root.path, *args]
        )


@pytest.fixture
def site(spark, tmp_path):
    return JobHarness(spark, tmp_path)


def test_rejected_complete_refresh_leaves_silver_and_gold_unchanged(site):
    site.land_parquet(make_trip(1), make_trip(1), make_trip(2, total_amount=0.0))
    site.jobs.refresh_complete()
    site.land_parquet(make_trip(0, total_amount=0.0))
    with pytest.raises(RuleViolation, match="Valid_RideId") as exc_info:
        site.jobs.refresh_complete()
    assert site.versions("silver_complete", "gold_by_date", "gold_by_location") == [
        0,
        0,
        0,
    ]
    assert_rows_equal(site.lake.read("gold_by_date"), [(2024, 1, 10, 2, 4.0, 20.0)])
    run_log_df = (
        update_log(site.lake).read().filter(f"run_id = '{exc_info.value.run_id}'")
    )
    assert_rows_equal(
        run_log_df.select("outcome"),
        [("withheld",), ("failed",), ("skipped",), ("skipped",)],
    )


def test_failed_gold_write_leaves_silver_and_gold_unchanged(site):
    site.land_parquet(make_trip(1))
    site.jobs.refresh_complete()
    site.land_parquet(make_trip(2))
    with pytest.raises(OSError):
        site.crashing_at("gold_by_date").refresh_complete()
    assert site.revenue(*COMPLETE) == [10.0] * 3
    site.jobs.refresh_complete()
    assert site.revenue(*COMPLETE) == [20.0] * 3


@pytest.mark.parametrize("good_files", [0, 1, 2])
def test_missing_parquet_column_error_names_the_file(site, good_files):
    for i in range(good_files):
        site.land_parquet(make_trip(i + 1))
    site.land_parquet(
        make_trip(9), alter=lambda table: table.drop_columns("total_amount")
    )
    with pytest.raises(
        SchemaMismatch, match=f"total_amount is missing in .*{site.files}.parquet"
    ):
        site.jobs.refresh_complete()
    assert not site.lake.table(site.jobs.pipeline["bronze_complete"].spec).exists()


def test_parquet_columns_resolve_by_name_regardless_of_order_or_case(site):
    site.land_parquet(make_trip(1))
    site.land_parquet(make_trip(2), alter=lambda table: table.select(TRIP.names[::-1]))
    site.land_parquet(
        make_trip(3), alter=lambda t: t.rename_columns([n.upper() for n in TRIP.names])
    )
    site.jobs.refresh_complete()
    assert_rows_equal(site.lake.read("gold_by_location"), [(1, 2, 3, 6.0, 30.0)])


@pytest.mark.parametrize(
    ("name", "good", "bad"),
    [
        ("passenger_count", 3.0, 2.5),
        ("passenger_count", "3", "x"),
        ("PassengerCount", 3, 2**40),
    ],
)
def test_parquet_files_with_schema_drift_are_conformed_separately(
    site, name, good, bad
):
    def land_trip(passenger_count):
        def replace_column(table):
            return table.drop_columns("passenger_count").append_column(
                name, [[passenger_count]]
            )

        site.land_parquet(make_trip(2), alter=replace_column)

    site.land_parquet(make_trip(1))
    land_trip(good)
    site.land_parquet(make_trip(3))
    bronze_df = site.jobs.update("bronze_complete").read("bronze_complete")
    assert_rows_equal(
        bronze_df.selectExpr("ride_id", "passenger_count", "right(file_name, 9)"),
        [(1, 1, "1.parquet"), (2, 3, "2.parquet"), (3, 1, "3.parquet")],
    )
    land_trip(bad)
    with pytest.raises(SchemaMismatch, match="passenger_count holds"):
        site.jobs.update("bronze_complete")


def test_undeclared_column_in_one_parquet_file_fails_load(site):
    site.land_parquet(make_trip(1))
    site.land_parquet(
        make_trip(2), alter=lambda table: table.append_column("fee", [[1.0]])
    )
    with pytest.raises(SchemaMismatch, match="fee"):
        site.jobs.refresh_complete()


def test_triggered_run_processes_only_new_files(site):
    site.land_csv((1, 10), (2, 10), (3, -1))
    site.jobs.refresh_incremental()
    versions_before = site.versions("bronze_incremental", "silver_incremental")
    site.jobs.refresh_incremental()
    assert site.versions("bronze_incremental", "silver_incremental") == versions_before
    site.land_csv((1, 7), (2, -10))
    site.jobs.refresh_incremental()
    assert_rows_equal(site.lake.read("gold_by_zone"), [("Quay", "North", 2, 2.0, 17.0)])
    quality_df = quality_log(site.lake).read().filter("rule_name = 'Valid_TotalAmount'")
    assert_rows_equal(
        quality_df.select("batch_number", "passed", "violated"), [(1, 2, 1), (2, 1, 1)]
    )


def test_stream_keeps_failing_until_invalid_rows_are_quarantined(site):
    site.land_csv((1, 10))
    site.jobs.refresh_incremental()
    site.land_csv((1, 12), (0, 5), ("x", -5), (2, 8))
    for _ in range(2):
        with pytest.raises(RuleViolation, match="2 rows violate Valid_RideId"):
            site.jobs.refresh_incremental()
    assert_rows_equal(site.silver(), [(1, 10.0)])

    site.jobs.update("gold_by_zone", withdraw=True)
    assert_rows_equal(site.silver(), [(1, 12.0), (2, 8.0)])
    quarantined_df = site.lake.read(quarantine_table_name("view_incremental"))
    assert_rows_equal(
        quarantined_df.select("ride_id", "total_amount"), [(0, 5.0), (None, -5.0)]
    )
    quality_df = (
        quality_log(site.lake)
        .read()
        .filter("rule_name = 'Valid_RideId' AND batch_number = 2")
    )
    assert_rows_equal(
        quality_df.select("verdict", "violated"), [("refused", 2), ("accepted", 0)]
    )
    site.land_csv((-1, 5))
    with pytest.raises(RuleViolation):
        site.jobs.refresh_incremental()


@pytest.mark.parametrize(
    "victim", ["bronze_incremental", "silver_incremental", "gold_by_zone"]
)
def test_crashed_update_is_invisible_to_readers_and_completes_on_restart(site, victim):
    site.land_csv((1, 10))
    site.jobs.refresh_incremental()
    site.land_csv((1, 12), (2, 8), (2, 8))
    with pytest.raises(OSError):
        site.crashing_at(victim).refresh_incremental()
    assert site.revenue(victim, *INCREMENTAL) == [10.0] * 4
    site.jobs.refresh_incremental()
    assert site.lake.read("bronze_incremental").count() == 4
    assert_rows_equal(site.lake.read("gold_by_zone"), [("Quay", "North", 2, 2.0, 20.0)])
    assert site.revenue(*INCREMENTAL) == [20.0] * 3


def test_triggered_run_resumes_where_continuous_run_stopped(site):
    with site.jobs.run_continuously("100 milliseconds") as run:
        for amount in (10, 12):
            site.land_csv((1, amount))
            run.catch_up()
            assert_rows_equal(
                site.lake.read("gold_by_zone"),
                [("Quay", "North", 1, 1.0, float(amount))],
            )
    site.land_csv((2, 8))
    site.jobs.refresh_incremental()
    assert site.lake.read("bronze_incremental").count() == 3


def test_continuous_run_propagates_stream_error(site):
    with pytest.raises(RuleViolation), site.jobs.run_continuously(
        "100 milliseconds"
    ) as run:
        site.land_csv((0, 10))
        run.wait(threading.Event())
    assert not site.lake.spark.streams.active


@pytest.mark.parametrize("victim", ["bronze_incremental", "gold_by_zone"])
def test_continuous_run_recovers_from_transient_failure_and_stops_cleanly(site, victim):
    jobs = replace(site.crashing_at(victim, times=1), retries=1)
    with jobs.run_continuously("100 milliseconds") as run:
        site.land_csv((1, 10))
        run.catch_up()
    assert site.revenue("bronze_incremental", *INCREMENTAL) == [10.0] * 4
    failed_df = update_log(site.lake).read().filter("outcome = 'failed'")
    assert_rows_equal(failed_df.select("dataset_name"), [(victim,)])
    assert not site.lake.spark.streams.active


def test_continuous_summaries_skip_unchanged_buckets(site, small_buckets):
    site.land_csv(*((ride_id, 1) for ride_id in range(1, 101)))
    with site.jobs.run_continuously("100 milliseconds") as run:
        silver_table = site.lake.open("silver_incremental")
        # Corrupt the files holding the oldest rides so that any attempt to read them fails.
        oldest_segment_dir = Path(
            silver_table.root.path, "data", silver_table.latest().segments[0].name
        )
        for file in oldest_segment_dir.rglob("*.parquet"):
            file.write_bytes(b"spoilt")
        site.land_csv((100, 5), (101, 7))
        run.catch_up()
    assert site.revenue("gold_by_date_current", "gold_by_zone") == [111.0] * 2


def test_zone_update_restates_summary_without_updating_trips(site):
    site.land_csv((1, 10))
    site.jobs.refresh_incremental()
    unaffected_tables = (
        "bronze_incremental",
        "silver_incremental",
        "gold_by_date_current",
    )
    versions_before = site.versions(*unaffected_tables)
    site.land_csv((2, 10))
    site.land_zones((1, "New Quay", "North"))
    site.jobs.restate_zones()
    assert_rows_equal(
        site.lake.read("gold_by_zone"), [("New Quay", "North", 1, 1.0, 10.0)]
    )
    assert site.versions(*unaffected_tables) == versions_before


def test_seed_loads_once_and_does_not_overwrite_streamed_rows(site):
    site.land_csv((1, 5))
    site.jobs.update("silver_incremental")
    site.land_parquet(make_trip(1, vendor_id=None), make_trip(2), make_trip(2))
    site.jobs.seed_silver()
    site.land_parquet(make_trip(3))
    site.jobs.seed_silver()
    assert_rows_equal(site.silver(), [(1, 5.0), (2, 10.0)])


def test_backfill_rejects_whole_files_and_is_idempotent(spark, site):
    site.jobs.refresh_incremental()
    backfill_df = make_dataframe(
        spark,
        [make_trip(1), make_trip(2, file_name="b"), make_trip(None, file_name="b")],
    )
    for _ in range(2):
        site.jobs.merge_backfill(backfill_df)
        assert_rows_equal(
            site.lake.read("gold_by_date_current"), [(2024, 1, 10, 1, 2.0, 10.0)]
        )
        assert site.versions("bronze_backfill", *INCREMENTAL) == [0, 1, 1, 1]
    assert_rows_equal(site.lake.read(REJECTED_BACKFILL_FILES), [("b", 2, 1)])


def test_backfill_that_fails_after_bronze_write_is_merged_on_retry(spark, site):
    site.jobs.refresh_incremental()
    with pytest.raises(OSError):
        site.crashing_at("gold_by_zone").merge_backfill(
            make_dataframe(spark, [make_trip(1)])
        )
    assert site.silver().isEmpty()
    site.jobs.merge_backfill(make_dataframe(spark, [make_trip(1)]))
    assert site.revenue("bronze_backfill", *INCREMENTAL) == [10.0] * 4


@pytest.mark.parametrize("victim", ["bronze_incremental", "gold_by_zone"])
def test_file_withdrawal_is_atomic_across_layers_and_permanent(spark, site, victim):
    site.land_csv((1, 10), (2, 1))
    site.land_csv((1, 100), (3, 1000))
    site.jobs.refresh_incremental()
    bad_files_df = make_dataframe(spark, [make_trip(file_name="trips2.csv")])
    with pytest.raises(OSError):
        site.crashing_at(victim).withdraw_files(bad_files_df)
    assert site.revenue("bronze_incremental", *INCREMENTAL) == [1111.0, *[1101.0] * 3]

    assert site.command("withdraw-files", "trips2.csv") == 0
    assert site.revenue("bronze_incremental", *INCREMENTAL) == [11.0] * 4
    versions_before = site.versions("bronze_incremental", *INCREMENTAL)
    site.jobs.withdraw_files(bad_files_df)
    assert site.versions("bronze_incremental", *INCREMENTAL) == versions_before

    (site.landing / "trip_csv" / "trips2.csv").write_text(
        "RideId,TotalAmount,TripDistance\n3,9,1"
    )
    site.jobs.refresh_incremental()
    site.jobs.rebuild_silver()
    assert site.revenue("bronze_incremental", *INCREMENTAL) == [11.0] * 4


def test_void_persists_across_rebuild_until_its_file_is_withdrawn(spark, site):
    jobs = site.jobs.declaring(SILVER_WITH_VOIDS)
    site.land_csv((1, 10), (2, 1))
    site.land_csv((1, -10))
    assert site.command("--apply-voids", "incremental") == 0
    jobs.rebuild_silver()
    assert site.revenue(*INCREMENTAL) == [1.0] * 3
    jobs.withdraw_files(make_dataframe(spark, [make_trip(file_name="trips2.csv")]))
    assert site.revenue(*INCREMENTAL) == [11.0] * 3


def test_incremental_tables_support_custom_locations_and_schema_evolution(
    site, tmp_path
):
    tables = "bronze_incremental", *INCREMENTAL
    location_args = [f"--location={name}={tmp_path / name}" for name in tables]
    site.land_csv((1, 10))
    assert site.command(*location_args, "incremental") == 0
    assert site.command("add-column", "fees", "array<double>") == 1
    assert site.command("add-column", "booking_fee", "double") == 0
    (site.landing / "trip_csv" / "new.csv").write_text("RideId;BookingFee\n2;1.5")
    assert site.command("--csv", "sep=;", "incremental") == 0
    bronze_df = site.lake.read("bronze_incremental")
    assert_rows_equal(bronze_df.select("ride_id", "booking_fee"), [(1, None), (2, 1.5)])
    assert all(
        f"{tmp_path}/bronze_incremental/" in file for file in bronze_df.inputFiles()
    )
    assert site.revenue(*INCREMENTAL) == [10.0] * 3


def test_seed_and_backfill_resolve_columns_by_name(spark, site):
    site.jobs.refresh_incremental()
    pascal_case_names = {name: name.title().replace("_", "") for name in TRIP.names}
    site.land_parquet(
        make_trip(1), alter=lambda table: table.rename_columns(pascal_case_names)
    )
    site.jobs.seed_silver()
    backfill_df = make_dataframe(spark, [make_trip(2)]).withColumnsRenamed(
        pascal_case_names
    )
    with pytest.raises(SchemaMismatch, match="ride_id"):
        site.jobs.merge_backfill(backfill_df.drop("RideId"))
    site.jobs.merge_backfill(backfill_df)
    assert_rows_equal(site.silver(), [(1, 10.0), (2, 10.0)])


def test_rebuild_is_atomic_preserves_side_loads_and_resumes_incrementally(spark, site):
    site.land_parquet(make_trip(7))
    site.jobs.seed_silver()
    site.land_csv((1, 10), (2, -3))
    site.jobs.refresh_incremental()
    site.jobs.merge_backfill(make_dataframe(spark, [make_trip(8)]))
    original_rows = [(1, 10.0), (7, 10.0), (8, 10.0)]
    lenient_pipeline = site.jobs.pipeline.replacing(
        replace(VIEW_INCREMENTAL, rules=(VALID_RIDE_ID,))
    )
    site.jobs = replace(site.jobs, pipeline=lenient_pipeline)

    def fail_on_rebuild(table, version):
        if version.write_kind == "rebuild":
            raise OSError("the cluster went away")

    with pytest.raises(OSError):
        site.failing_at(fail_on_rebuild).rebuild_silver()
    assert_rows_equal(site.silver(), original_rows)

    site.jobs.rebuild_silver()
    site.land_csv((3, 4))
    site.jobs.refresh_incremental()
    assert_rows_equal(site.silver(), [*original_rows, (2, -3.0), (3, 4.0)])
    assert site.lake.open("silver_incremental").latest().input_rows == 1


def test_rebuild_skips_quarantined_rows(site):
    site.land_csv((1, 10), (0, 5))
    site.jobs.update("gold_by_zone", withdraw=True)
    site.jobs.rebuild_silver()
    assert_rows_equal(site.silver(), [(1, 10.0)])
    assert site.lake.read(quarantine_table_name("view_incremental")).count() == 1

    site.land_csv((0, 5))
    site.jobs.update("bronze_incremental")
    with pytest.raises(RuleViolation, match="1 rows violate Valid_RideId"):
        site.jobs.rebuild_silver()


def test_publishes_all_reports_without_refreshing_source_tables(site):
    site.land_parquet(make_trip(1), make_trip(1))
    for amount in (10, "ten", 10):
        site.land_csv((1, amount))
    site.jobs.update()
    site.land_parquet(make_trip(1))
    site.jobs.publish_reports()
    assert set(
        site.versions("bronze_complete", *(r.name for r in declare_reports()))
    ) == {0}
    assert_rows_equal(site.lake.read("primary_key_audit"), [(1, 2, 1, 1, "copies")])
    assert_rows_equal(
        site.lake.read("csv_bad_cells"), [("trips2.csv", 2, "total_amount", "ten")]
    )
    resent_df = site.lake.read("resent_csv_files").select(
        "file_name", "first_file_name"
    )
    assert_rows_equal(resent_df, [("trips3.csv", "trips1.csv")])


def test_cli_updates_registers_and_displays_datasets(spark, site, capsys):
    site.land_parquet(make_trip(1))
    site.land_csv((1, 10), (2, 0))
    assert site.command("--database", "from_command_line", "update") == 0
    assert len(spark.catalog.listTables("from_command_line")) == 11
    assert spark.table("from_command_line.view_incremental").count() == 1
    assert site.command("monitor", "delivery_quality") == 0
    assert site.command("report", "charge_reconciliation") == 0
    assert site.command("follow") == 0
    assert_rows_equal(
        site.lake.read("gold_by_location_current"), [(1, None, 1, 1.0, 10.0)]
    )
    for args, expected_output in (
        (["preview", "zones_silver"], "Quay"),
        (["preview", "delivery_quality"], "Valid_RideId"),
        (["preview", "charge_reconciliation", "--version", "0"], "balanced"),
        (["folders", "silver_incremental"], "write=merge"),
        (["history", "silver_incremental"], "merge"),
        (["describe", "bronze_complete"], "primary key"),
        (["lineage"], "trip_csv_files"),
        (["inventory"], "trips1.csv"),
        (["quality"], "Valid_LocationId"),
        (["runs"], "updated"),
    ):
        assert site.command(*args) == 0
        assert expected_output in capsys.readouterr().out


def test_cli_prices_with_latest_model_and_forecasts_demand(site):
    def make_priced_trip(day, miles, price_per_mile):
        pickup_time = utc(f"2024-01-{day}")
        times = {"pickup_time": pickup_time, "drop_time": None}
        return make_trip(
            **times, trip_distance=miles, total_amount=price_per_mile * miles
        )

    site.land_parquet(
        make_priced_trip(10, 1.0, 4),
        make_priced_trip(10, 2.0, 4),
        make_priced_trip(11, 1.0, 8),
        make_priced_trip(11, 2.0, 8),
    )
    site.jobs.update("silver_complete")
    assert site.command("price", "2024-01-11") == 1
    for cutoff_date, expected in (
        ("2024-01-11", [(4.0,), (8.0,)]),
        ("2024-01-12", [(6.0,), (12.0,)]),
    ):
        assert (
            site.command("train", cutoff_date)
            == site.command("price", "2024-01-11")
            == 0
        )
        predictions_df = site.lake.read("priced_trips")
        assert_rows_equal(
            predictions_df.selectExpr("round(predicted_amount, 1)"), expected
        )
    assert site.command("forecast", "2024-01-01", "2024-01-14") == 0
    assert site.lake.read("zone_demand_forecast").count() == 14


def test_cli_returns_nonzero_exit_code_on_failure(site, caplog):
    site.land_parquet(make_trip(0))
    assert site.command("complete") == 1
    assert "Valid_RideId" in caplog.text
    assert site.command("preview", "silver_complete") == 1
    assert site.command("report", "silver_complete") == 1
