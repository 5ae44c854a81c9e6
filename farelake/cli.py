"""Command-line interface for running jobs against a landing root and inspecting the lake."""

from __future__ import annotations

import logging
import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from farelake.jobs.monitors import MONITORS, start_monitor
from farelake.jobs.pricing import ModelNotTrained, price_trips, train_amount_model
from farelake.jobs.trips import TripJobs
from farelake.models.demand import forecast_demand
from farelake.operators.frames import literal_rows
from farelake.plans import describe
from farelake.plans.datasets import PipelineError, View
from farelake.plans.logs import quality_log, update_log
from farelake.plans.taxi import BRONZE_COMPLETE, SILVER_COMPLETE, SILVER_WITH_VOIDS
from farelake.plans.update import NON_RETRYABLE_ERRORS, Update
from farelake.session import build_session
from farelake.sources.landing import IntakeTime, list_files

_log = logging.getLogger("farelake")

Command = Callable[[TripJobs, Namespace], object]

_HANDLED_ERRORS = (*NON_RETRYABLE_ERRORS, ModelNotTrained, PipelineError)

_JOBS_WITHOUT_OPTIONS = {
    "complete": TripJobs.refresh_complete,
    "incremental": TripJobs.refresh_incremental,
    "zones": TripJobs.refresh_zones,
    "restate-zones": TripJobs.restate_zones,
    "zones-as-of": TripJobs.summarise_zone_editions,
    "seed": TripJobs.seed_silver,
    "rebuild": TripJobs.rebuild_silver,
    "compact": TripJobs.compact_bronze,
    "follow": TripJobs.follow_silver,
    "drift": TripJobs.check_csv_schema,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if the data or the request was rejected, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        result = args.command(_build_jobs(args), args)
    except _HANDLED_ERRORS as error:
        _log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=200)
    return 0


def _build_jobs(args: Namespace) -> TripJobs:
    jobs = TripJobs.at(
        build_session(dict(args.conf)),
        args.landing,
        args.lake,
        args.database,
        args.retries,
        dict(args.csv),
        args.intake,
    )
    jobs = jobs.declaring(SILVER_WITH_VOIDS) if args.apply_voids else jobs
    return jobs.storing(dict(args.location))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake", description=__doc__)
    parser.add_argument("--landing", required=True, help="root of the delivered files")
    parser.add_argument("--lake", required=True, help="root of the published tables")
    parser.add_argument(
        "--database", help="also name the datasets in this catalog database"
    )
    parser.add_argument(
        "--retries", type=int, default=2, help="new tries for a failed dataset"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print of a listing"
    )
    parser.add_argument(
        "--apply-voids", action="store_true", help="let a void remove its ride"
    )
    parser.add_argument(
        "--intake",
        type=IntakeTime,
        choices=list(IntakeTime),
        default=IntakeTime.FILE,
        help="order ride versions by the time of their file, or by the clock of the run",
    )
    for name, help_text in (
        ("--conf", "a Spark setting, as KEY=VALUE"),
        ("--csv", "a CSV reader option, such as sep=;"),
        ("--location", "where to store a table, as NAME=URI"),
    ):
        parser.add_argument(
            name, type=_parse_key_value, action="append", default=[], help=help_text
        )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, description: str | None = None
    ) -> ArgumentParser:
        description = description or command.__doc__
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        return subparser

    update_parser = add_command("update", _update)
    update_parser.add_argument("datasets", nargs="*")
    update_parser.add_argument(
        "--withdraw", action="store_true", help="set aside rows that halt a stream"
    )
    for name, job in _JOBS_WITHOUT_OPTIONS.items():
        add_command(name, _as_command(job), job.__doc__)
    add_command("continuous", _run_continuously).add_argument(
        "--interval", default="30 seconds"
    )
    add_command("backfill", _merge_backfill).add_argument("path")
    add_command("withdraw-files", _retract_files).add_argument("names", nargs="+")
    column_parser = add_command("add-column", _add_column)
    column_parser.add_argument("name")
    column_parser.add_argument("type")
    add_command("monitor", _run_monitor).add_argument("name", choices=MONITORS)
    add_command("report", _publish_reports).add_argument("names", nargs="*")
    add_command("train", _train).add_argument("before", type=_parse_utc_date)
    add_command("price", _price).add_argument("since", type=_parse_utc_date)
    forecast_parser = add_command("forecast", _forecast)
    forecast_parser.add_argument("first_day", type=date.fromisoformat)
    forecast_parser.add_argument("last_day", type=date.fromisoformat)

    preview_parser = add_command("preview", _preview_table)
    preview_parser.add_argument("dataset")
    preview_parser.add_argument(
        "--version", type=int, help="an earlier version of a table"
    )
    add_command("history", _get_table_history).add_argument("tables", nargs="+")
    add_command("describe", _describe_tables).add_argument("tables", nargs="+")
    folders_parser = add_command("folders", _folders)
    folders_parser.add_argument("table")
    folders_parser.add_argument(
        "--keep", type=int, default=7, help="versions that must stay readable"
    )
    add_command("inventory", _list_landed_files)
    add_command("lineage", _publish_lineage)
    add_command("quality", _get_quality_log)
    add_command("runs", _get_run_log)
    return parser


def _as_command(job: Callable[[TripJobs], object]) -> Command:
    return lambda jobs, args: job(jobs)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_utc_date(day: str) -> datetime:
    return datetime.combine(date.fromisoformat(day), time(), UTC)


def _update(jobs: TripJobs, args: Namespace) -> None:
    """Update the named datasets and their dependencies, or all datasets if none are named."""
    jobs.update(*args.datasets, withdraw=args.withdraw)


def _run_continuously(jobs: TripJobs, args: Namespace) -> None:
    """Ingest CSV files continuously until SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    with jobs.run_continuously(args.interval) as continuous_update:
        continuous_update.wait(stop_requested)


def _merge_backfill(jobs: TripJobs, args: Namespace) -> None:
    """Merge manually entered Parquet rows into Silver and recompute the aggregates."""
    jobs.merge_backfill(jobs.lake.spark.read.parquet(args.path))


def _retract_files(jobs: TripJobs, args: Namespace) -> None:
    """Retract the named source files from Bronze, Silver and the aggregates."""
    file_rows = [(name,) for name in args.names]
    jobs.withdraw_files(literal_rows(jobs.lake.spark, file_rows, "file_name string"))


def _add_column(jobs: TripJobs, args: Namespace) -> None:
    """Add a CSV column to the Bronze schema for future ingestion."""
    jobs.add_bronze_column(args.name, DataType.fromDDL(args.type))


def _run_monitor(jobs: TripJobs, args: Namespace) -> None:
    """Update a Bronze monitoring table."""
    start_monitor(jobs.lake, args.name).wait()


def _publish_reports(jobs: TripJobs, args: Namespace) -> None:
    """Publish the named reports as tables, or all reports if none are named."""
    jobs.publish_reports(*args.names)


def _train(jobs: TripJobs, args: Namespace) -> None:
    """Train the ride amount model on Parquet trips before the given date and save it."""
    train_amount_model(jobs.lake, jobs.lake.read(BRONZE_COMPLETE.name), args.before)


def _price(jobs: TripJobs, args: Namespace) -> None:
    """Publish priced_trips: Parquet trips on or after the given date, with predicted amounts."""
    trips_df = jobs.lake.read(BRONZE_COMPLETE.name)
    jobs.lake.publish("priced_trips", price_trips(jobs.lake, trips_df, args.since))


def _forecast(jobs: TripJobs, args: Namespace) -> None:
    """Publish zone_demand_forecast: rides per location for the two weeks after the given period."""
    rides_df = jobs.lake.read(SILVER_COMPLETE.name)
    forecast_df = forecast_demand(rides_df, args.first_day, args.last_day)
    jobs.lake.publish("zone_demand_forecast", forecast_df)


def _preview_table(jobs: TripJobs, args: Namespace) -> DataFrame:
    """Show rows of a table or view."""
    view_names = {
        dataset.name for dataset in jobs.pipeline if isinstance(dataset, View)
    }
    if args.dataset in view_names and args.version is None:
        return Update(jobs.pipeline, jobs.lake).read(args.dataset)
    table = jobs.lake.open(args.dataset)
    return table.read(None if args.version is None else table.version(args.version))


def _get_table_history(jobs: TripJobs, args: Namespace) -> DataFrame:
    """List the versions of the given tables, newest first."""
    return describe.history(jobs.lake, args.tables).orderBy(
        "committed_at", ascending=False
    )


def _describe_tables(jobs: TripJobs, args: Namespace) -> DataFrame:
    """List the columns of the given tables."""
    return describe.column_catalog(jobs.lake, args.tables)


def _folders(jobs: TripJobs, args: Namespace) -> DataFrame:
    """List a table's data directories, obsolete ones first."""
    return jobs.list_folders(args.table, args.keep).orderBy("is_needed", "folder")


def _list_landed_files(jobs: TripJobs, args: Namespace) -> DataFrame:
    """List the files in the landing directory."""
    return list_files(jobs.lake.spark, args.landing)


def _publish_lineage(jobs: TripJobs, args: Namespace) -> DataFrame:
    """Publish and show the dataset lineage."""
    return describe.publish_lineage(Update(jobs.pipeline, jobs.lake))


def _get_quality_log(jobs: TripJobs, args: Namespace) -> DataFrame:
    """Show the logged data quality rule counts, newest first."""
    return quality_log(jobs.lake).read().orderBy("recorded_at", ascending=False)


def _get_run_log(jobs: TripJobs, args: Namespace) -> DataFrame:
    """Show the logged run outcomes, newest first."""
    return update_log(jobs.lake).read().orderBy("recorded_at", ascending=False)
