"""The source tables of a data folder, and a scratch lake to run jobs on them."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.jobs.trips import TripJobs
from farelake.operators.expectations import RuleViolation
from farelake.plans.datasets import Dataset, Mode, Source, Stored
from farelake.plans.taxi import BRONZE_INCREMENTAL, taxi_pipeline
from farelake.schemas import BRONZE_TRIP, TRIP
from farelake.session import scratch_folder
from farelake.sources.landing import Landing, land_files
from farelake.sources.parquet_files import stream_files
from farelake.storage.lake import Lake
from farelake.storage.versions import TableSpec, Version

_log = logging.getLogger(__name__)

# Where replays cut the recorded history into deliveries, unless they are given other instants.
JANUARY = datetime(2024, 1, 1, tzinfo=UTC)
MID_JANUARY = datetime(2024, 1, 16, tzinfo=UTC)
FEBRUARY = datetime(2024, 2, 1, tzinfo=UTC)

# Groups of result columns that many queries share.
ROUTE_COLUMNS = "pickup_location_id int, drop_location_id int"
DATE_COLUMNS = "pickup_year int, pickup_month int, pickup_day int"
ZONE_COLUMNS = "zone_name string, borough string"
TOTAL_COLUMNS = "total_rides bigint, total_distance double, total_amount double"
RESTATED_COLUMNS = (
    "rides_before bigint, rides_after bigint, amount_before double, amount_after double"
)

SOURCE_TABLES = {
    "taxi_trips": TRIP,
    "trip_feed": BRONZE_TRIP,
    "trip_backfill": BRONZE_TRIP,
    "trip_csv_files": "file_name string, landed_at timestamp, csv_text string",
    "taxi_zones": f"location_id int, {ZONE_COLUMNS}",
    "taxi_zones_revised": f"location_id int, {ZONE_COLUMNS}",
    "taxi_zone_editions": f"location_id int, {ZONE_COLUMNS}, valid_from timestamp",
}

# A stream that passes Bronze's rows on as they are, to show what reaches its readers.
BRONZE_COPY = Stored(
    TableSpec("bronze_copy", BRONZE_TRIP, partition_by="vendor_id"),
    Mode.INCREMENTAL,
    inputs=(BRONZE_INCREMENTAL.name,),
)

Query = Callable[..., DataFrame]


def source_path(data_dir: str, name: str) -> str:
    """Where one of the :data:`SOURCE_TABLES` lies, as a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows of one of the :data:`SOURCE_TABLES`."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(source_path(data_dir, name))


def split_by_time(rows: DataFrame, column: str, *instants: datetime) -> list[DataFrame]:
    """Cut all rows into deliveries at ascending instants; rows without a time go in the last."""
    deliveries = []
    for instant in instants:
        deliveries.append(rows.filter(F.col(column) < instant))
        rows = rows.filter((F.col(column) >= instant) | F.col(column).isNull())
    return [*deliveries, rows]


def empty_on_rule_violation(columns: str | StructType) -> Callable[[Query], Query]:
    """Declare the result of a query that reports on what a job has published.

    If a fail rule refuses the update, nothing is published: the refusal is logged as an error and
    the result has no rows. The jobs themselves always raise.
    """

    def declare(query: Query) -> Query:
        @functools.wraps(query)
        def run(spark: SparkSession, *args: object, **options: object) -> DataFrame:
            schema = (
                StructType.fromDDL(columns) if isinstance(columns, str) else columns
            )
            try:
                return query(spark, *args, **options).select(*schema.names)
            except RuleViolation as refusal:
                _log.error("%s published nothing: %s", query.__name__, refusal)
                return spark.createDataFrame([], schema)

        return run

    return declare


class Workspace:
    """An empty lake and CSV landing folder, beside the source tables that will fill them."""

    def __init__(self, spark: SparkSession, data_dir: str, with_database: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.root = scratch_folder(spark, "workspace")
        database = f"taxi_{self.root.rpartition('-')[2]}" if with_database else None
        self.lake = Lake(spark, f"{self.root}/lake", database)
        self.landing = replace(
            Landing.under(data_dir), csv_trips=f"{self.root}/landing/trip_csv"
        )
        self.bronze = self.lake.table(BRONZE_INCREMENTAL.spec)

    def source(self, name: str) -> DataFrame:
        """All rows of a source table."""
        return read_source(self.spark, self.data_dir, name)

    def feed_deliveries(self, *instants: datetime) -> list[DataFrame]:
        """The change feed, cut by intake time."""
        return split_by_time(self.source("trip_feed"), "created_on", *instants)

    def csv_deliveries(self, *instants: datetime) -> list[DataFrame]:
        """The archived CSV files, cut by the time they arrived."""
        return split_by_time(self.source("trip_csv_files"), "landed_at", *instants)

    def feed_stream(self) -> DataFrame:
        """The whole change feed as a stream, read where it lies."""
        return stream_files(
            self.spark, source_path(self.data_dir, "trip_feed"), BRONZE_TRIP
        )

    def land_csv(self, files: DataFrame) -> None:
        """Put archived files into the CSV landing folder."""
        land_files(files, self.landing.csv_trips)

    def deliver(self, changes: DataFrame) -> Version:
        """Append recorded change rows to the incremental Bronze table, as its ingest would."""
        return self.bronze.append(changes)

    def jobs(self, *changed: Dataset, **landing: object) -> TripJobs:
        """The jobs on the landed files, optionally with other declarations or landing settings."""
        landed = replace(self.landing, **landing)
        return TripJobs(taxi_pipeline(landed), self.lake, landed).declaring(*changed)

    def jobs_on_deliveries(self, *changed: Dataset) -> TripJobs:
        """The jobs, with Bronze filled by :meth:`deliver` instead of from CSV files."""
        return self.jobs(Source.of_table(self.bronze, Mode.INCREMENTAL), *changed)

    def jobs_on_feed(self, *changed: Dataset, **landing: str) -> TripJobs:
        """The jobs, with the whole change feed in the place of Bronze."""
        feed = Source(BRONZE_INCREMENTAL.name, stream=lambda spark: self.feed_stream())
        return self.jobs(feed, *changed, **landing)
