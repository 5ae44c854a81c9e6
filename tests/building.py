"""Builders for small trip datasets, CSV text and Parquet files. All test data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.schemas import BRONZE_TRIP

NAN, INF = float("nan"), float("inf")

ZONE_SCHEMA = pa.schema(
    [("location_id", pa.int32()), ("zone_name", pa.string()), ("borough", pa.string())]
)


def utc(timestamp: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_trip(ride_id: int | None = 1, **overrides: object) -> dict[str, object]:
    """Build a trip change record from default values and the given overrides."""
    defaults = {
        "ride_id": ride_id,
        "vendor_id": 1,
        "pickup_time": utc("2024-01-10 08:00"),
        "drop_time": utc("2024-01-10 08:15"),
        "pickup_location_id": 1,
        "drop_location_id": 2,
        "cab_number": "CAB-1",
        "driver_license_number": "LIC-1",
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecode_id": 1,
        "payment_type": 1,
        "total_amount": 10.0,
        "fare_amount": 8.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 0.75,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.25,
        "file_name": "a.csv",
        "created_on": utc("2024-01-11 03:00"),
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_arrow_table(
    rows: Iterable[Mapping], schema: StructType = BRONZE_TRIP
) -> pa.Table:
    """Build an Arrow table from the rows, keeping only the columns in ``schema``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = BRONZE_TRIP
) -> DataFrame:
    """Build a DataFrame from the rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path: Path, table: pa.Table) -> None:
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def make_zone_table(*zones: tuple) -> pa.Table:
    """Build a zone table from (id, name, borough) tuples."""
    return pa.Table.from_pylist(
        [dict(zip(ZONE_SCHEMA.names, zone)) for zone in zones], ZONE_SCHEMA
    )
