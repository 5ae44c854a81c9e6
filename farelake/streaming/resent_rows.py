"""Deduplicate rows resent by vendors while preserving corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.schemas import BRONZE_TRIP, TRIP, pickup_week_field
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec
from farelake.streaming.runner import StreamSource, TableStream
from farelake.streaming.state import append_deduplicated, start_stateful_stream

DISTINCT_TRIPS = TableSpec(
    "distinct_trips",
    StructType(
        [
            *TRIP,
            BRONZE_TRIP["created_on"],
            BRONZE_TRIP["file_name"],
            pickup_week_field("pickup_time"),
        ]
    ),
    partition_by="pickup_week",
    rebalance=True,
)


def drop_resent_rows(
    lake: Lake, changes: StreamSource, interval: str | None = None
) -> TableStream:
    """Append trip rows to :data:`DISTINCT_TRIPS`, dropping duplicates however late they arrive.

    Rows are duplicates if all nineteen trip columns match. The file name and ingestion time come
    from the first row to arrive.
    """

    def select_bronze_columns(df: DataFrame) -> DataFrame:
        return df.select(*BRONZE_TRIP.names)

    def process_batch(df: DataFrame, batch: Batch, table: Table) -> None:
        append_deduplicated(table, df, TRIP.names, batch)

    return start_stateful_stream(
        lake, changes, (DISTINCT_TRIPS,), process_batch, interval, select_bronze_columns
    )
