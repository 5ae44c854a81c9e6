"""Streaming ride counts per borough and pickup hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from farelake.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR, utc_hour_start
from farelake.rides import valid_zones, valid_trips
from farelake.schemas import RIDE_KEY, TRIP, pickup_week_field
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec
from farelake.streaming.runner import StreamSource, TableStream
from farelake.streaming.state import (
    upsert_sums,
    append_deduplicated,
    start_stateful_stream,
)

_BOROUGH_HOUR_KEY = (
    StructType().add("hour_start", TimestampType()).add("borough", StringType())
)

BOROUGH_HOURLY = TableSpec(
    "borough_hourly",
    StructType([*_BOROUGH_HOUR_KEY, StructField("rides", LongType())]),
    bucket_by="unix_micros(hour_start)",
)

COUNTED_RIDES = TableSpec(
    "borough_hourly_rides",
    StructType(
        [
            *_BOROUGH_HOUR_KEY,
            *(TRIP[name] for name in RIDE_KEY),
            pickup_week_field("hour_start"),
        ]
    ),
    partition_by="pickup_week",
    rebalance=True,
)


def count_borough_hours(
    lake: Lake,
    changes: StreamSource,
    zones_df: DataFrame,
    interval: str | None = None,
    max_delay_hours: int = 72,
) -> TableStream:
    """Maintain distinct ride counts per pickup hour and borough in :data:`BOROUGH_HOURLY`.

    Rows ingested more than ``max_delay_hours`` after pickup are dropped as late. Lateness is
    evaluated per row, so unlike a watermark it is unaffected by a meter whose clock is years
    ahead. A ride that a correction moves to another hour or borough is counted in both.
    """
    boroughs_df = valid_zones(zones_df).select(
        F.col("location_id").alias("pickup_location_id"), "borough"
    )
    delay_micros = F.unix_micros("created_on") - F.unix_micros("pickup_time")
    is_on_time = delay_micros.between(
        0, max_delay_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )

    def filter_on_time_trips(df: DataFrame) -> DataFrame:
        hour = utc_hour_start("pickup_time").alias("hour_start")
        return (
            valid_trips(df)
            .filter(is_on_time)
            .select(hour, "pickup_location_id", *RIDE_KEY)
        )

    def process_batch(
        df: DataFrame, batch: Batch, counts_table: Table, state_table: Table
    ) -> None:
        rides_df = df.join(boroughs_df.distinct(), "pickup_location_id").drop(
            "pickup_location_id"
        )
        new_df = append_deduplicated(
            state_table, rides_df, (*_BOROUGH_HOUR_KEY.names, *RIDE_KEY), batch
        ).read()
        increments_df = new_df.groupBy(*_BOROUGH_HOUR_KEY.names).agg(
            F.count("*").alias("rides")
        )
        upsert_sums(counts_table, increments_df, _BOROUGH_HOUR_KEY.names, batch)

    return start_stateful_stream(
        lake,
        changes,
        (BOROUGH_HOURLY, COUNTED_RIDES),
        process_batch,
        interval,
        filter_on_time_trips,
    )
