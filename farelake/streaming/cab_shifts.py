"""Sessionize each cab's pickups into shifts separated by inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from farelake.functions.values import any_of
from farelake.operators.changes import merge
from farelake.operators.frames import cached, union_by_name
from farelake.rides import valid_trips
from farelake.schemas import TRIP, pickup_week_field
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec
from farelake.streaming.runner import StreamSource, TableStream
from farelake.streaming.state import append_deduplicated, start_stateful_stream

# Some clocks are years off, so a single time range covering all new pickups would prune few shifts.
_PERIODS = 32

CAB_SHIFTS = TableSpec(
    "cab_shifts",
    StructType()
    .add("cab_number", StringType())
    .add("first_pickup", TimestampType())
    .add("last_pickup", TimestampType())
    .add("pickups", LongType()),
    bucket_by="unix_micros(last_pickup)",
)

CAB_PICKUPS = TableSpec(
    "cab_pickups",
    StructType(
        [TRIP["cab_number"], TRIP["pickup_time"], pickup_week_field("pickup_time")]
    ),
    partition_by="pickup_week",
    rebalance=True,
)


def track_cab_shifts(
    lake: Lake,
    changes: StreamSource,
    interval: str | None = None,
    max_gap: timedelta = timedelta(hours=2),
) -> TableStream:
    """Maintain :data:`CAB_SHIFTS`, ending a shift only at a gap longer than ``max_gap``.

    Each distinct pickup time counts once. Late rows are never dropped and can merge two shifts.
    """
    max_gap_micros = max_gap // timedelta(microseconds=1)

    def filter_valid_pickups(df: DataFrame) -> DataFrame:
        has_required_fields = F.col("pickup_time").isNotNull() & (
            F.col("cab_number") != ""
        )
        return (
            valid_trips(df)
            .filter(has_required_fields)
            .select("cab_number", "pickup_time")
        )

    def process_batch(
        df: DataFrame, batch: Batch, shifts_table: Table, state_table: Table
    ) -> None:
        new_df = append_deduplicated(state_table, df, df.columns, batch).read()
        with cached(_spans(new_df, max_gap_micros)) as intervals_df:
            affected_df = union_by_name(
                [
                    intervals_df,
                    _filter_nearby_shifts(shifts_table.read(), new_df, max_gap_micros),
                ]
            )
            merge(
                shifts_table,
                affected_df,
                lambda existing_df: _merge_intervals(
                    union_by_name([existing_df, intervals_df]), max_gap_micros
                ),
                batch,
            )

    return start_stateful_stream(
        lake,
        changes,
        (CAB_SHIFTS, CAB_PICKUPS),
        process_batch,
        interval,
        filter_valid_pickups,
    )


def _spans(pickups_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Pre-aggregate pickups into one interval per cab and tumbling window of ``max_gap_micros``.

    A shift-ending gap cannot fit inside a window, so shift boundaries are preserved. However many
    pickups a cab has, :func:`_merge_intervals` receives at most one row for each tumbling window.
    """
    micros = F.unix_micros("pickup_time")
    return (
        pickups_df.groupBy(
            "cab_number", (micros - F.pmod(micros, F.lit(max_gap_micros))).alias("slot")
        )
        .agg(
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
            F.count("*").alias("pickups"),
        )
        .drop("slot")
    )


def _filter_nearby_shifts(
    shifts_df: DataFrame, pickups_df: DataFrame, max_gap_micros: int
) -> DataFrame:
    """Select existing shifts near the new pickups' time ranges, using predicate pushdown."""
    micros = F.unix_micros("pickup_time")
    bounds = F.min(micros).alias("low"), F.max(micros).alias("high")
    earliest, latest = map(F.lit, pickups_df.agg(*bounds).first())
    ranges_df = pickups_df.groupBy(
        F.width_bucket(micros, earliest, latest, _PERIODS)
    ).agg(*bounds)
    return shifts_df.filter(
        any_of(
            (
                F.col("last_pickup")
                >= F.timestamp_micros(F.lit(time_range.low - max_gap_micros))
            )
            & (
                F.col("first_pickup")
                <= F.timestamp_micros(F.lit(time_range.high + max_gap_micros))
            )
            for time_range in ranges_df.collect()
        )
    )


def _merge_intervals(intervals_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Merge each cab's intervals that overlap or are at most ``max_gap_micros`` apart."""
    cab_window = Window.partitionBy("cab_number").orderBy("first_pickup")
    preceding_window = cab_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = cab_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap = F.unix_micros("first_pickup") - F.unix_micros(
        F.max("last_pickup").over(preceding_window)
    )
    return (
        intervals_df.withColumn("after_pause", gap > max_gap_micros)
        .withColumn("shift", F.count_if("after_pause").over(running_window))
        .groupBy("cab_number", "shift")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickups").alias("pickups"),
        )
        .drop("shift")
    )
