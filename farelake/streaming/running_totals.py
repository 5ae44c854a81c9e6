"""Maintain ride totals incrementally, without re-aggregating the whole table.

Rows in removed buckets are subtracted and rows in new buckets are added. Floating point makes plain
subtraction unsafe: NaN and infinity never cancel, and retracting an extreme value loses the small
values summed with it. The running sums are therefore grouped into bands by order of magnitude, and
a band is dropped, along with its rounding error, when its last ride is retracted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.values import is_finite
from farelake.operators.frames import union_by_name
from farelake.operators.summaries import summed_totals
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec, WriteKind

_BANDS = ("distance_band", "amount_band")


def update_running_totals(
    lake: Lake, summary_name: str, rides: Table, group_cols: Sequence[str]
) -> DataFrame:
    """Update and return ride count, distance and revenue per group for the latest ``rides`` version.

    The sums are stored in the table ``<summary_name>_sums``, with the source version they reflect.
    """
    sums_table = lake.table(TableSpec(f"{summary_name}_sums"))
    latest_version = rides.latest()
    state = sums_table.latest()
    batch = Batch(rides.spec.name, latest_version.table_version)
    if state.progress.get(batch.writer) != batch.number:
        applied_version = rides.version(state.progress.get(batch.writer, -1))
        before = rides.snapshot(applied_version)
        after = rides.snapshot(latest_version)
        dfs = [
            _to_signed_increments(after.without(before).read(), group_cols, 1),
            _to_signed_increments(before.without(after).read(), group_cols, -1),
            *([sums_table.read(state)] if state.segments else []),
        ]
        totals_df = (
            union_by_name(dfs).groupBy(*group_cols, *_BANDS).agg(*summed_totals())
        )
        state = sums_table.rewrite(
            state, WriteKind.MERGE, (), totals_df.filter("total_rides > 0"), batch
        )
    return (
        sums_table.read(state)
        .groupBy(*group_cols)
        .agg(
            F.sum("total_rides").alias("total_rides"),
            _sum_of_bands("distance_band", "total_distance"),
            _sum_of_bands("amount_band", "total_amount"),
        )
    )


def _to_signed_increments(
    rides_df: DataFrame, group_cols: Sequence[str], sign: int
) -> DataFrame:
    distance = F.col("trip_distance")
    amount = F.col("total_amount")
    return rides_df.select(
        *group_cols,
        _magnitude_band(distance).alias("distance_band"),
        _magnitude_band(amount).alias("amount_band"),
        F.lit(sign).cast("bigint").alias("total_rides"),
        (distance * sign).alias("total_distance"),
        (amount * sign).alias("total_amount"),
    )


def _magnitude_band(value: Column) -> Column:
    """Return the value's band, six orders of magnitude wide (for example 0.001 to 1000).

    NaN and the infinities each get a separate band.
    """
    return F.when(is_finite(value), F.rint(F.log10(F.abs(value)) / 6)).otherwise(value)


def _sum_of_bands(band_col: str, total_col: str) -> Column:
    return F.sum(
        F.when(~is_finite(F.col(band_col)), F.col(band_col)).otherwise(F.col(total_col))
    ).alias(total_col)
