"""Data quality reports on raw trips by file, key and column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from farelake.functions.times import epoch_seconds
from farelake.functions.values import is_finite, non_empty
from farelake.operators.expectations import meets_all
from farelake.operators.frames import with_computed_once
from farelake.rides import TRIP_DROP_RULES, valid_trips
from farelake.schemas import CHARGES, RIDE_KEY, TRIP

_AMOUNT_TOLERANCE = 0.005


def file_provenance(bronze: DataFrame) -> DataFrame:
    """Return total rows, valid rows, distinct rides and the pickup time range per source file."""
    return (
        bronze.groupBy("file_name", *RIDE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(meets_all(TRIP_DROP_RULES)).alias("valid_rows"),
            F.min("pickup_time").alias("first_pickup"),
            F.max("pickup_time").alias("last_pickup"),
            F.max("created_on").alias("ingested_on"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("valid_rows").alias("valid_rows"),
            F.count("*").alias("ride_keys"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.max("ingested_on").alias("ingested_on"),
        )
    )


def repeated_ride_ids(trips: DataFrame) -> DataFrame:
    """Find and classify duplicate ride ids that violate the primary key.

    ``copies`` means exact duplicates, ``shared_by_vendors`` means one distinct row for each of
    several vendors, and ``conflict`` means that a vendor used the id for different rows.

    Grouping by all columns first and then rolling up takes one scan and no join, and distributes
    the rows of a hot key across all tasks.
    """
    finding = (
        F.when(F.col("distinct_rows") == 1, "copies")
        .when(F.col("distinct_rows") == F.col("vendor_count"), "shared_by_vendors")
        .otherwise("conflict")
    )
    return (
        trips.groupBy(*TRIP.names)
        .agg(F.count("*").alias("row_count"))
        .groupBy(*RIDE_KEY)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .groupBy("ride_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            F.count("*").alias("vendor_count"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("finding", finding)
    )


def profile_columns(rows: DataFrame, group: str = "vendor_id") -> DataFrame:
    """Compute each column's null count, non-positive count and finite range per group in one scan.

    Timestamps are profiled as epoch seconds and strings by their length.
    """

    def build_profile(field: StructField) -> Column:
        value = _profile_value(field)
        finite_value = F.when(is_finite(value), value)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
            F.count_if(value <= 0).alias("non_positive_count"),
            F.min(finite_value).alias("min_measure"),
            F.max(finite_value).alias("max_measure"),
        )

    profiles = F.array(*(build_profile(field) for field in rows.schema))
    return (
        rows.groupBy(group)
        .agg(profiles.alias("profiles"))
        .select(group, F.inline("profiles"))
    )


def reconcile_charges(trips: DataFrame) -> DataFrame:
    """Reconcile the totals of valid trips with their itemised charges, per vendor and payment type.

    ``finding`` is ``balanced``, ``overcharged``, ``undercharged`` or, where an amount is null or
    not finite, ``unverifiable``. ``unexplained_amount`` is the revenue that no charge accounts for.
    """
    discrepancy = F.col("gap")
    finding = (
        F.when(discrepancy.isNull(), "unverifiable")
        .when(discrepancy > _AMOUNT_TOLERANCE, "overcharged")
        .when(discrepancy < -_AMOUNT_TOLERANCE, "undercharged")
        .otherwise("balanced")
    )
    return (
        valid_trips(trips)
        .withColumn("gap", F.col("total_amount") - sum(F.col(name) for name in CHARGES))
        .withColumn("gap", F.when(is_finite(discrepancy), discrepancy))
        .groupBy("vendor_id", "payment_type", finding.alias("finding"))
        .agg(
            F.count("*").alias("total_rides"),
            F.sum("total_amount").alias("total_amount"),
            F.sum(
                F.when(F.abs(discrepancy) > _AMOUNT_TOLERANCE, discrepancy).otherwise(0)
            ).alias("unexplained_amount"),
        )
    )


def misspelt_identifiers(trips: DataFrame) -> DataFrame:
    """Return non-canonical cab and licence numbers together with their canonical form.

    Strings are compared exactly everywhere else, so each variant counts as a separate cab or driver.
    The canonical form is the first token in upper case with ASCII hyphens, or null if there is none.
    """
    identifiers = trips.unpivot(
        [], ["cab_number", "driver_license_number"], "column_name", "spelling"
    )
    first_token = non_empty(F.regexp_extract("spelling", r"\S+", 0))
    return (
        identifiers.groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .transform(
            with_computed_once,
            {"standard_spelling": _normalize_identifier(first_token)},
        )
        .filter(~F.col("spelling").eqNullSafe(F.col("standard_spelling")))
    )


def _normalize_identifier(identifier: Column) -> Column:
    return F.upper(F.regexp_replace(identifier, r"\p{Pd}", "-"))


def _profile_value(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return epoch_seconds(field.name)
    if isinstance(field.dataType, StringType):
        return F.length(field.name).cast("double")
    return F.col(field.name).cast("double")
