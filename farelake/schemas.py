"""Schemas for the trip tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from farelake.functions.times import utc_date_sql
from farelake.operators.conform import generated_field

TRIP = StructType(
    [
        StructField(
            "ride_id", LongType(), metadata={"comment": "The primary key of the ride"}
        ),
        StructField("vendor_id", IntegerType()),
        StructField("pickup_time", TimestampType()),
        StructField("drop_time", TimestampType()),
        StructField("pickup_location_id", IntegerType()),
        StructField("drop_location_id", IntegerType()),
        StructField("cab_number", StringType()),
        StructField("driver_license_number", StringType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("ratecode_id", IntegerType()),
        StructField("payment_type", IntegerType()),
        StructField("total_amount", DoubleType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
    ]
)

# Composite key, because different vendors may use the same ride id.
RIDE_KEY = ("ride_id", "vendor_id")

# Ride attributes stored in Silver, in tie-break order for versions with the same ingestion time.
RIDE_FACTS = (
    "pickup_time",
    "drop_time",
    "pickup_location_id",
    "drop_location_id",
    "trip_distance",
    "total_amount",
)

# Columns that Silver reads from the change feed.
CHANGE_COLUMNS = (*RIDE_KEY, *RIDE_FACTS, "created_on")

# Itemised charges that normally add up to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

# Values of ratecode_id and payment_type.
FLAT_FARE_TARIFF = 2
RARE_TARIFFS = (3, 4, 5, 6)
CARD_PAYMENT = 1

ROUTE = ("pickup_location_id", "drop_location_id")

# Silver's pickup date columns, mapped to the SQL expressions that derive them.
PICKUP_DATE_PARTS = {
    f"pickup_{part}": f"{part}({utc_date_sql('pickup_time')})"
    for part in ("year", "month", "day")
}

_CREATED_ON = StructField("created_on", TimestampType())
_RIDE = [TRIP[name] for name in RIDE_KEY + RIDE_FACTS]

BRONZE_TRIP = StructType([*TRIP, StructField("file_name", StringType()), _CREATED_ON])

# In the complete table, created_on is the table's own load time.
COMPLETE_SILVER_TRIP = StructType(
    [
        *_RIDE,
        *(
            generated_field(name, IntegerType(), sql)
            for name, sql in PICKUP_DATE_PARTS.items()
        ),
        _CREATED_ON,
    ]
)

# In the incremental table, created_on is the Bronze ingestion time, which orders ride versions.
INCREMENTAL_SILVER_TRIP = StructType(
    [
        *_RIDE,
        _CREATED_ON,
        *(StructField(name, IntegerType()) for name in PICKUP_DATE_PARTS),
    ]
)


def pickup_week_field(time_column: str) -> StructField:
    """Return a generated column for the Monday of the UTC week, used to partition stream state."""
    return generated_field(
        "pickup_week", DateType(), f"trunc({utc_date_sql(time_column)}, 'week')"
    )
