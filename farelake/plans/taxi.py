"""Definitions of the eleven trip and zone datasets.

::

    Parquet trips -> bronze_complete -> silver_complete -> gold_by_location
                                                        -> gold_by_date
    CSV trips -> bronze_incremental -> view_incremental -> silver_incremental
    zone file -> zones_bronze -> zones_silver
    silver_incremental                -> gold_by_date_current
    silver_incremental + zones_silver -> gold_by_zone
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake import schemas
from farelake.operators import summaries
from farelake.plans.datasets import Mode, Pipeline, Source, Stored, View
from farelake.rides import (
    RIDE_CHANGE_SPEC,
    RIDE_CHANGE_SPEC_WITH_VOIDS,
    TRIP_RULES,
    ZONE_RULES,
)
from farelake.sources.csv_files import read_landed_texts, read_rows, stream_csv_files
from farelake.sources.landing import Landing
from farelake.sources.parquet_files import read_with_provenance
from farelake.storage.versions import TableSpec

RIDE_COLUMNS = (*schemas.RIDE_KEY, *schemas.RIDE_FACTS)
PICKUP_DATE_COLUMNS = tuple(
    f"{sql} AS {name}" for name, sql in schemas.PICKUP_DATE_PARTS.items()
)


def _with_load_time(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.current_timestamp().alias("created_on"))


BRONZE_COMPLETE = Stored(
    TableSpec(
        "bronze_complete",
        schemas.BRONZE_TRIP,
        partition_by="vendor_id",
        comment="Every landed Parquet trip, untouched, with its file and load time",
    ),
    Mode.COMPLETE,
    inputs=("taxi_trips",),
    query=_with_load_time,
)

SILVER_COMPLETE = Stored(
    TableSpec(
        "silver_complete",
        schemas.COMPLETE_SILVER_TRIP,
        partition_by="pickup_location_id",
        rebalance=True,
    ),
    Mode.COMPLETE,
    inputs=("bronze_complete",),
    query=lambda bronze_df: _with_load_time(bronze_df.select(*RIDE_COLUMNS)),
    rules=TRIP_RULES,
)

GOLD_BY_LOCATION = Stored(
    TableSpec("gold_by_location"),
    Mode.COMPLETE,
    ("silver_complete",),
    summaries.by_location,
)

GOLD_BY_DATE = Stored(
    TableSpec("gold_by_date"), Mode.COMPLETE, ("silver_complete",), summaries.by_date
)

ZONES_BRONZE = Stored(
    TableSpec("zones_bronze", comment="The zone file as it was delivered"),
    Mode.COMPLETE,
    inputs=("taxi_zones",),
)

ZONES_SILVER = View(
    "zones_silver",
    Mode.COMPLETE,
    source="zones_bronze",
    rules=ZONE_RULES,
    comment="The zones that trips can be matched to",
)

BRONZE_INCREMENTAL = Stored(
    TableSpec(
        "bronze_incremental",
        schemas.BRONZE_TRIP,
        partition_by="vendor_id",
        comment="Every line of every landed CSV file, typed, with its file and intake time",
    ),
    Mode.INCREMENTAL,
    inputs=("trip_csv_files",),
)

VIEW_INCREMENTAL = View(
    "view_incremental",
    Mode.INCREMENTAL,
    source="bronze_incremental",
    columns=(*schemas.CHANGE_COLUMNS, *PICKUP_DATE_COLUMNS),
    rules=TRIP_RULES,
)

# Ride IDs increase over time, so bucketing by ID lets later merges skip older, unchanged rides.
SILVER_INCREMENTAL = Stored(
    TableSpec(
        "silver_incremental",
        schemas.INCREMENTAL_SILVER_TRIP,
        partition_by="pickup_location_id",
        rebalance=True,
        bucket_by="ride_id",
    ),
    Mode.INCREMENTAL,
    inputs=("view_incremental",),
    upsert_by=RIDE_CHANGE_SPEC,
)

# Totals per location and day stay small at any ride volume, and both summaries roll up from them.
_LOCATION_DAYS = ("pickup_location_id", *schemas.PICKUP_DATE_PARTS)

GOLD_BY_DATE_CURRENT = Stored(
    TableSpec("gold_by_date_current"),
    Mode.COMPLETE,
    inputs=("silver_incremental",),
    totals_by=tuple(schemas.PICKUP_DATE_PARTS),
    rolled_up_from=_LOCATION_DAYS,
)

GOLD_BY_ZONE = Stored(
    TableSpec("gold_by_zone"),
    Mode.COMPLETE,
    inputs=("silver_incremental", "zones_silver"),
    query=summaries.by_zone,
    totals_by=("pickup_location_id",),
    rolled_up_from=_LOCATION_DAYS,
)

# The datasets below are optional. A deployment opts in by adding them to its pipeline.

SILVER_WITH_VOIDS = replace(SILVER_INCREMENTAL, upsert_by=RIDE_CHANGE_SPEC_WITH_VOIDS)

GOLD_BY_LOCATION_CURRENT = Stored(
    TableSpec("gold_by_location_current"),
    Mode.COMPLETE,
    inputs=("silver_incremental",),
    totals_by=schemas.ROUTE,
)

ZONE_HISTORY = (
    Stored(
        TableSpec(
            "zone_editions_bronze",
            comment="Every edition of the zone list, as delivered",
        ),
        Mode.COMPLETE,
        inputs=("taxi_zone_editions",),
    ),
    View(
        "zone_editions_silver", Mode.COMPLETE, "zone_editions_bronze", rules=ZONE_RULES
    ),
    Stored(
        TableSpec("gold_by_zone_as_of"),
        Mode.COMPLETE,
        inputs=("silver_incremental", "zone_editions_silver", "zone_editions_bronze"),
        query=summaries.by_zone_as_of,
    ),
)


def parquet_trips(landing: Landing) -> Source:
    """Return a source that reads the landed Parquet trips with the trip schema."""
    read = partial(
        read_with_provenance, path=landing.parquet_trips, schema=schemas.TRIP
    )
    return Source("taxi_trips", read)


def taxi_pipeline(landing: Landing) -> Pipeline:
    """All eleven datasets, fed from a landing folder."""
    return Pipeline(
        [
            parquet_trips(landing),
            Source(
                "trip_csv_files",
                stream=partial(stream_csv_files, landing=landing),
                open_files=partial(read_rows, landing=landing),
            ),
            Source("trip_csv_texts", partial(read_landed_texts, landing=landing)),
            Source("taxi_zones", lambda spark: spark.read.parquet(landing.zones)),
            Source(
                "taxi_zone_editions",
                lambda spark: spark.read.parquet(landing.zone_editions),
            ),
            BRONZE_COMPLETE,
            SILVER_COMPLETE,
            GOLD_BY_LOCATION,
            GOLD_BY_DATE,
            ZONES_BRONZE,
            ZONES_SILVER,
            BRONZE_INCREMENTAL,
            VIEW_INCREMENTAL,
            SILVER_INCREMENTAL,
            GOLD_BY_DATE_CURRENT,
            GOLD_BY_ZONE,
        ]
    )
