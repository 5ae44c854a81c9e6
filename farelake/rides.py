"""Validation rules for trips and zones, and change data capture specs for rides.

The published tables and the raw data reports share these definitions, so that an audit counts the
same rides as the table it checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelake.operators.changes import ChangeSpec, latest_per_key
from farelake.operators.expectations import Action, Rule, filter_valid_rows
from farelake.schemas import CHANGE_COLUMNS, RIDE_KEY

VALID_TOTAL_AMOUNT = Rule("Valid_TotalAmount", "total_amount > 0", Action.DROP)
VALID_TRIP_DISTANCE = Rule("Valid_TripDistance", "trip_distance > 0", Action.DROP)
VALID_RIDE_ID = Rule("Valid_RideId", "ride_id > 0", Action.FAIL)
VALID_LOCATION_ID = Rule("Valid_LocationId", "location_id > 0", Action.DROP)

TRIP_DROP_RULES = (VALID_TOTAL_AMOUNT, VALID_TRIP_DISTANCE)
TRIP_RULES = (*TRIP_DROP_RULES, VALID_RIDE_ID)
ZONE_RULES = (VALID_LOCATION_ID,)

RIDE_CHANGE_SPEC = ChangeSpec(keys=RIDE_KEY, sequence="created_on")
# A void or refund arrives as a new version of the ride with a negative amount.
RIDE_CHANGE_SPEC_WITH_VOIDS = ChangeSpec(
    RIDE_KEY, "created_on", deletes="total_amount < 0"
)


def valid_trips(trips: DataFrame) -> DataFrame:
    """Return the trips with a positive amount and distance."""
    return filter_valid_rows(trips, TRIP_DROP_RULES)


def valid_zones(zones: DataFrame) -> DataFrame:
    """Return the zones with a positive id, without deduplicating them."""
    return filter_valid_rows(zones, ZONE_RULES)


def current_rides(changes: DataFrame) -> DataFrame:
    """Return the latest valid version of each ride from raw change rows."""
    return latest_per_key(
        valid_trips(changes).select(*CHANGE_COLUMNS), RIDE_CHANGE_SPEC
    )
