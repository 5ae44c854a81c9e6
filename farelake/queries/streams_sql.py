"""Expected results of :mod:`farelake.queries.streams`, as DuckDB SQL."""

from farelake.queries.audits_sql import TRIP_RULES
from farelake.queries.incremental_sql import REMAINING_FILES
from farelake.queries.shared_sql import (
    CURRENT_FEED,
    PICKUP_ZONE_JOIN_CONDITION,
    TOTAL_AGGREGATES,
    VALID_TRIP_CONDITION,
)
from farelake.schemas import TRIP

STREAM_EXPECTATION_METRICS = " UNION ALL ".join(f"""
    SELECT created_on, '{name}' AS rule_name, '{action}' AS rule_action,
        count(*) FILTER ({column} > 0) AS passed, count(*) - passed AS violated
    FROM trip_feed GROUP BY created_on
    """ for name, column, action in TRIP_RULES)

STREAM_GOLD_MAINTENANCE = f"""
SELECT pickup_location_id, drop_location_id, {TOTAL_AGGREGATES} FROM {CURRENT_FEED} GROUP BY ALL
"""

_HOURLY_COUNTS = f"""
SELECT date_trunc('hour', pickup_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, borough,
    count(DISTINCT [ride_id, vendor_id]) AS rides
FROM {{changes}} JOIN taxi_zones ON {PICKUP_ZONE_JOIN_CONDITION}
WHERE {VALID_TRIP_CONDITION} AND epoch_us(created_on) - epoch_us(pickup_time) BETWEEN 0 AND 72 * 3600000000
GROUP BY ALL
"""

STREAM_BOROUGH_HOURLY = _HOURLY_COUNTS.format(changes="trip_feed")

HOURLY_COUNTS_AFTER_WITHDRAWAL = f"""
SELECT earlier.hour_start, earlier.borough,
    earlier.rides AS rides_before, coalesce(later.rides, 0) AS rides_after
FROM ({STREAM_BOROUGH_HOURLY}) earlier
LEFT JOIN ({_HOURLY_COUNTS.format(changes=REMAINING_FILES)}) later
    ON earlier.hour_start = later.hour_start AND earlier.borough IS NOT DISTINCT FROM later.borough
WHERE earlier.rides IS DISTINCT FROM later.rides
"""

STREAM_DROP_RESENT_ROWS = f"""
SELECT * FROM trip_feed
QUALIFY row_number() OVER (PARTITION BY {", ".join(TRIP.names)} ORDER BY created_on, file_name) = 1
"""

STREAM_CAB_SHIFTS = f"""
WITH pickups AS (
    SELECT DISTINCT cab_number, pickup_time FROM trip_feed
    WHERE {VALID_TRIP_CONDITION} AND pickup_time IS NOT NULL AND cab_number <> ''
), pauses AS (
    SELECT *, epoch_us(pickup_time) - epoch_us(
        lag(pickup_time) OVER (PARTITION BY cab_number ORDER BY pickup_time)) AS pause
    FROM pickups
), numbered AS (
    SELECT *, count(*) FILTER (pause > 2 * 3600000000)
        OVER (PARTITION BY cab_number ORDER BY pickup_time) AS shift
    FROM pauses
)
SELECT cab_number, min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup,
    count(*) AS pickups
FROM numbered GROUP BY cab_number, shift
"""
