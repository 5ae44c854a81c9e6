"""Expected results of :mod:`farelake.queries.incremental`, as DuckDB SQL."""

from farelake.queries.shared_sql import (
    CURRENT_FEED,
    DATE_PARTS,
    FACT_COLUMNS,
    FEBRUARY,
    JANUARY,
    PICKUP_DATE,
    PICKUP_ZONE_JOIN_CONDITION,
    SILVER_COLUMNS,
    TOTAL_AGGREGATES,
    VALID_TRIP_CONDITION,
    current_rides,
    zone_summary,
)
from farelake.schemas import RIDE_FACTS

_BEFORE_AFTER_AGGREGATES = """
    count(*) FILTER (NOT is_after) AS rides_before, count(*) FILTER (is_after) AS rides_after,
    coalesce(sum(total_amount) FILTER (NOT is_after), 0) AS amount_before,
    coalesce(sum(total_amount) FILTER (is_after), 0) AS amount_after
"""

CHECKED_TRIPS_VIEW = (
    f"SELECT {SILVER_COLUMNS} FROM trip_feed WHERE {VALID_TRIP_CONDITION}"
)

SILVER_TRIPS_UPSERT = f"SELECT {SILVER_COLUMNS} FROM {CURRENT_FEED}"

UPSERT_OUT_OF_ORDER = " UNION ALL ".join(
    f"""
    SELECT {delivery_number} AS delivery_number, pickup_location_id, {TOTAL_AGGREGATES}
    FROM {current_rides("trip_feed", f"{VALID_TRIP_CONDITION} AND {delivery_filter}")} GROUP BY pickup_location_id
    """
    for delivery_number, delivery_filter in (
        (1, f"created_on >= {JANUARY} AND created_on < {FEBRUARY}"),
        (2, f"created_on >= {JANUARY}"),
        (3, "true"),
        (4, "true"),
    )
)

GOLD_BY_DATE_CURRENT = (
    f"SELECT {DATE_PARTS}, {TOTAL_AGGREGATES} FROM {CURRENT_FEED} GROUP BY ALL"
)

GOLD_BY_ZONE = zone_summary(CURRENT_FEED)

_CHANGED_COLUMN_NAMES = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in RIDE_FACTS
)

SILVER_VERSION_DIFF = f"""
SELECT later.ride_id, later.vendor_id,
    CASE WHEN earlier.ride_id IS NULL THEN 'insert' ELSE 'update' END AS change_kind,
    CASE WHEN change_kind = 'update' THEN concat_ws(',', {_CHANGED_COLUMN_NAMES}) END AS changed_columns,
    earlier.total_amount AS old_amount, later.total_amount AS new_amount
FROM {CURRENT_FEED} later
LEFT JOIN {current_rides("trip_feed", f"{VALID_TRIP_CONDITION} AND created_on < {FEBRUARY}")} earlier
    ON earlier.ride_id = later.ride_id AND earlier.vendor_id IS NOT DISTINCT FROM later.vendor_id
WHERE changed_columns IS DISTINCT FROM ''
"""

SNAPSHOT_THEN_CHANGES = f"""
SELECT {SILVER_COLUMNS} FROM {current_rides("(FROM taxi_trips UNION ALL BY NAME FROM trip_feed)")}
"""

BACKFILL_MERGE = f"""
WITH merged AS (
    FROM trip_feed UNION ALL
    FROM trip_backfill WHERE file_name NOT IN (
        SELECT file_name FROM trip_backfill WHERE ride_id IS NULL OR ride_id <= 0)
)
SELECT {PICKUP_DATE} AS pickup_date, {_BEFORE_AFTER_AGGREGATES}
FROM (
    SELECT *, false AS is_after FROM {CURRENT_FEED}
    UNION ALL SELECT *, true FROM {current_rides("merged")}
)
GROUP BY ALL
"""

ZONE_REVISION_RESTATEMENT = f"""
SELECT zone_name, borough, {_BEFORE_AFTER_AGGREGATES}
FROM {CURRENT_FEED}
JOIN (
    SELECT *, false AS is_after FROM taxi_zones UNION ALL SELECT *, true FROM taxi_zones_revised
) ON {PICKUP_ZONE_JOIN_CONDITION}
GROUP BY ALL
"""

INCREMENTAL_FULL_REBUILD = f"""
SELECT {DATE_PARTS}, {TOTAL_AGGREGATES}
FROM {current_rides("trip_feed", "total_amount > 0 AND trip_distance >= 0")} GROUP BY ALL
"""

SILVER_APPLY_VOIDS = f"""
SELECT {SILVER_COLUMNS} FROM {CURRENT_FEED} ride
WHERE NOT EXISTS (
    FROM trip_feed void
    WHERE void.total_amount < 0 AND void.created_on >= ride.created_on
        AND void.ride_id = ride.ride_id AND void.vendor_id IS NOT DISTINCT FROM ride.vendor_id
)
"""

GOLD_BY_ZONE_AS_OF = f"""
WITH dated AS (
    SELECT *, (SELECT max(valid_from) FROM taxi_zone_editions WHERE valid_from <= pickup_time)
        AS edition
    FROM {CURRENT_FEED}
)
SELECT valid_from, zone_name, borough, {TOTAL_AGGREGATES}
FROM dated JOIN taxi_zone_editions ON valid_from = edition AND {PICKUP_ZONE_JOIN_CONDITION} GROUP BY ALL
"""

REMAINING_FILES = """(
    FROM trip_feed WHERE file_name NOT IN (
        SELECT file_name FROM trip_feed
        WHERE (created_on AT TIME ZONE 'UTC')::DATE BETWEEN '2024-01-15' AND '2024-01-21')
)"""

WITHDRAW_APPLIED_FILES = f"""
WITH earlier AS (SELECT *, (created_on, {FACT_COLUMNS}) AS version FROM {CURRENT_FEED}),
    later AS (SELECT *, (created_on, {FACT_COLUMNS}) AS version FROM {current_rides(REMAINING_FILES)})
SELECT earlier.ride_id, earlier.vendor_id, if(later.ride_id IS NULL, 'removed', 'reverted') outcome,
    earlier.created_on AS old_created_on, earlier.total_amount AS old_amount,
    later.created_on AS new_created_on, later.total_amount AS new_amount
FROM earlier LEFT JOIN later
    ON earlier.ride_id = later.ride_id AND earlier.vendor_id IS NOT DISTINCT FROM later.vendor_id
WHERE earlier.version IS DISTINCT FROM later.version
"""
