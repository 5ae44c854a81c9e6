"""DuckDB reference queries for the exact results of :mod:`farelake.queries.analytics`."""

from farelake.queries.shared_sql import (
    CURRENT_FEED,
    DATE_PARTS,
    TOTAL_AGGREGATES,
    VALID_TRIP_CONDITION,
)

BOROUGH_FLOW_SUMMARY = f"""
SELECT origin.borough AS pickup_borough, destination.borough AS drop_borough, {TOTAL_AGGREGATES}
FROM taxi_trips
JOIN taxi_zones origin ON origin.location_id = pickup_location_id
JOIN taxi_zones destination ON destination.location_id = drop_location_id
WHERE {VALID_TRIP_CONDITION} AND origin.location_id > 0 AND destination.location_id > 0
GROUP BY ALL
"""

VENDOR_CALENDAR_ROLLUP = f"""
SELECT CASE grouping(vendor_id, pickup_year, pickup_month, pickup_day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 7 THEN 'vendor' ELSE 'all'
    END AS rollup_level,
    vendor_id, pickup_year, pickup_month, pickup_day, {TOTAL_AGGREGATES}
FROM (SELECT *, {DATE_PARTS} FROM {CURRENT_FEED})
GROUP BY ROLLUP (vendor_id, pickup_year, pickup_month, pickup_day) HAVING total_rides > 0
"""

TOP_ROUTES_BY_MONTH = f"""
SELECT pickup_year, pickup_month, pickup_location_id,
    (row_number() OVER (origin ORDER BY count(*) DESC, drop_location_id))::INT AS route_rank,
    drop_location_id, count(*) AS total_rides, sum(total_amount) AS total_amount,
    count(*) / sum(count(*)) OVER origin AS ride_share
FROM (SELECT *, {DATE_PARTS} FROM taxi_trips)
WHERE {VALID_TRIP_CONDITION} AND pickup_time IS NOT NULL
    AND pickup_location_id IS NOT NULL AND drop_location_id IS NOT NULL
GROUP BY pickup_year, pickup_month, pickup_location_id, drop_location_id
WINDOW origin AS (PARTITION BY pickup_year, pickup_month, pickup_location_id)
QUALIFY route_rank <= 3
"""

ZONE_FLOW_RANK = f"""
WITH RECURSIVE links AS (
    SELECT pickup_location_id AS origin, drop_location_id AS destination,
        count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS share
    FROM taxi_trips WHERE {VALID_TRIP_CONDITION} AND pickup_location_id > 0 AND drop_location_id > 0
    GROUP BY pickup_location_id, drop_location_id
), walk AS (
    SELECT 0 AS step, location_id, 1::DOUBLE / count(*) OVER () AS score
    FROM (SELECT DISTINCT unnest([origin, destination]) AS location_id FROM links)
    UNION ALL
    SELECT step + 1, location_id, 0.85 * coalesce(received, 0) + (0.15 + 0.85 * sum(
        CASE WHEN location_id IN (SELECT origin FROM links) THEN 0 ELSE score END) OVER ()
    ) / count(*) OVER ()
    FROM walk LEFT JOIN (
        SELECT destination, sum(score * share) AS received
        FROM walk JOIN links ON origin = location_id GROUP BY destination
    ) ON destination = location_id
    WHERE step < 20
)
SELECT location_id, score AS flow_score FROM walk WHERE step = 20
"""

CAB_DRIVER_FLEETS = """
WITH RECURSIVE driven AS (
    SELECT DISTINCT cab_number AS cab, driver_license_number AS licence FROM taxi_trips
    WHERE cab_number <> '' AND driver_license_number <> ''
), reached AS (
    SELECT cab AS origin, cab FROM driven
    UNION
    SELECT origin, other.cab
    FROM reached JOIN driven own USING (cab) JOIN driven other ON other.licence = own.licence
    WHERE other.cab > origin
), members AS (
    SELECT cab, min(origin) AS fleet_id FROM reached GROUP BY cab
), fleets AS (
    SELECT fleet_id, count(DISTINCT cab) AS fleet_cabs, count(DISTINCT licence) AS fleet_drivers
    FROM members JOIN driven USING (cab) GROUP BY fleet_id
)
SELECT cab AS cab_number, fleet_id, fleet_cabs, fleet_drivers
FROM members JOIN fleets USING (fleet_id)
"""
