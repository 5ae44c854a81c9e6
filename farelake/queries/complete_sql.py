"""DuckDB SQL equivalents of the queries in :mod:`farelake.queries.complete`."""

from farelake.queries.shared_sql import (
    DATE_PARTS,
    FACT_COLUMNS,
    FEBRUARY,
    PICKUP_DATE,
    TOTAL_AGGREGATES,
    VALID_TRIP_CONDITION,
)

GOLD_BY_LOCATION = f"""
SELECT pickup_location_id, drop_location_id, {TOTAL_AGGREGATES} FROM taxi_trips WHERE {VALID_TRIP_CONDITION} GROUP BY ALL
"""

GOLD_BY_DATE = f"SELECT {DATE_PARTS}, {TOTAL_AGGREGATES} FROM taxi_trips WHERE {VALID_TRIP_CONDITION} GROUP BY ALL"

COMPLETE_REFRESH = f"""
SELECT gold_table, pickup_location_id, drop_location_id, pickup_year, pickup_month, pickup_day,
    total_rides, total_distance, total_amount
FROM (
    SELECT 'location' AS gold_table, * FROM ({GOLD_BY_LOCATION})
    UNION ALL BY NAME SELECT 'date' AS gold_table, * FROM ({GOLD_BY_DATE})
)
"""

ZONES_REFRESH = (
    "SELECT location_id, zone_name, borough FROM taxi_zones WHERE location_id > 0"
)

# Omits created_on, which is the wall-clock time of the load.
SILVER_TRIPS = f"SELECT ride_id, vendor_id, {FACT_COLUMNS}, {DATE_PARTS} FROM taxi_trips WHERE {VALID_TRIP_CONDITION}"

COMPLETE_RERUN = " UNION ALL ".join(
    f"""
    SELECT {run_number} AS run_number, count(*) AS bronze_rows, count(*) FILTER {VALID_TRIP_CONDITION} AS silver_rows,
        count(DISTINCT [pickup_location_id, drop_location_id]) FILTER {VALID_TRIP_CONDITION} AS location_rows,
        count(DISTINCT [{PICKUP_DATE}]) FILTER {VALID_TRIP_CONDITION} AS date_rows,
        sum(total_amount) FILTER {VALID_TRIP_CONDITION} AS total_amount
    FROM taxi_trips WHERE {landed_condition}
    """
    for run_number, landed_condition in (
        (1, f"pickup_time < {FEBRUARY}"),
        (2, "true"),
        (3, "true"),
    )
)

PARTITION_PRUNED_READ = f"""
SELECT pickup_location_id, {PICKUP_DATE} AS pickup_date, {TOTAL_AGGREGATES}
FROM taxi_trips
WHERE {VALID_TRIP_CONDITION} AND pickup_location_id IN (
    SELECT location_id FROM taxi_zones WHERE location_id > 0 AND borough = 'Brindlequay')
GROUP BY ALL
"""

DATASET_LOCATIONS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS dataset_name, '{subdir}' AS table_location, count(*) AS rows_by_name,
        count(*) AS rows_at_location
    FROM {row_source}
    """
    for name, subdir, row_source in (
        ("bronze_complete", "raw/trips", "taxi_trips"),
        (
            "silver_complete",
            "checked/trips",
            f"taxi_trips WHERE {VALID_TRIP_CONDITION}",
        ),
        ("gold_by_location", "marts/routes", f"({GOLD_BY_LOCATION})"),
        ("gold_by_date", "finance/daily", f"({GOLD_BY_DATE})"),
    )
)
