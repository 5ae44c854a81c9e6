"""DuckDB SQL equivalents of the queries in :mod:`farelake.queries.catalog`."""

from farelake.queries.complete_sql import GOLD_BY_DATE, GOLD_BY_LOCATION
from farelake.queries.shared_sql import (
    CSV_BRONZE,
    FEBRUARY,
    PICKUP_DATE,
    VALID_TRIP_CONDITION,
    current_rides,
    zone_summary,
)

_ROW_SOURCE_BY_DATASET = {
    "taxi_trips": "taxi_trips",
    "bronze_complete": "taxi_trips",
    "silver_complete": f"taxi_trips WHERE {VALID_TRIP_CONDITION}",
    "gold_by_location": f"({GOLD_BY_LOCATION})",
    "gold_by_date": f"({GOLD_BY_DATE})",
    "taxi_zones": "taxi_zones",
    "zones_bronze": "taxi_zones",
    "zones_silver": "taxi_zones WHERE location_id > 0",
    "trip_csv_files": "bronze",
    "bronze_incremental": "bronze",
    "view_incremental": f"bronze WHERE {VALID_TRIP_CONDITION}",
    "silver_incremental": "silver",
    "gold_by_date_current": f"(SELECT DISTINCT {PICKUP_DATE} FROM silver)",
    "gold_by_zone": f"({zone_summary('silver')})",
}

_ROW_COUNTS = f"""
WITH bronze AS MATERIALIZED {CSV_BRONZE}, silver AS MATERIALIZED {current_rides("bronze")}
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS dataset_name, count(*) AS row_count FROM {row_source}"
    for name, row_source in _ROW_SOURCE_BY_DATASET.items()
)

# Omits run_order because the dependency graph has multiple valid topological orders.
DATASET_ROW_COUNTS = f"""
SELECT * FROM ({_ROW_COUNTS})
WHERE dataset_name NOT IN ('taxi_trips', 'taxi_zones', 'trip_csv_files')
"""

DATASET_LINEAGE = f"""
SELECT source_name, target_name,
    CASE WHEN source_name = 'trip_csv_files' OR source_name LIKE '%incremental'
        THEN 'incremental' ELSE 'complete' END AS source_mode,
    CASE WHEN target_name LIKE '%incremental' THEN 'incremental' ELSE 'complete' END AS target_mode,
    target_name IN ('zones_silver', 'view_incremental') AS target_is_view,
    row_count AS source_rows
FROM (VALUES
    ('taxi_trips', 'bronze_complete'), ('bronze_complete', 'silver_complete'),
    ('silver_complete', 'gold_by_location'), ('silver_complete', 'gold_by_date'),
    ('taxi_zones', 'zones_bronze'), ('zones_bronze', 'zones_silver'),
    ('zones_silver', 'gold_by_zone'), ('trip_csv_files', 'bronze_incremental'),
    ('bronze_incremental', 'view_incremental'), ('view_incremental', 'silver_incremental'),
    ('silver_incremental', 'gold_by_date_current'), ('silver_incremental', 'gold_by_zone')
) links(source_name, target_name)
JOIN ({_ROW_COUNTS}) ON dataset_name = source_name
"""

# Omits committed_at, which is the wall-clock time of each write.
TABLE_VERSIONS = f"""
WITH trips AS (
    SELECT count(*) FILTER (pickup_time < {FEBRUARY}) AS early, count(*) AS total FROM taxi_trips
), feed AS (
    SELECT count(*) FILTER (created_on < {FEBRUARY}) AS early, count(*) AS total FROM trip_feed
), checked AS (
    SELECT count(*) FILTER (created_on < {FEBRUARY}) AS early, count(*) AS total,
        count(DISTINCT [ride_id, vendor_id]) FILTER (created_on < {FEBRUARY}) AS early_rides,
        count(DISTINCT [ride_id, vendor_id]) AS rides
    FROM trip_feed WHERE {VALID_TRIP_CONDITION}
)
SELECT 'bronze_complete' AS dataset_name, 0::BIGINT AS table_version, 'overwrite' AS write_kind,
    early AS input_rows, early AS table_rows FROM trips
UNION ALL SELECT 'bronze_complete', 1, 'overwrite', total, total FROM trips
UNION ALL SELECT 'bronze_incremental', 0, 'append', early, early FROM feed
UNION ALL SELECT 'bronze_incremental', 1, 'append', total - early, total FROM feed
UNION ALL SELECT 'silver_incremental', 0, 'merge', early, early_rides FROM checked
UNION ALL SELECT 'silver_incremental', 1, 'merge', total - early, rides FROM checked
"""

READ_WRITE_MODES = f"""
WITH feed AS (
    SELECT count(*) FILTER (created_on < {FEBRUARY}) AS early, count(*) AS total FROM trip_feed
)
SELECT 'complete' AS source_mode, 'complete' AS target_mode, 'overwrite' AS outcome,
    early AS first_written, total AS second_written, total AS target_rows FROM feed
UNION ALL SELECT 'incremental', 'complete', 'overwrite', early, total, total FROM feed
UNION ALL SELECT 'incremental', 'incremental', 'append', early, total - early, total FROM feed
UNION ALL SELECT 'complete', 'incremental', 'refused', NULL, NULL, NULL
"""
