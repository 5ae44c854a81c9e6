"""Expected results of :mod:`farelake.queries.recovery`, as DuckDB SQL."""

from farelake.queries.shared_sql import (
    CSV_BRONZE,
    FEBRUARY,
    JANUARY,
    SILVER_COLUMNS,
    VALID_TRIP_CONDITION,
    current_rides,
    zone_summary,
)

_BAD_RIDE_ID = "(ride_id IS NULL OR ride_id <= 0)"

_REFRESH_INPUTS = " UNION ALL ".join(
    f"""
    SELECT {run_number} AS run_number, count(*) AS input_rows,
        count(*) FILTER {_BAD_RIDE_ID} AS violations, count(*) FILTER {VALID_TRIP_CONDITION} AS valid_rows
    FROM trip_backfill WHERE {input_filter}
    """
    for run_number, input_filter in (
        (1, f"created_on < {JANUARY}"),
        (2, "true"),
        (
            3,
            f"file_name NOT IN (SELECT file_name FROM trip_backfill WHERE {_BAD_RIDE_ID})",
        ),
    )
)

FAILED_REFRESH_KEEPS_VERSION = f"""
SELECT run_number, CASE WHEN violations > 0 THEN 'failed' ELSE 'published' END AS run_status,
    input_rows, violations,
    coalesce(last_value(CASE WHEN violations = 0 THEN valid_rows END IGNORE NULLS)
        OVER (ORDER BY run_number), 0) AS silver_rows,
    silver_rows AS gold_rides
FROM ({_REFRESH_INPUTS})
"""

FAILED_STREAM_RESUME = f"""
SELECT {SILVER_COLUMNS} FROM {current_rides("trip_backfill", f"{VALID_TRIP_CONDITION} AND ride_id > 0")}
"""

RESTART_AFTER_CRASH = f"""
WITH bronze AS MATERIALIZED {CSV_BRONZE}
SELECT vendor_id, count(*) FILTER (NOT in_silver) AS bronze_rows,
    count(*) FILTER (in_silver) AS silver_rows, sum(total_amount) FILTER (in_silver) AS total_amount
FROM (
    SELECT *, false AS in_silver FROM bronze UNION ALL SELECT *, true FROM {current_rides("bronze")}
)
GROUP BY vendor_id
"""

# File counts are omitted because they depend on how Spark splits the work.
COMPACTED_ROW_COUNTS = f"""
SELECT vendor_id, count(*) FILTER (created_on < {FEBRUARY}) AS compacted_rows,
    count(*) AS bronze_rows, count(*) AS streamed_rows
FROM trip_feed GROUP BY vendor_id
"""

_EARLY_FILES = f"(FROM bronze WHERE created_on < {FEBRUARY})"

CONTINUOUS_RETRY = f"WITH bronze AS MATERIALIZED {CSV_BRONZE}" + " UNION ALL ".join(
    f"""
    SELECT {stage_number} AS stage_number,
        if(EXISTS (FROM bronze WHERE {VALID_TRIP_CONDITION} AND {input_filter}), {failures}, 0) AS failed_attempts,
        (SELECT count(*) FROM {current_rides(applied_changes)}) AS silver_rows,
        coalesce(sum(total_rides), 0)::BIGINT AS gold_rides,
        coalesce(sum(total_amount), 0) AS total_amount
    FROM ({zone_summary(current_rides(applied_changes))})
    """
    for stage_number, input_filter, failures, applied_changes in (
        (1, f"created_on < {FEBRUARY}", 2, _EARLY_FILES),
        (2, f"created_on >= {FEBRUARY}", 3, _EARLY_FILES),
        (3, "false", 0, "bronze"),
    )
)
