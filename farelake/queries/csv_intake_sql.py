"""DuckDB SQL equivalents of the queries in :mod:`farelake.queries.csv_intake`."""

from farelake.queries.shared_sql import (
    CSV_BRONZE,
    CSV_LINES,
    DATE_PARTS,
    FACT_COLUMNS,
    FEBRUARY,
    JANUARY,
    TOTAL_AGGREGATES,
    TYPED_CELLS,
    current_rides,
    named_cell,
    parsed_cell,
    zone_summary,
)
from farelake.schemas import TRIP

# Omits the path and modification time, which depend on where and when the files are landed.
LANDED_FILE_SIZES = (
    "SELECT file_name, strlen(csv_text) AS size_bytes FROM trip_csv_files"
)

BRONZE_CSV_INGEST = f"SELECT * FROM {CSV_BRONZE}"

TRIGGERED_INGEST_RUNS = f"""
WITH lines AS (
    SELECT file_name, CASE WHEN landed_at < {FEBRUARY} THEN 1 ELSE 3 END AS run_number
    FROM {CSV_LINES} WHERE place > 1
)
SELECT run_number, count(DISTINCT file_name) AS new_files, count(file_name) AS new_rows,
    (sum(count(file_name)) OVER (ORDER BY run_number))::BIGINT AS bronze_rows
FROM (VALUES (1), (2), (3)) runs(run_number) LEFT JOIN lines USING (run_number)
GROUP BY run_number
"""

INCREMENTAL_REFRESH = f"""
WITH silver AS MATERIALIZED {current_rides(CSV_BRONZE)}
SELECT gold_table, pickup_year, pickup_month, pickup_day, zone_name, borough,
    total_rides, total_distance, total_amount
FROM (
    SELECT 'date' AS gold_table, {DATE_PARTS}, {TOTAL_AGGREGATES} FROM silver GROUP BY ALL
    UNION ALL BY NAME SELECT 'zone' AS gold_table, * FROM ({zone_summary("silver")})
)
"""

CONTINUOUS_REFRESH = zone_summary(current_rides(CSV_BRONZE))

CSV_BAD_CELLS = f"WITH lines AS MATERIALIZED {CSV_LINES}" + " UNION ALL ".join(f"""
    SELECT file_name, line_number, '{field.name}' AS column_name,
        {named_cell(field.name)} AS raw_text
    FROM lines
    WHERE place > 1 AND trim(raw_text, ' ') <> ''
        AND {parsed_cell("raw_text", field.dataType.simpleString())} IS NULL
    """ for field in TRIP)

CSV_FILE_VALIDATION = f"""
WITH files AS (
    SELECT file_name, count(*) - 1 AS data_lines, len(any_value(header)) AS width,
        len(list_intersect(any_value(header), {[name.replace("_", "") for name in TRIP.names]}))
            AS known,
        count(*) FILTER (len(cells) <> len(header)) AS ragged
    FROM {CSV_LINES} GROUP BY file_name
), bad AS (
    SELECT file_name, count(*) AS cells FROM ({CSV_BAD_CELLS}) GROUP BY file_name
)
SELECT file_name, coalesce(data_lines, 0) AS data_lines,
    (19 - coalesce(known, 0))::INT AS missing_columns,
    coalesce(width - known, 0)::INT AS extra_columns,
    coalesce(ragged, 0) AS ragged_lines, coalesce(bad.cells, 0) AS bad_cells,
    missing_columns + extra_columns + ragged_lines + bad_cells = 0 AS accepted
FROM trip_csv_files LEFT JOIN files USING (file_name) LEFT JOIN bad USING (file_name)
"""

_NARROWEST_TYPE = """
    CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_time) THEN 'timestamp'
        ELSE 'string' END
"""

_CELL_TYPE_CTES = f"""
named AS (
    SELECT file_name, landed_at, column_name, cells[list_position(header, column_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM {CSV_LINES} WHERE place > 1)
), fits AS (
    SELECT file_name, landed_at, column_name,
        cell NOT LIKE '%.%' AND {parsed_cell("cell", "int")} IS NOT NULL AS is_int,
        cell NOT LIKE '%.%' AND {parsed_cell("cell", "bigint")} IS NOT NULL AS is_bigint,
        {parsed_cell("cell", "double")} IS NOT NULL AS is_double,
        {parsed_cell("cell", "timestamp")} IS NOT NULL AS is_time
    FROM named WHERE trim(cell, ' ') <> ''
)"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_CELL_TYPE_CTES}, per_file AS (
    SELECT column_name, {_NARROWEST_TYPE} AS inferred_type FROM fits GROUP BY column_name, file_name
), merged AS (
    SELECT column_name, {_NARROWEST_TYPE} AS merged_type FROM fits GROUP BY column_name
)
SELECT column_name, inferred_type, count(*) AS file_count, merged_type
FROM per_file JOIN merged USING (column_name) GROUP BY ALL
"""

RESENT_CSV_FILES = f"""
SELECT file_name, landed_at, first_value(file_name) OVER same_text AS first_file_name,
    first_value(landed_at) OVER same_text AS first_landed_at
FROM trip_csv_files WHERE file_name IN (SELECT file_name FROM {CSV_LINES} WHERE place > 1)
WINDOW same_text AS (PARTITION BY csv_text ORDER BY landed_at, file_name)
QUALIFY row_number() OVER same_text > 1
"""

CSV_SCHEMA_DRIFT = f"""
WITH {_CELL_TYPE_CTES}, pinned AS (
    SELECT column_name, {_NARROWEST_TYPE} AS stored_type FROM fits
    WHERE landed_at = (SELECT min(landed_at) FROM trip_csv_files) GROUP BY column_name
), later AS (
    SELECT file_name, header FROM {CSV_LINES}
    WHERE place = 1 AND landed_at > (SELECT min(landed_at) FROM trip_csv_files)
), compared AS (
    SELECT file_name, header, unnest(header) AS column_name FROM later
    UNION SELECT file_name, header, column_name FROM later, pinned
), found AS (
    SELECT file_name, column_name, {_NARROWEST_TYPE} AS found_type FROM fits GROUP BY ALL
)
SELECT file_name, column_name,
    CASE WHEN stored_type IS NULL THEN 'added'
        WHEN NOT list_contains(header, column_name) THEN 'missing'
        WHEN stored_type NOT IN ('string', found_type) AND found_type || '>' || stored_type
            NOT IN ('int>bigint', 'int>double', 'bigint>double') THEN 'retyped' END AS drift_kind,
    stored_type, found_type
FROM compared LEFT JOIN pinned USING (column_name) LEFT JOIN found USING (file_name, column_name)
WHERE drift_kind IS NOT NULL
"""

BRONZE_SCHEMA_EVOLUTION = f"""
SELECT dataset_name, {TYPED_CELLS}, file_name, landed_at AS created_on,
    CASE WHEN dataset_name = 'bronze' AND landed_at >= {FEBRUARY}
        THEN {parsed_cell(named_cell("booking_fee"), "double")} END AS booking_fee
FROM {CSV_LINES}, (VALUES ('bronze'), ('downstream')) datasets(dataset_name) WHERE place > 1
"""

_CHANGES_BY_RUN = f"""(
    SELECT * REPLACE (if(created_on >= {JANUARY} AND created_on < {FEBRUARY}, 2, 1) AS created_on)
    FROM {CSV_BRONZE}
)"""

# Omits the ingestion time, which is the wall-clock time of the run.
RIDES_BY_INTAKE_RUN = f"""
SELECT ride_id, vendor_id, {FACT_COLUMNS}, created_on AS intake_run FROM {current_rides(_CHANGES_BY_RUN)}
"""
