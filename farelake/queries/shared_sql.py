"""Shared DuckDB SQL fragments for building expected query results.

The statements assume that updates succeed, that is, the data contains no invalid ride id.
"""

from __future__ import annotations

from farelake.schemas import RIDE_FACTS, TRIP

VALID_TRIP_CONDITION = "(total_amount > 0 AND trip_distance > 0)"
FACT_COLUMNS = ", ".join(RIDE_FACTS)
JANUARY = "TIMESTAMPTZ '2024-01-01 00:00:00+00'"
FEBRUARY = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"
PICKUP_DATE = "(pickup_time AT TIME ZONE 'UTC')::DATE"
DATE_PARTS = (
    f"year({PICKUP_DATE})::INT AS pickup_year, month({PICKUP_DATE})::INT AS pickup_month, "
    f"day({PICKUP_DATE})::INT AS pickup_day"
)
TOTAL_AGGREGATES = (
    "count(*) AS total_rides, sum(trip_distance) AS total_distance, "
    "sum(total_amount) AS total_amount"
)
SILVER_COLUMNS = f"ride_id, vendor_id, {FACT_COLUMNS}, created_on, {DATE_PARTS}"
FACT_COLUMNS_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in RIDE_FACTS)
PICKUP_ZONE_JOIN_CONDITION = "location_id > 0 AND location_id = pickup_location_id"


def current_rides(changes: str, valid_condition: str = VALID_TRIP_CONDITION) -> str:
    """Build a subquery for the latest valid version of each ride in ``changes``."""
    return f"""(
        SELECT * FROM {changes} WHERE {valid_condition}
        QUALIFY row_number() OVER (
            PARTITION BY ride_id, vendor_id
            ORDER BY created_on DESC NULLS LAST, {FACT_COLUMNS_DESC}) = 1
    )"""


def zone_summary(rides: str, zones: str = "taxi_zones") -> str:
    """Build a query that aggregates ``rides`` by zone name and borough."""
    return f"""
        SELECT zone_name, borough, {TOTAL_AGGREGATES} FROM {rides} JOIN {zones} ON {PICKUP_ZONE_JOIN_CONDITION} GROUP BY ALL
    """


def parsed_cell(cell: str, type_name: str) -> str:
    """Build an expression that casts a CSV cell to the named Spark type, or null if invalid."""
    trimmed = f"trim({cell}, ' ')"
    if type_name == "string":
        return f"nullif({cell}, '')"
    if type_name == "timestamp":
        pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?"
        value = f"try_cast(rtrim({trimmed}, 'Z') AS TIMESTAMP) AT TIME ZONE 'UTC'"
    elif type_name == "double":
        pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
        value = f"try_cast({trimmed} AS DOUBLE)"
    else:
        pattern = r"[+-]?\d+(\.0+)?"
        value = f"try_cast(split_part({trimmed}, '.', 1) AS {type_name})"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {value} END"


def named_cell(column: str) -> str:
    """Build an expression that looks up a trip column's cell in a row of :data:`CSV_LINES`."""
    return f"cells[list_position(header, '{column.replace('_', '')}')]"


CURRENT_FEED = current_rides("trip_feed")

# One row per non-blank line, with its cells and file header; place = 1 is the header line.
CSV_LINES = r"""(
    WITH numbered AS (
        SELECT file_name, landed_at, unnest(lines) AS line,
            generate_subscripts(lines, 1) AS line_number
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM trip_csv_files)
    ), split AS (
        SELECT file_name, landed_at, line_number, [
            CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS cells
        FROM numbered WHERE trim(line, ' ') <> ''
    ), headed AS (
        SELECT *, row_number() OVER in_file AS place, first_value(cells) OVER in_file AS names
        FROM split WINDOW in_file AS (PARTITION BY file_name ORDER BY line_number)
    )
    SELECT *, [lower(translate(name, ' _', '')) FOR name IN names] AS header FROM headed
)"""

TYPED_CELLS = ",\n".join(
    f"{parsed_cell(named_cell(field.name), field.dataType.simpleString())} AS {field.name}"
    for field in TRIP
)

CSV_BRONZE = f"""(
    SELECT {TYPED_CELLS}, file_name, landed_at AS created_on FROM {CSV_LINES} WHERE place > 1
)"""
