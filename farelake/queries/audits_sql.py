"""DuckDB SQL equivalents of the queries in :mod:`farelake.queries.audits`."""

from farelake.queries.shared_sql import (
    CURRENT_FEED,
    FACT_COLUMNS,
    FACT_COLUMNS_DESC,
    PICKUP_DATE,
    PICKUP_ZONE_JOIN_CONDITION,
    TOTAL_AGGREGATES,
    VALID_TRIP_CONDITION,
    current_rides,
)
from farelake.schemas import CHARGES, TRIP

# Each entry is (rule name, column that must be positive, action on violation).
TRIP_RULES = (
    ("Valid_RideId", "ride_id", "fail"),
    ("Valid_TotalAmount", "total_amount", "drop"),
    ("Valid_TripDistance", "trip_distance", "drop"),
)
_RULES_BY_SOURCE = {
    "taxi_trips": TRIP_RULES,
    "trip_backfill": TRIP_RULES,
    "taxi_zones": (("Valid_LocationId", "location_id", "drop"),),
}

EXPECTATION_METRICS = " UNION ALL ".join(f"""
    SELECT '{source}' AS source_name, '{name}' AS rule_name, '{action}' AS rule_action,
        count(*) FILTER ({column} > 0) AS passed, count(*) - passed AS violated
    FROM {source}
    """ for source, rules in _RULES_BY_SOURCE.items() for name, column, action in rules)

_VIOLATED_RULE_NAMES = ", ".join(
    f"CASE WHEN ({column} > 0) IS NOT TRUE THEN '{name}' END"
    for name, column, _ in TRIP_RULES
)

QUARANTINE_BAD_TRIPS = f"""
SELECT *, concat_ws(',', {_VIOLATED_RULE_NAMES}) AS broken_rules, (ride_id > 0) IS NOT TRUE AS fails_update
FROM trip_backfill WHERE broken_rules <> ''
"""

FILE_PROVENANCE_SUMMARY = f"""
SELECT file_name, count(*) AS row_count, count(*) FILTER {VALID_TRIP_CONDITION} AS valid_rows,
    count(DISTINCT [ride_id, vendor_id]) AS ride_keys, min(pickup_time) AS first_pickup,
    max(pickup_time) AS last_pickup, max(created_on) AS ingested_on
FROM trip_feed GROUP BY file_name
"""

PRIMARY_KEY_AUDIT = """
SELECT ride_id, count(*) AS row_count, count(DISTINCT trip) AS distinct_rows,
    count(DISTINCT [vendor_id]) AS vendor_count,
    CASE WHEN distinct_rows = 1 THEN 'copies'
        WHEN distinct_rows = vendor_count THEN 'shared_by_vendors' ELSE 'conflict' END AS finding
FROM taxi_trips trip GROUP BY ride_id HAVING row_count > 1
"""

_MEASURES = {"timestamp": "epoch_us({}) / 1e6", "string": "length({})::DOUBLE"}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT vendor_id, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(measure) AS null_count,
        count(*) FILTER (measure <= 0) AS non_positive_count,
        min(measure) FILTER (isfinite(measure)) AS min_measure,
        max(measure) FILTER (isfinite(measure)) AS max_measure
    FROM (
        SELECT vendor_id,
            {_MEASURES.get(field.dataType.typeName(), "{}::DOUBLE").format(field.name)} AS measure
        FROM taxi_trips
    ) GROUP BY vendor_id
    """ for field in TRIP)

UPSERT_CHANGE_METRICS = f"""
WITH versions AS (
    SELECT *, row({FACT_COLUMNS}) AS facts, count(*) OVER delivered AS copies
    FROM trip_feed WHERE {VALID_TRIP_CONDITION}
    WINDOW delivered AS (PARTITION BY ride_id, vendor_id, created_on)
    QUALIFY row_number() OVER (delivered ORDER BY {FACT_COLUMNS_DESC}) = 1
), compared AS (
    SELECT created_on, copies, row_number() OVER ride = 1 AS is_new,
        facts IS DISTINCT FROM lag(facts) OVER ride AS differs,
        pickup_location_id IS DISTINCT FROM lag(pickup_location_id) OVER ride AS elsewhere
    FROM versions WINDOW ride AS (PARTITION BY ride_id, vendor_id ORDER BY created_on)
)
SELECT created_on, sum(copies)::BIGINT AS valid_rows, count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new AND differs) AS changed,
    count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
    count(*) FILTER (NOT is_new AND elsewhere) AS moved
FROM compared GROUP BY created_on
"""

SEQUENCE_TIE_AUDIT = f"""
SELECT ride_id, vendor_id, created_on, count(*) AS row_count,
    count(DISTINCT row({FACT_COLUMNS})) AS variants,
    min(total_amount) AS min_amount, max(total_amount) AS max_amount,
    created_on = max(created_on) OVER (PARTITION BY ride_id, vendor_id) AS decides_current
FROM trip_feed WHERE {VALID_TRIP_CONDITION} GROUP BY ride_id, vendor_id, created_on QUALIFY variants > 1
"""

STALE_RIDE_AUDIT = f"""
SELECT ride.ride_id, ride.vendor_id, ride.created_on, ride.total_amount, count(*) AS rejected_rows,
    max(rejected.created_on) AS last_rejected_on,
    coalesce(bool_or(rejected.total_amount < 0), false) AS has_refund
FROM {CURRENT_FEED} ride
JOIN (FROM trip_feed WHERE {VALID_TRIP_CONDITION} IS NOT TRUE) rejected
    ON rejected.ride_id = ride.ride_id AND rejected.vendor_id IS NOT DISTINCT FROM ride.vendor_id
    AND rejected.created_on > ride.created_on
GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = f"""
WITH delays AS (
    SELECT vendor_id, ((created_on AT TIME ZONE 'UTC')::DATE - {PICKUP_DATE})::INT AS delay_days,
        created_on = min(created_on) OVER (PARTITION BY ride_id, vendor_id) AS is_first
    FROM trip_feed
), shares AS (
    SELECT *, CASE WHEN delay_days IS NOT NULL THEN cume_dist()
        OVER (PARTITION BY vendor_id, delay_days IS NULL ORDER BY delay_days) END AS arrived_share
    FROM delays
)
SELECT vendor_id, delay_days, count(*) FILTER (is_first) AS first_rows,
    count(*) FILTER (NOT is_first) AS later_rows, arrived_share
FROM shares GROUP BY ALL
"""

UNMATCHED_TRIP_ZONES = f"""
SELECT pickup_location_id,
    CASE WHEN pickup_location_id IS NULL THEN 'no_location'
        WHEN pickup_location_id IN (SELECT location_id FROM taxi_zones) THEN 'zone_rejected'
        ELSE 'zone_missing' END AS reason,
    {TOTAL_AGGREGATES}
FROM {CURRENT_FEED} ANTI JOIN taxi_zones ON {PICKUP_ZONE_JOIN_CONDITION} GROUP BY pickup_location_id
"""

DUPLICATE_ZONE_KEYS = f"""
SELECT *, rides * (zone_rows - 1) AS surplus_rides
FROM (
    SELECT location_id, count(*) AS zone_rows,
        count(DISTINCT [zone_name, borough]) AS distinct_names,
        (SELECT count(*) FROM {CURRENT_FEED} WHERE pickup_location_id = location_id) AS rides
    FROM taxi_zones WHERE location_id > 0 GROUP BY location_id HAVING zone_rows > 1
)
"""

LAYER_RECONCILIATION = f"""
SELECT vendor_id, count(is_valid) AS bronze_rows, count(*) FILTER (NOT is_valid) AS dropped_rows,
    count(*) FILTER (is_valid) - count(matches) AS superseded_rows, count(matches) AS silver_rows,
    count(*) FILTER (matches = 0) AS unmatched_rows,
    coalesce(sum(matches - 1) FILTER (matches > 0), 0)::BIGINT AS surplus_rides,
    coalesce(sum(matches), 0)::BIGINT AS gold_rides
FROM (
    SELECT vendor_id, {VALID_TRIP_CONDITION} IS TRUE AS is_valid FROM trip_feed
    UNION ALL BY NAME
    SELECT vendor_id, (SELECT count(*) FROM taxi_zones WHERE {PICKUP_ZONE_JOIN_CONDITION}) AS matches
    FROM {CURRENT_FEED}
)
GROUP BY vendor_id
"""

COMPLETE_VS_INCREMENTAL = f"""
WITH rides AS (
    SELECT coalesce(whole.vendor_id, newest.vendor_id) AS vendor_id,
        count(whole.ride_id) AS complete_rows,
        CASE WHEN count(newest.ride_id) = 0 THEN 'only_complete'
            WHEN complete_rows = 0 THEN 'only_incremental'
            WHEN bool_and(whole.facts IS NOT DISTINCT FROM newest.facts) THEN 'same'
            ELSE 'different' END AS finding
    FROM (SELECT *, row({FACT_COLUMNS}) AS facts FROM taxi_trips WHERE {VALID_TRIP_CONDITION}) whole
    FULL JOIN (SELECT *, row({FACT_COLUMNS}) AS facts FROM {CURRENT_FEED}) newest
        ON whole.ride_id = newest.ride_id AND whole.vendor_id IS NOT DISTINCT FROM newest.vendor_id
    GROUP BY 1, coalesce(whole.ride_id, newest.ride_id)
)
SELECT vendor_id, finding, count(*) AS ride_keys, sum(complete_rows)::BIGINT AS complete_rows
FROM rides GROUP BY ALL
"""

CHARGE_RECONCILIATION = f"""
SELECT vendor_id, payment_type, finding, count(*) AS total_rides, sum(total_amount) AS total_amount,
    coalesce(sum(gap) FILTER (finding LIKE '%charged'), 0) AS unexplained_amount
FROM (
    SELECT *, total_amount - ({" + ".join(CHARGES)}) AS gap,
        CASE WHEN isfinite(gap) IS NOT TRUE THEN 'unverifiable' WHEN gap > 0.005 THEN 'overcharged'
            WHEN gap < -0.005 THEN 'undercharged' ELSE 'balanced' END AS finding
    FROM taxi_trips WHERE {VALID_TRIP_CONDITION}
)
GROUP BY vendor_id, payment_type, finding
"""

IDENTIFIER_SPELLINGS = r"""
SELECT column_name, spelling, count(*) AS row_count,
    nullif(upper(regexp_replace(regexp_extract(spelling, '\S+'), '\p{Pd}', '-', 'g')), '')
        AS standard_spelling
FROM (UNPIVOT taxi_trips ON cab_number, driver_license_number INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling HAVING spelling IS DISTINCT FROM standard_spelling
"""

_SIGNIFICANTLY_EXCEEDS = "{0} > 2 * {1} AND {0} - {1} > 3 * sqrt({0})".format

DELIVERY_HEALTH = f"""
WITH dated AS (
    SELECT vendor_id AS vendor, (created_on AT TIME ZONE 'UTC')::DATE AS day, {VALID_TRIP_CONDITION} AS is_valid
    FROM trip_feed
), calendar AS (
    SELECT vendor AS vendor_id,
        unnest(generate_series(min(day), (SELECT max(day) FROM dated), INTERVAL 1 DAY))::DATE
            AS intake_date
    FROM dated GROUP BY vendor
), daily AS (
    SELECT vendor_id, intake_date, count(day) AS row_count,
        count(day) FILTER (is_valid IS NOT TRUE) AS rejected_rows
    FROM calendar LEFT JOIN dated ON day = intake_date AND vendor IS NOT DISTINCT FROM vendor_id
    GROUP BY vendor_id, intake_date
)
SELECT today.*, usual_rows,
    CASE WHEN {_SIGNIFICANTLY_EXCEEDS("usual_rows", "row_count")}
            THEN if(row_count = 0, 'missing', 'low_volume')
        WHEN {_SIGNIFICANTLY_EXCEEDS("row_count", "usual_rows")} THEN 'high_volume'
        WHEN {_SIGNIFICANTLY_EXCEEDS("rejected_rows", "(row_count * share)")} THEN 'many_rejects' END AS alert
FROM daily today LEFT JOIN LATERAL (
    SELECT count(*) AS days, median(row_count) AS usual_rows,
        median(rejected_rows / row_count) AS share
    FROM (
        FROM daily
        WHERE vendor_id IS NOT DISTINCT FROM today.vendor_id
            AND intake_date < today.intake_date AND row_count > 0
        ORDER BY intake_date DESC LIMIT 14
    )
) ON days >= 7
"""

RIDE_VERSION_HISTORY = f"""
WITH delivered AS (
    SELECT *, ({FACT_COLUMNS}) AS version FROM trip_feed WHERE {VALID_TRIP_CONDITION}
    QUALIFY row_number() OVER (
        PARTITION BY ride_id, vendor_id, created_on ORDER BY {FACT_COLUMNS_DESC}) = 1
), changed AS (
    SELECT * FROM delivered
    QUALIFY version IS DISTINCT FROM lag(version) OVER (
        PARTITION BY ride_id, vendor_id ORDER BY created_on)
)
SELECT ride_id, vendor_id, (row_number() OVER ride)::INT AS version_number, {FACT_COLUMNS},
    created_on AS valid_from, lead(created_on) OVER ride AS valid_to
FROM changed WINDOW ride AS (PARTITION BY ride_id, vendor_id ORDER BY created_on)
"""

_PROPOSED_CONDITION = "total_amount > 0 AND total_amount <= 1000 AND trip_distance >= 0"
_RIDE_VERSION = f"[ride_id, vendor_id] AS ride, vendor_id, total_amount, ({FACT_COLUMNS}) AS version"

RULE_CHANGE_IMPACT = f"""
SELECT coalesce(present.vendor_id, proposed.vendor_id) AS vendor_id,
    CASE WHEN present.ride IS NULL THEN 'added' WHEN proposed.ride IS NULL THEN 'removed'
        WHEN present.version IS DISTINCT FROM proposed.version THEN 'replaced'
        ELSE 'unchanged' END AS effect,
    count(*) AS rides, coalesce(sum(present.total_amount), 0) AS amount_before,
    coalesce(sum(proposed.total_amount), 0) AS amount_after
FROM (SELECT {_RIDE_VERSION} FROM {CURRENT_FEED}) present
FULL JOIN (SELECT {_RIDE_VERSION} FROM {current_rides("trip_feed", _PROPOSED_CONDITION)}) proposed
    ON present.ride IS NOT DISTINCT FROM proposed.ride
GROUP BY ALL
"""
