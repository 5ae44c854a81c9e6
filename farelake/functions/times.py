"""Extract UTC date and time parts from timestamps.

Spark's ``year`` and ``to_date`` depend on the session time zone. These functions use epoch time
instead, so a ride has the same date regardless of which session writes or reads it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date_sql(column: str) -> str:
    """Return a SQL expression for the UTC date, for generated columns and view definitions."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({column}) / {SECONDS_PER_DAY}) AS INT))"


def utc_date(column: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.expr(utc_date_sql(column))


def utc_hour(column: str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(_epoch_hours(column), F.lit(24)).cast("int")


def utc_hour_start(column: str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(_epoch_hours(column) * SECONDS_PER_HOUR)


def epoch_seconds(column: str) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return F.unix_micros(column) / MICROS_PER_SECOND


def _epoch_hours(column: str) -> Column:
    return F.floor(F.unix_seconds(column) / SECONDS_PER_HOUR)
