"""Tests for conforming a DataFrame to a declared schema."""

import pytest
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from farelake.operators.conform import SchemaMismatch, conform, generated_field
from tests.building import utc
from tests.comparing import assert_rows_equal

SCHEMA = StructType(
    [
        StructField("ride_id", IntegerType(), metadata={"comment": "key"}),
        generated_field("twice", IntegerType(), "ride_id * 2"),
        StructField("cab", StringType()),
    ]
)


def test_columns_resolve_by_normalised_name_in_any_order(spark):
    conformed_df = conform(spark.sql("SELECT 'x' AS CAB, '21' AS RideId"), SCHEMA)
    assert conformed_df.dtypes == [
        ("ride_id", "int"),
        ("twice", "int"),
        ("cab", "string"),
    ]
    assert conformed_df.schema["ride_id"].metadata == {"comment": "key"}
    assert_rows_equal(conformed_df, [(21, 42, "x")])


def test_generated_columns_are_computed_even_if_supplied(spark):
    assert_rows_equal(
        conform(spark.sql("SELECT 1 ride_id, 99 twice, NULL cab"), SCHEMA),
        [(1, 2, None)],
    )


@pytest.mark.parametrize(
    ("columns", "culprit"),
    [
        ("1 ride_id", "cab"),
        ("1 ride_id, 'x' cab, 2 `odd.fee`", "odd.fee"),
        ("1 ride_id, 2 RideId, 'x' cab", "RideId"),
        ("'x' ride_id, 'x' cab", "ride_id"),
        ("2.5d ride_id, 'x' cab", "ride_id"),
        ("3000000000 ride_id, 'x' cab", "ride_id"),
        ("current_timestamp() ride_id, 'x' cab", "ride_id"),
        ("1 ride_id, array('x') cab", "cab"),
    ],
)
def test_schema_mismatch_reports_offending_column(spark, columns, culprit):
    with pytest.raises(SchemaMismatch) as exc_info:
        conform(spark.sql(f"SELECT {columns}"), SCHEMA)
    assert exc_info.value.column == culprit


@pytest.mark.parametrize(
    ("value", "instant"),
    [
        ("'2024-01-01 00:30:00'", "2024-01-01 00:30"),
        ("'2024-01-01T00:30:00Z'", "2024-01-01 00:30"),
        ("'2024-01-01 01:30:00+01:00'", "2024-01-01 00:30"),
        ("'2024-01-01 00:30'", "2024-01-01 00:30"),
        ("'2024-01-01'", "2024-01-01 00:00"),
        ("TIMESTAMP_NTZ'2024-01-01 00:30:00'", "2024-01-01 00:30"),
    ],
)
def test_timestamps_without_time_zone_default_to_utc(spark, value, instant):
    schema = StructType().add("at", TimestampType())
    assert_rows_equal(
        conform(spark.sql(f"SELECT {value} AS at"), schema), [(utc(instant),)]
    )
