"""Conform DataFrames to a declared schema, matching columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

GENERATED_AS = "generated_as"
OPTIONAL = "optional"

# Matches a time followed by a time zone name or offset. Other timestamps are treated as UTC.
_TIME_WITH_ZONE = r":[0-9.]+\s*[A-Za-z+-]"


class SchemaMismatch(ValueError):
    """Raised when data does not match the schema; ``column`` is the first offending column."""

    def __init__(self, column: str, problem: str):
        super().__init__(f"column {column} {problem}")
        self.column = column
        self.problem = problem


def generated_field(name: str, data_type: DataType, sql: str) -> StructField:
    """Declare a column that is always computed from the other declared columns."""
    return StructField(name, data_type, metadata={GENERATED_AS: sql})


def optional_field(name: str, data_type: DataType) -> StructField:
    """Declare a column that defaults to null when missing from the input."""
    return StructField(name, data_type, metadata={OPTIONAL: True})


def name_key(name: str) -> str:
    """Normalise a column name so that ``RideId``, ``RIDE_ID`` and ``ride id`` compare equal."""
    return name.lower().replace("_", "").replace(" ", "")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the declared column names, order, types and comments.

    Generated columns are always computed, even if present in the input. Raises
    :class:`SchemaMismatch` for a missing, undeclared or duplicate column, or a value that cannot be
    cast to its declared type. Values are scanned only for columns that need a cast.
    """
    input_fields = [field for field in schema if GENERATED_AS not in field.metadata]
    for field in input_fields:
        if OPTIONAL in field.metadata and name_key(field.name) not in map(
            name_key, df.columns
        ):
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    field_pairs = list(zip(_match_names(df.schema, schema, input_fields), input_fields))
    _validate_casts(df, field_pairs)
    if any(
        (source.name, source.dataType) != (target.name, target.dataType)
        for source, target in field_pairs
    ):
        df = df.select(
            *(
                _cast_column(source, target).alias(target.name)
                for source, target in field_pairs
            )
        )
    return df.select(*(_declared_column(field) for field in schema))


def _match_names(
    source_schema: StructType,
    schema: StructType,
    required_fields: Sequence[StructField],
) -> list[StructField]:
    declared_names = {name_key(field.name) for field in schema}
    fields_by_name: dict[str, StructField] = {}
    for field in source_schema:
        key = name_key(field.name)
        if key not in declared_names:
            raise SchemaMismatch(field.name, "is not declared")
        if key in fields_by_name:
            raise SchemaMismatch(field.name, "occurs twice")
        fields_by_name[key] = field
    for field in required_fields:
        if name_key(field.name) not in fields_by_name:
            raise SchemaMismatch(field.name, "is missing")
    return [fields_by_name[name_key(field.name)] for field in required_fields]


def _validate_casts(
    df: DataFrame, field_pairs: list[tuple[StructField, StructField]]
) -> None:
    cast_pairs = [
        (source, target)
        for source, target in field_pairs
        if source.dataType != target.dataType
    ]
    for source, target in cast_pairs:
        if not _are_compatible_types(source.dataType, target.dataType):
            actual = source.dataType.simpleString()
            expected = target.dataType.simpleString()
            raise SchemaMismatch(target.name, f"is {actual}, not {expected}")
    if cast_pairs and (failure := _find_uncastable_value(df, cast_pairs)):
        raise SchemaMismatch(
            failure.column, f"holds {failure.value!r}, which is not {failure.wanted}"
        )


def _find_uncastable_value(
    df: DataFrame, field_pairs: list[tuple[StructField, StructField]]
) -> Row | None:
    """Find a value that cannot be cast. Failed casts are slow, so each task stops at the first."""
    cast_checks = (
        F.when(
            _is_lossy_cast(source, target),
            F.struct(
                F.lit(target.name).alias("column"),
                F.lit(target.dataType.simpleString()).alias("wanted"),
                _quoted_column(source).cast("string").alias("value"),
            ),
        )
        for source, target in field_pairs
    )
    failures = df.select(F.coalesce(*cast_checks).alias("lost")).dropna().limit(1)
    return failures.agg(F.first("lost")).first()[0]


def _are_compatible_types(source: DataType, target: DataType) -> bool:
    """Check that a cast preserves meaning; Spark would also allow casting a number to a timestamp."""
    allowed_casts = (
        (NullType, DataType),
        (StringType, AtomicType),
        (NumericType, (NumericType, StringType)),
        (TimestampNTZType, TimestampType),
    )
    return any(
        isinstance(source, src) and isinstance(target, dst)
        for src, dst in allowed_casts
    )


def _is_lossy_cast(source: StructField, target: StructField) -> Column:
    value = _quoted_column(source)
    cast_value = _cast_column(source, target)
    cast_failed = value.isNotNull() & cast_value.isNull()
    if isinstance(source.dataType, FractionalType) and isinstance(
        target.dataType, IntegralType
    ):
        return cast_failed | (cast_value != value)
    return cast_failed


def _cast_column(source: StructField, target: StructField) -> Column:
    value = _quoted_column(source)
    if source.dataType == target.dataType:
        return value
    if isinstance(target.dataType, TimestampType):
        text = value.cast("string")
        utc_text = F.concat(value.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
        value = F.when(text.rlike(_TIME_WITH_ZONE), text).otherwise(utc_text)
    return value.try_cast(target.dataType)


def _declared_column(field: StructField) -> Column:
    generation_expr = field.metadata.get(GENERATED_AS)
    value = (
        F.expr(generation_expr).cast(field.dataType)
        if generation_expr
        else _quoted_column(field)
    )
    return value.alias(field.name, metadata=field.metadata) if field.metadata else value


def _quoted_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")
