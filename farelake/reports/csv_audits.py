"""Strict audits of landed or archived CSV files, which ingestion parses permissively.

Inputs are rows of ``file_name`` and ``csv_text``, holding whole archived files or blocks of landed
files. The audits split them the same way ingestion does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from farelake.functions.csv_cells import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    DEFAULT_DIALECT,
    Dialect,
    is_blank,
    is_unparseable,
    parse_cell,
)
from farelake.functions.values import any_of
from farelake.schemas import TRIP
from farelake.session import materialise
from farelake.sources.csv_files import (
    column_positions,
    declared_cells,
    has_data_line,
    split_lines,
)

# One bit flag per inferable type, narrowest first. A cell that matches none is a string.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def validate_files(
    texts: DataFrame, dialect: Dialect = DEFAULT_DIALECT, schema: StructType = TRIP
) -> DataFrame:
    """Count missing/extra columns, ragged lines and bad cells per file; ``accepted`` if none."""
    lines = split_lines(
        texts,
        dialect,
        positions=column_positions(F.col("header"), schema),
        width=F.size("header"),
    )
    matched_count = F.size(F.array_remove("positions", 0))
    cells = lines.select(
        "file_name",
        (len(schema) - matched_count).alias("missing_columns"),
        (F.col("width") - matched_count).alias("extra_columns"),
        (F.array_size("cells") != F.col("width")).alias("is_ragged"),
        *declared_cells(schema),
    )
    bad_cells = sum(
        _is_invalid_cell(field, dialect).cast("int") for field in _typed_fields(schema)
    )
    error_columns = ("missing_columns", "extra_columns", "ragged_lines", "bad_cells")
    return (
        cells.groupBy("file_name")
        .agg(
            F.count("is_ragged").alias("data_lines"),
            F.max("missing_columns").alias("missing_columns"),
            F.max("extra_columns").alias("extra_columns"),
            F.count_if("is_ragged").alias("ragged_lines"),
            F.sum(bad_cells).alias("bad_cells"),
        )
        .withColumn("accepted", F.greatest(*error_columns) == 0)
    )


def rescue_bad_cells(
    texts: DataFrame, dialect: Dialect = DEFAULT_DIALECT, schema: StructType = TRIP
) -> DataFrame:
    """Return the raw text of every unparseable cell, with its file, line and column."""
    lines = split_lines(
        texts, dialect, positions=column_positions(F.col("header"), schema)
    )
    rescued_cells = (
        F.when(
            _is_invalid_cell(field, dialect),
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(field.name).alias("raw_text"),
            ),
        )
        for field in _typed_fields(schema)
    )
    return (
        lines.select("file_name", "line_number", *declared_cells(schema))
        .select("file_name", "line_number", F.array(*rescued_cells).alias("rescued"))
        .select("file_name", "line_number", F.inline_outer("rescued"))
        .filter(F.col("column_name").isNotNull())
    )


def infer_file_column_types(
    texts: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Return a bitmask of the types compatible with all cells, per file and ``column_name``.

    The mask, ``fits``, is null for a column with no non-blank cells. Masks are combined with a
    bitwise AND, so the result does not depend on line order or block boundaries.
    """
    header = F.col("header")
    cell = F.get("cells", "position")
    deduplicated_names = F.transform(
        header,
        lambda name, index: F.when(F.array_position(header, name) == index + 1, name),
    )
    return (
        split_lines(texts, dialect, names=deduplicated_names)
        .select(
            "file_name", "cells", F.posexplode("names").alias("position", "column_name")
        )
        .filter(F.col("column_name").isNotNull())
        .groupBy("file_name", "column_name")
        .agg(
            F.bit_and(F.when(~is_blank(cell), _compatible_type_mask(cell))).alias(
                "fits"
            )
        )
    )


def infer_column_types(
    texts: DataFrame, dialect: Dialect = DEFAULT_DIALECT
) -> DataFrame:
    """Count files per column and inferred type, and find each column's common type across files."""
    return merge_column_types(infer_file_column_types(texts, dialect))


def merge_column_types(column_types: DataFrame) -> DataFrame:
    """Aggregate :func:`infer_file_column_types` into file counts per type and a ``merged_type``."""
    counts_by_type = (
        column_types.filter(F.col("fits").isNotNull())
        .groupBy("column_name", _narrowest_type(F.col("fits")).alias("inferred_type"))
        .agg(F.count("*").alias("file_count"), F.bit_and("fits").alias("fits"))
    )
    merged_mask = F.bit_and("fits").over(Window.partitionBy("column_name"))
    return counts_by_type.withColumn("fits", merged_mask).select(
        "column_name",
        "inferred_type",
        "file_count",
        _narrowest_type(F.col("fits")).alias("merged_type"),
    )


def schema_drift(column_types: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Compare :func:`infer_file_column_types` output with a stored name-to-type ``schema``.

    ``drift_kind`` is ``added``, ``missing``, or ``retyped`` if any cell is incompatible with the
    stored type. A file without a header produces no rows.
    """
    name = F.col("column_name")
    mask = F.col("fits")
    stored_type = F.col("stored_type")
    type_map = F.create_map(
        *(F.lit(item) for entry in schema.items() for item in entry)
    )
    type_map = type_map.cast("map<string, string>")
    # The collected list is bounded by the number of columns in the file's header.
    found_masks = F.map_from_entries(F.collect_list(F.struct(name, mask))).alias(
        "found"
    )
    all_names = F.explode(
        F.array_union(F.map_keys("found"), F.map_keys(type_map))
    ).alias("column_name")
    is_type_mismatch = any_of(
        (stored_type == type_name) & (mask.bitwiseAND(bit) == 0)
        for type_name, bit in _TYPE_BITS.items()
    )
    drift_kind = (
        F.when(stored_type.isNull(), "added")
        .when(~F.map_contains_key("found", name), "missing")
        .when(is_type_mismatch, "retyped")
    )
    return (
        column_types.groupBy("file_name")
        .agg(found_masks)
        .select("*", all_names)
        .withColumns({"fits": F.col("found")[name], "stored_type": type_map[name]})
        .withColumns(
            {
                "drift_kind": drift_kind,
                "found_type": F.when(mask.isNotNull(), _narrowest_type(mask)),
            }
        )
        .filter(F.col("drift_kind").isNotNull())
        .select("file_name", "column_name", "drift_kind", "stored_type", "found_type")
    )


def resent_files(texts: DataFrame, dialect: Dialect = DEFAULT_DIALECT) -> DataFrame:
    """Find duplicate files by SHA-256 content digest, with the original as ``first_file_name``.

    Ingestion tracks files by name, so it reads these duplicates too. They get a later ingestion
    time from ``landed_at``, so their stale rows can overwrite corrections that arrived in between.
    Files without a data line cannot, and are excluded.
    """
    line_offset = F.col("lines_before") if "lines_before" in texts.columns else F.lit(0)
    block_hashes = F.sort_array(
        F.collect_list(F.struct(line_offset, F.sha2("csv_text", 256)))
    )
    file_digests = materialise(
        texts.filter(has_data_line(dialect))
        .groupBy("file_name", "landed_at")
        .agg(F.sha2(block_hashes.cast("string"), 256).alias("digest"))
    )
    # Materialise the originals as a plain join input so Spark can split a skewed digest partition.
    originals = materialise(
        file_digests.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("landed_at", "file_name")).alias("first"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "digest",
            F.col("first.file_name").alias("first_file_name"),
            F.col("first.landed_at").alias("first_landed_at"),
        )
    )
    is_duplicate = F.col("file_name") != F.col("first_file_name")
    return file_digests.join(originals, "digest").filter(is_duplicate).drop("digest")


def _typed_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, StringType)]


def _is_invalid_cell(field: StructField, dialect: Dialect) -> Column:
    return is_unparseable(F.col(field.name), field.dataType, dialect)


def _compatible_type_mask(cell: Column) -> Column:
    def to_mask(*type_names: str) -> int:
        return sum(_TYPE_BITS[name] for name in type_names)

    # Use a range check, since a cast to int would throw inside Spark for every large ride id.
    number = cell.try_cast("bigint")
    integer_mask = (
        F.when(number.between(-(2**31), 2**31 - 1), to_mask("int", "bigint", "double"))
        .when(number.isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    timestamp_mask = F.when(
        parse_cell(cell, TimestampType()).isNotNull(), to_mask("timestamp")
    ).otherwise(0)
    # Branch on punctuation first so that most cells are matched against only one pattern.
    return (
        F.when(cell.contains(":"), timestamp_mask)
        .when(~cell.contains(".") & cell.rlike(INTEGER_PATTERN), integer_mask)
        .when(cell.rlike(DECIMAL_PATTERN), to_mask("double"))
        .otherwise(0)
    )


def _narrowest_type(mask: Column) -> Column:
    candidates = (
        F.when(mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))
