"""Infer a baseline schema from the first CSV files and detect schema drift in later files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from farelake.reports import csv_audits
from farelake.sources.csv_files import stream_csv_files
from farelake.sources.landing import Landing
from farelake.sources.text_blocks import read_blocks
from farelake.storage.lake import Lake
from farelake.storage.versions import Batch, TableSpec
from farelake.streaming.runner import TableStream


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


CSV_SCHEMA = TableSpec("csv_schema", _string_schema("column_name", "merged_type"))
CSV_SCHEMA_DRIFT = TableSpec(
    "csv_schema_drift",
    _string_schema(
        "file_name", "column_name", "drift_kind", "stored_type", "found_type"
    ),
)
_BASELINE_FILES = TableSpec(
    "csv_first_files",
    _string_schema("file_name", "column_name").add("fits", IntegerType()),
)


def detect_csv_schema_drift(lake: Lake, landing: Landing) -> DataFrame:
    """Check unprocessed files and return all schema drift recorded so far.

    The first run that finds files infers and stores :data:`CSV_SCHEMA`, unless it already exists.
    Later runs leave it unchanged and append to :data:`CSV_SCHEMA_DRIFT`.
    """
    schema_table, drift_table, baseline_table = map(
        lake.table, (CSV_SCHEMA, CSV_SCHEMA_DRIFT, _BASELINE_FILES)
    )
    schema_exists = schema_table.exists()

    def process_batch(files_df: DataFrame, batch: Batch) -> None:
        blocks_df = read_blocks(files_df, landing.dialect.header)
        column_types_df = csv_audits.infer_file_column_types(blocks_df, landing.dialect)
        if schema_exists:
            drift_table.append(
                csv_audits.schema_drift(
                    column_types_df, dict(schema_table.read().collect())
                ),
                batch,
            )
        else:
            baseline_table.append(column_types_df, batch)

    TableStream(
        stream_csv_files(lake.spark, landing), drift_table, process_batch
    ).wait()
    if not schema_exists and baseline_table.exists():
        inferred_df = csv_audits.merge_column_types(baseline_table.read())
        schema_table.overwrite(inferred_df.select(*CSV_SCHEMA.schema.names).distinct())
    return drift_table.read()
