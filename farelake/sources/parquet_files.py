"""Batch and streaming readers for Parquet files in the landing zone."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farelake.operators.conform import SchemaMismatch, conform
from farelake.operators.frames import union_by_name
from farelake.sources.uris import FileOpener, escape_glob_path

# Maximum total file size per micro-batch. A pipeline update publishes all its batches together.
BATCH_BYTES = 64 * 2**30


def read_with_provenance(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet file or directory as ``schema``, adding the source path as ``file_name``.

    Executors read every footer, and each distinct file schema is conformed separately. A file with
    a missing or extra column therefore raises an error naming it, regardless of the other files.
    Only files that differ from the most common schema are listed individually.
    """
    target_schema = StructType([*schema, StructField("file_name", StringType())])
    uri = F.col("_metadata.file_path")
    files_df = spark.read.format("binaryFile").load(path).select(uri.alias("uri"))
    files_df = files_df.mapInArrow(_with_layouts, "uri string, layout string")
    groups_df = files_df.groupBy("layout").agg(
        F.count("*").alias("files"), F.min("uri").alias("uri")
    )
    schema_groups = sorted(
        groups_df.collect(), key=lambda group: (-group.files, group.uri)
    )
    if not schema_groups:
        raise FileNotFoundError(f"no Parquet file has landed in {path}")

    def read_conformed(
        sample_uri: str, paths: list[str], excluded_uris: list[str]
    ) -> DataFrame:
        file_schema = spark.read.parquet(escape_glob_path(sample_uri)).schema
        df = (
            spark.read.schema(file_schema)
            .parquet(*paths)
            .filter(~uri.isin(excluded_uris))
        )
        try:
            return conform(df.select("*", uri.alias("file_name")), target_schema)
        except SchemaMismatch as mismatch:
            context = f"in {sample_uri} or a file like it"
            raise SchemaMismatch(
                mismatch.column, f"{mismatch.problem} {context}"
            ) from None

    variant_dfs, variant_uris = [], []
    for group in schema_groups[1:]:
        uris = (
            files_df.filter(F.col("layout") == group.layout)
            .select("uri")
            .toArrow()[0]
            .to_pylist()
        )
        variant_dfs.append(
            read_conformed(group.uri, [escape_glob_path(u) for u in uris], [])
        )
        variant_uris += uris
    return union_by_name(
        [read_conformed(schema_groups[0].uri, [path], variant_uris), *variant_dfs]
    )


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a Parquet file or directory, reading each file once as it arrives."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # The file source requires a directory or a glob; a glob also lets the path be a single file.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("maxFileAge", "36500d")
        .parquet(f"{parent}/{{{name}}}")
    )


def _with_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's schema signature, ignoring order because Spark resolves columns by name."""
    opener = FileOpener()
    for batch in batches:
        signatures = []
        for uri in batch["uri"].to_pylist():
            with opener.open(uri) as file:
                file_schema = pq.read_schema(file)
            signatures.append(
                repr(sorted((field.name, str(field.type)) for field in file_schema))
            )
        yield batch.append_column("layout", pa.array(signatures, pa.string()))
