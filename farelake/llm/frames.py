"""Shared DataFrame helpers for the corpus operators: Arrow UDFs, salted joins and span merging."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.llm.arrays import (
    TextBuffer,
    to_contiguous_array,
    chunk_by_size,
    unpack_column,
)

# Tasks process text in chunks of this size, so that their arrays fit in the CPU cache.
CHUNK_BYTES = 2**19
# The maximum number of hot keys that a join salts, and the target number of rows per salt value.
HOT_KEYS = 10_000
ROWS_PER_SALT = 128
# Composite key that identifies a row's text; ``variant`` is a hash of the text.
ROW_KEY = ["doc_id", "variant"]
# Packed columns would fill Spark's 64 MB batches, and a task holds several copies of each batch.
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

_UNPACKED_BYTES = 2**21


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def hash_bucket(hash_col: str, num_buckets: int) -> Column:
    """Return the hash's low 32 bits modulo ``num_buckets``, matching :func:`arrays.hash_buckets`."""
    return F.col(hash_col).bitwiseAND(0xFFFFFFFF) % num_buckets


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only :data:`ROW_KEY` and the text bytes, avoiding collisions with caller columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("variant"),
        text_bytes().alias("text"),
    )


def nest_passthrough_columns(
    df: DataFrame, input_cols: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Nest all columns but ``input_cols`` in an ``others`` struct, so outputs cannot replace them."""
    quoted_cols = (
        f"`{name.replace('`', '``')}`" for name in df.columns if name not in input_cols
    )
    return df.select(*input_cols, F.struct(*quoted_cols).alias("others"))


def restore_columns(
    results: DataFrame,
    original_df: DataFrame,
    input_cols: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Undo :func:`nest_passthrough_columns` on ``results``, selecting only the original columns."""
    passthrough = F.col("others")
    return results.select(
        *(
            name if name in input_cols else passthrough[name].alias(name)
            for name in original_df.columns
        )
    )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per :data:`ROW_KEY`, to ``documents``.

    The results grow with the corpus and are never broadcast. A hash join avoids sorting the texts.
    """
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    # Hash before the join, so that the text is pruned from the shuffle if nothing else reads it.
    variant_col = f"variant_{uuid.uuid4().hex}"
    left = (
        documents.drop(*result_cols)
        .withColumn(variant_col, F.xxhash64(text_bytes()))
        .alias("given")
    )
    join_condition = F.col("given.doc_id").cast("long").eqNullSafe(
        F.col("found.doc_id")
    ) & (F.col(variant_col) == F.col("found.variant"))
    joined_df = left.join(
        results.alias("found").hint("shuffle_hash"), join_condition, "left"
    )
    return joined_df.select("given.*", *(f"found.{name}" for name in result_cols)).drop(
        variant_col
    )


def with_text_columns(
    df: DataFrame, func: Callable[..., Sequence], output_schema: str, *inputs: Column
) -> DataFrame:
    """Add the ``output_schema`` columns by calling ``func(texts, *inputs)`` on each chunk of rows."""
    spark_schema = StructType.fromDDL(output_schema)
    schema = to_arrow_schema(spark_schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        texts, *input_arrays = arrays
        output_batches = [
            _to_record_batch(
                func(
                    TextBuffer.of(texts[chunk]),
                    *(array[chunk] for array in input_arrays),
                ),
                schema,
            )
            for chunk in _chunk_texts(texts, CHUNK_BYTES)
        ]
        return pa.concat_batches(output_batches).to_struct_array()

    # Unlike a projection, a generator is not inlined into later filters, so the UDF runs only once.
    output_cols = F.inline(
        F.array(F.arrow_udf(process_batch, spark_schema)(text_bytes(), *inputs))
    )
    return df.drop(*spark_schema.names).select("*", output_cols)


def map_texts(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, chunked by ``text`` size; it yields the output columns."""
    schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in _chunk_texts(batch["text"], chunk_bytes)
        )
        return (_to_record_batch(result, schema) for result in func(chunks))

    return df.mapInArrow(process_partition, output_schema)


def map_packed_rows(
    packed_df: DataFrame,
    dtypes: Mapping[str, str],
    func: Callable[..., Sequence],
    output_schema: str,
) -> DataFrame:
    """Unpack each chunk of rows and call ``func`` with one array per column in ``dtypes``."""
    schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_texts(batch[0], _UNPACKED_BYTES):
                arrays = (
                    unpack_column(batch[name][chunk], dtype)[0]
                    for name, dtype in dtypes.items()
                )
                yield _to_record_batch(func(*arrays), schema)

    return packed_df.select(*dtypes).mapInArrow(process_partition, output_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each group to get the output columns. The caller must bound group sizes."""
    schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), schema)])

    return df.groupBy(*keys).applyInArrow(process_group, output_schema)


def map_cogroups(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Sequence],
    output_schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but ``func`` also receives the matching rows of ``other_df``."""
    schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_cogroup(group: pa.Table, other_group: pa.Table) -> pa.Table:
        batches = (
            [_to_record_batch(func(group, other_group), schema)] if len(group) else []
        )
        return pa.Table.from_batches(batches, schema)

    return (
        df.groupBy(*keys)
        .cogroup(other_df.groupBy(*keys))
        .applyInArrow(process_cogroup, output_schema)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` whose ``count_col`` holds each key's row count.

    The :data:`HOT_KEYS` most frequent keys are salted to reduce skew. Only their hashes are embedded
    in the query plan, and no other key can account for more than 1/10,000 of the rows.
    """
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys_df = lookup_df.where(F.col(count_col) > ROWS_PER_SALT).selectExpr(
        f"{key_hash} AS hot_key", count_col
    )
    # Round salt counts up to powers of four, so a few IN lists cover any number of hot keys.
    keys_by_salt_count = defaultdict(list)
    for hot_key, row_count in hot_keys_df.orderBy(F.desc(count_col), "hot_key").take(
        HOT_KEYS
    ):
        keys_by_salt_count[
            min(4 ** math.ceil(math.log(row_count / ROWS_PER_SALT, 4)), max_salts)
        ].append(f"{hot_key}L")
    num_salts = F.lit(1)
    for salt_count, hot_keys in keys_by_salt_count.items():
        num_salts = F.when(
            F.expr(f"{key_hash} IN ({', '.join(hot_keys)})"), salt_count
        ).otherwise(num_salts)

    salted_df = df.withColumn("salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [*keys, "salt"], how
    ).drop("salt")


def merge_spans(spans: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return the sorted union of [``start``, ``end``) spans per key; keys must not span documents."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(running_window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_col))
    )


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )


def array_or_empty(array_col: str) -> Column:
    """Return the array column, replacing null with an empty array."""
    return F.coalesce(array_col, F.array())


def _chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            to_contiguous_array(column).cast(field.type)
            if isinstance(column, pa.Array | pa.ChunkedArray)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
