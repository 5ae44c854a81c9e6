"""Small helpers for building and reusing DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_computed_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns without Spark re-evaluating them in downstream filters and aggregates.

    The optimiser inlines projections into their consumers, but not a single-row generator.
    """
    fields = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence[object]], columns: str
) -> DataFrame:
    """Build a small single-partition metadata DataFrame, avoiding createDataFrame's Python workers."""
    schema = StructType.fromDDL(columns)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"}))
    )
