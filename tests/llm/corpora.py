"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally or that need special quoting.
CLASHING_NAMES = (
    *(
        "variant",
        "key",
        "salt",
        "count",
        "start",
        "end",
        "rank",
        "node",
        "label",
        "vector",
    ),
    *("given", "found", "others", "a.b"),
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words of one to three syllables each."""
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "wa",
        "or",
        "ni",
        "bel",
        "jo",
        "ß",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a (``doc_id``, ``text``) DataFrame with three partitions from a mapping or pairs."""
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, pair)) for pair in pairs], schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashes(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Add a column set to "mine" for each name in :data:`CLASHING_NAMES` and ``output_cols``."""
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in (*CLASHING_NAMES, *output_cols))
    )


def collect_and_check_columns(result_df: DataFrame) -> list:
    """Collect rows, asserting unique column names and unchanged :data:`CLASHING_NAMES` columns."""
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)
    return rows
