"""Running data quality metrics for the change stream, per delivery and rule."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from farelake.operators.expectations import Rule, rule_metrics
from farelake.rides import TRIP_RULES
from farelake.storage.lake import Lake
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec
from farelake.streaming.runner import StreamSource, TableStream
from farelake.streaming.state import upsert_sums, start_stateful_stream

DELIVERY_QUALITY = TableSpec(
    "delivery_quality",
    StructType()
    .add("created_on", TimestampType())
    .add("rule_name", StringType())
    .add("rule_action", StringType())
    .add("passed", LongType())
    .add("violated", LongType()),
)


def track_rule_counts(
    lake: Lake,
    changes: StreamSource,
    interval: str | None = None,
    rules: Sequence[Rule] = TRIP_RULES,
) -> TableStream:
    """Maintain pass and violation counts per ingestion time and rule in :data:`DELIVERY_QUALITY`.

    Violations are only counted and never fail the stream. A delivery may span multiple batches.
    """
    precomputed_rules = [replace(rule, condition=f"`{rule.name}`") for rule in rules]

    def evaluate_rules(df: DataFrame) -> DataFrame:
        """Evaluate rules on the stream so that the scan is pruned to the columns they use."""
        return df.select(
            "created_on", *(rule.holds().alias(rule.name) for rule in rules)
        )

    def process_batch(df: DataFrame, batch: Batch, table: Table) -> None:
        counts_df = rule_metrics(df, precomputed_rules, "created_on")
        upsert_sums(table, counts_df, ("created_on", "rule_name", "rule_action"), batch)

    return start_stateful_stream(
        lake, changes, (DELIVERY_QUALITY,), process_batch, interval, evaluate_rules
    )
