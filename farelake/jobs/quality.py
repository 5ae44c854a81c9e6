"""Data quality jobs that validate source data without ingesting it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.expectations import Rule, filter_valid_rows, find_violations
from farelake.plans.logs import log_rule_counts, quality_log
from farelake.storage.lake import Lake, new_run_id


def log_quality(
    lake: Lake, sources: Mapping[str, tuple[DataFrame, Sequence[Rule]]]
) -> DataFrame:
    """Validate each source against its rules and return this run's quality log entries."""
    run_id = new_run_id()
    for name, (df, rules) in sources.items():
        log_rule_counts(lake, run_id, name, df, rules)
    return quality_log(lake).read().filter(F.col("run_id") == run_id)


def quarantine(
    lake: Lake, name: str, df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Split rows into the tables ``<name>_clean`` and ``<name>_quarantine``; return the latter."""
    lake.publish(f"{name}_clean", filter_valid_rows(df, rules))
    return lake.publish(
        f"{name}_quarantine", find_violations(df, rules).hint("rebalance")
    )
