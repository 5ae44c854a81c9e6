"""Logs of data quality metrics and update outcomes, stored in the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farelake.operators.expectations import Rule, RuleCounts, count_violations
from farelake.storage.lake import Journal, Lake
from farelake.storage.versions import Batch


def quality_log(lake: Lake) -> Journal:
    """Return the log of rule counts and gate verdicts per run, dataset, micro-batch and rule."""
    return lake.journal(
        "quality",
        "run_id string, dataset_name string, batch_number bigint, rule_name string, "
        "rule_action string, passed bigint, violated bigint, verdict string",
    )


def update_log(lake: Lake) -> Journal:
    """Return the log of outcomes per run and dataset, including every failed attempt."""
    return lake.journal(
        "updates",
        "run_id string, dataset_name string, run_order int, outcome string, error string, "
        "seconds double",
    )


def log_rule_counts(
    lake: Lake,
    run_id: str,
    dataset_name: str,
    df: DataFrame,
    rules: Sequence[Rule],
    batch: Batch | None = None,
) -> RuleCounts:
    """Evaluate the rules and record their pass and violation counts in the quality log.

    A replayed micro-batch is logged again only if its verdict changes, e.g. it passes on retry.
    """
    counts = count_violations(df, rules)
    verdict = "refused" if counts.fatal else "accepted"
    entries = (
        {
            "run_id": run_id,
            "dataset_name": dataset_name,
            "batch_number": batch and batch.number,
            "rule_name": rule.name,
            "rule_action": rule.action,
            "passed": counts.rows - violation_count,
            "violated": violation_count,
            "verdict": verdict,
        }
        for rule, violation_count in counts.violated.items()
    )
    quality_log(lake).record(f"{dataset_name}-{batch or run_id}-{verdict}", entries)
    return counts
