"""Data quality rules: count violations, drop invalid rows and fail updates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.values import all_of


class Action(StrEnum):
    """The action to take on a violation: drop the row or fail the whole update."""

    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every row should meet. A null result counts as a violation."""

    name: str
    condition: str
    action: Action

    def holds(self) -> Column:
        """Return the condition as a boolean column, treating null as false."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


class RuleViolation(Exception):
    """Raised when rows violate a ``FAIL`` rule; ``run_id`` identifies the update in the logs."""

    def __init__(self, run_id: str, dataset: str, rule: Rule, rows: int):
        super().__init__(
            f"{dataset}: {rows} rows violate {rule.name} ({rule.condition})"
        )
        self.run_id = run_id
        self.rule = rule


@dataclass(frozen=True)
class RuleCounts:
    """Counts of rows evaluated, rows passing every rule, and violations per rule."""

    rows: int
    kept: int
    violated: dict[Rule, int]

    @property
    def fatal(self) -> list[Rule]:
        """The violated rules that fail the update."""
        return fail_rules(rule for rule, count in self.violated.items() if count)


def fail_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Return the rules whose action is to fail the update."""
    return [rule for rule in rules if rule.action is Action.FAIL]


def meets_all(rules: Sequence[Rule]) -> Column:
    """Return a column that is true for rows passing every rule and false otherwise."""
    return all_of(rule.holds() for rule in rules)


def valid_rows_condition(rules: Sequence[Rule]) -> str:
    """Build a ``WHERE`` condition that matches rows passing every rule."""
    return " AND ".join(f"({rule.condition})" for rule in rules) or "true"


def filter_valid_rows(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that pass every rule, using a filter that supports predicate pushdown."""
    return rows.filter(valid_rows_condition(rules))


def count_violations(rows: DataFrame, rules: Sequence[Rule]) -> RuleCounts:
    """Count violations of every rule in a single pass that shuffles only partial counts.

    This runs before the write instead of using observed metrics. A failed update then costs a
    narrow scan rather than a full rewrite, and the counts stay exact when Spark retries a stage
    after losing an executor, which observed metrics would double-count.
    """
    total_count, valid_count, *violation_counts = rows.agg(
        F.count("*"),
        F.count_if(meets_all(rules)),
        *(F.count_if(~rule.holds()) for rule in rules),
    ).first()
    return RuleCounts(total_count, valid_count, dict(zip(rules, violation_counts)))


def rule_metrics(rows: DataFrame, rules: Sequence[Rule], *group_cols: str) -> DataFrame:
    """Count the rows that pass and violate each rule, per group."""
    metric_structs = (
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.action.value).alias("rule_action"),
            F.count_if(rule.holds()).alias("passed"),
            F.count_if(~rule.holds()).alias("violated"),
        )
        for rule in rules
    )
    counts = rows.groupBy(*group_cols).agg(F.array(*metric_structs).alias("counts"))
    return counts.select(*group_cols, F.inline("counts"))


def find_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return invalid rows, adding ``broken_rules`` (sorted rule names) and ``fails_update``."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return rows.filter(~meets_all(rules)).withColumns(
        {
            "broken_rules": F.concat_ws(
                ",", *(F.when(~r.holds(), r.name) for r in sorted_rules)
            ),
            "fails_update": ~meets_all(fail_rules(rules)),
        }
    )
