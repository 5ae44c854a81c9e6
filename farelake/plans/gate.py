"""The quality gate that validates rows before they are loaded into a dataset."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from farelake.operators.expectations import (
    RuleViolation,
    fail_rules,
    filter_valid_rows,
    find_violations,
)
from farelake.operators.joins import anti_join
from farelake.plans.datasets import Mode, Stored, View
from farelake.plans.logs import log_rule_counts
from farelake.storage.lake import Lake
from farelake.storage.versions import Batch, TableSpec

WITHDRAWN_FILES = TableSpec(
    "withdrawn_files",
    StructType().add("file_name", StringType()),
    comment="The source files that were taken back, whose rows no stream lets in again",
)


class WithdrawalPolicy(Enum):
    """Which rows that violate a fail rule are excluded instead of failing the stream."""

    NONE = auto()
    EARLIER = auto()
    ALL = auto()


class ValidatedRows(NamedTuple):
    """Rows that passed validation, with their count if rule evaluation computed it."""

    rows: DataFrame
    row_count: int | None = None


def quarantine_table_name(dataset_name: str) -> str:
    """Return the name of a dataset's quarantine table."""
    return f"{dataset_name}_withdrawn"


def exclude_withdrawn_files(lake: Lake, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``file_name`` is listed in :data:`WITHDRAWN_FILES`."""
    withdrawn_table = lake.table(WITHDRAWN_FILES)
    version = withdrawn_table.head()
    if not version.segments or "file_name" not in df.columns:
        return df
    return anti_join(df, withdrawn_table.read(version), ["file_name"])


@dataclass(frozen=True)
class QualityGate:
    """Applies dataset quality rules for one run and logs their counts.

    With ``WithdrawalPolicy.ALL``, rows of a batch that violate a fail rule are moved to a
    quarantine table. With ``WithdrawalPolicy.EARLIER``, only previously quarantined rows are
    excluded, so replaying Bronze does not fail on a violation an operator has already handled.
    """

    lake: Lake
    run_id: str
    withdrawal: WithdrawalPolicy = WithdrawalPolicy.NONE

    def check(
        self, dataset: View | Stored, df: DataFrame, batch: Batch | None = None
    ) -> ValidatedRows:
        """Filter out rows that violate a drop rule; raise ``RuleViolation`` for a fail rule.

        Every rule is evaluated on every row, so a row can fail the update even if another rule
        would drop it.
        """
        if not dataset.rules:
            return ValidatedRows(df)
        if (
            dataset.mode is Mode.INCREMENTAL
            and self.withdrawal is not WithdrawalPolicy.NONE
        ):
            df = self._withdraw(dataset, df, batch)
        counts = log_rule_counts(
            self.lake, self.run_id, dataset.name, df, dataset.rules, batch
        )
        if counts.fatal:
            rule = counts.fatal[0]
            raise RuleViolation(self.run_id, dataset.name, rule, counts.violated[rule])
        return ValidatedRows(filter_valid_rows(df, dataset.rules), counts.kept)

    def _withdraw(
        self, dataset: View | Stored, df: DataFrame, batch: Batch | None
    ) -> DataFrame:
        rules = fail_rules(dataset.rules)
        valid_df = filter_valid_rows(df, rules)
        violations_df = find_violations(df, rules)
        quarantine = self.lake.table(
            TableSpec(quarantine_table_name(dataset.name), rebalance=True)
        )
        if self.withdrawal is WithdrawalPolicy.ALL:
            quarantine.append(violations_df, batch)
            return valid_df
        if not quarantine.exists():
            return df
        new_violations_df = anti_join(violations_df, quarantine.read(), df.columns)
        return valid_df.union(new_violations_df.select(*df.columns))
