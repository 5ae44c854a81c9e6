"""Load new rows from an incremental dataset's input into its table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from farelake.operators.changes import upsert
from farelake.operators.expectations import fail_rules, filter_valid_rows
from farelake.operators.frames import cached, union_by_name
from farelake.plans.datasets import Source, Stored, View, unchanged
from farelake.plans.gate import ValidatedRows, QualityGate, exclude_withdrawn_files
from farelake.storage.table import Table
from farelake.storage.versions import Batch, Version
from farelake.streaming.runner import StreamSource, TableStream


@dataclass(frozen=True)
class Flow:
    """One run's incremental load from ``source`` into ``dataset``, via an optional ``view``."""

    dataset: Stored
    view: View | None
    source: Source | Stored
    gate: QualityGate
    started_at: datetime

    def feed(self) -> StreamSource:
        """Return the streaming source."""
        if isinstance(self.source, Source):
            return self.source.stream(self.gate.lake.spark)
        return self.gate.lake.table(self.source.spec)

    def start(
        self,
        table: Table,
        process_batch: Callable[[DataFrame, Batch], object],
        interval: str | None = None,
    ) -> TableStream:
        """Start the stream. ``process_batch`` must pass each micro-batch to :meth:`apply`."""
        return TableStream(self.feed(), table, process_batch, interval, self._narrowed)

    def load(
        self,
        table: Table,
        df: DataFrame,
        batch: Batch | None = None,
        restated: DataFrame | None = None,
    ) -> Version:
        """Load a DataFrame as if it came from the stream; see :func:`upsert` for ``restated``."""
        return self.apply(table, self._narrowed(df), batch, restated)

    def reload(self, table: Table, batch_dfs: Mapping[Batch, DataFrame]) -> Version:
        """Atomically rebuild a keyed table's rows and writer progress from the given batches."""
        progress = {batch.writer: batch.number for batch in batch_dfs}
        return self.load(
            replace(table, rebuilt_from=progress), union_by_name(batch_dfs.values())
        )

    def apply(
        self,
        table: Table,
        df: DataFrame,
        batch: Batch | None,
        restated: DataFrame | None = None,
    ) -> Version:
        """Validate a batch and append or upsert it, skipping batches that were already applied.

        An upsert caches the batch, since validation, bucket selection and the merge all read it.
        """
        base_version = table.resume()
        change_spec = self.dataset.upsert_by
        if base_version.has_applied(batch):
            return base_version
        if isinstance(self.source, Source) and self.source.open_files:
            df = self.source.open_files(
                df, table.columns(base_version), self.started_at
            )
        with cached(df) if change_spec else nullcontext():
            validated = self._checked(df, batch)
            if not change_spec:
                return table.append(validated.rows, batch)
            deletes_df = self._deletions(df) if change_spec.deletes else None
            return upsert(
                table,
                validated.rows,
                change_spec,
                batch,
                validated.row_count,
                deletes_df,
                restated,
            )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        df = exclude_withdrawn_files(self.gate.lake, df)
        return df.selectExpr(*self.view.columns) if self.view else df

    def _checked(self, df: DataFrame, batch: Batch | None) -> ValidatedRows:
        dataset = self.dataset
        log_batch = batch and Batch(f"{dataset.name}-{batch.writer}", batch.number)
        validated = (
            self.gate.check(self.view, df, log_batch)
            if self.view
            else ValidatedRows(df)
        )
        if dataset.query is unchanged and not dataset.rules:
            return validated
        return self.gate.check(dataset, dataset.query(validated.rows), log_batch)

    def _deletions(self, df: DataFrame) -> DataFrame:
        """Return the delete records, bypassing drop rules, which are meant for retained rows."""
        valid_df = filter_valid_rows(
            df, fail_rules(self.view.rules if self.view else ())
        )
        return self.dataset.query(valid_df).filter(self.dataset.upsert_by.deletes)
