"""Orchestrate the refresh and publication of a pipeline's datasets."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from farelake.operators.conform import SchemaMismatch
from farelake.operators.expectations import (
    RuleViolation,
    filter_valid_rows,
    valid_rows_condition,
)
from farelake.operators.summaries import summarise, summed_totals
from farelake.plans.datasets import Mode, Pipeline, Source, Stored, View
from farelake.plans.flow import Flow
from farelake.plans.gate import QualityGate, WithdrawalPolicy
from farelake.plans.logs import update_log
from farelake.storage.lake import Lake, TableMoved, new_run_id
from farelake.storage.table import Table, TableNotPublished
from farelake.storage.versions import TableSpec, WriteKind
from farelake.streaming.runner import CheckpointLostError
from farelake.streaming.running_totals import update_running_totals

_log = logging.getLogger(__name__)

# Initial and maximum delay for exponential backoff, in seconds. The delay doubles on each retry.
RETRY_PAUSE, LONGEST_PAUSE = 0.25, 60.0

# Permanent failures that would recur on retry.
NON_RETRYABLE_ERRORS = (
    RuleViolation,
    SchemaMismatch,
    TableMoved,
    TableNotPublished,
    CheckpointLostError,
)

TableTask = Callable[[Table], object]


def get_retry_delay(error: Exception, failures: int, retries: int) -> float | None:
    """Return the backoff in seconds after consecutive ``failures``, or None to stop retrying."""
    if failures > retries or isinstance(error, NON_RETRYABLE_ERRORS):
        return None
    return min(RETRY_PAUSE * 2 ** min(failures - 1, 30), LONGEST_PAUSE)


class Update:
    """One run of a pipeline against a lake.

    Tables connected by dependencies are published atomically in a single commit. Append-only
    tables are the exception: they are published batch by batch, because downstream streams read
    only published data.

    ``retries`` is the maximum number of retries per dataset after a transient failure.
    ``withdrawal`` recovers a stream stopped by a fail rule; see :class:`QualityGate`. With
    ``by_differences``, summaries are maintained incrementally instead of rescanning their input.
    """

    def __init__(
        self,
        pipeline: Pipeline,
        lake: Lake,
        retries: int = 0,
        withdrawal: WithdrawalPolicy = WithdrawalPolicy.NONE,
        by_differences: bool = False,
    ):
        self.pipeline = pipeline
        self.lake = lake
        self.run_id = new_run_id()
        self.started_at = datetime.now(UTC)
        self._retries = retries
        self._by_differences = by_differences
        self._gate = QualityGate(lake, self.run_id, withdrawal)
        self._commits: dict[str, str] = {}
        self._pinned: dict[str, DataFrame] = {}
        self._pinning = threading.RLock()
        self._totals: dict[tuple[str, tuple[str, ...]], DataFrame] = {}
        self._totalling = threading.Lock()

    def run(
        self,
        only: Collection[str] | None = None,
        overrides: Mapping[str, TableTask] | None = None,
    ) -> Update:
        """Update all datasets, or ``only`` the named ones, each as soon as its inputs are ready.

        ``overrides`` maps table names to tasks that replace their default refresh. When a dataset
        fails, its dependents are skipped and its commit group is not published; independent
        branches continue. Every outcome is logged, and then the first failure is raised.
        """
        datasets = [
            dataset
            for dataset in self.pipeline
            if not isinstance(dataset, Source)
            and (only is None or dataset.name in only)
        ]
        staged = [
            d.name
            for d in datasets
            if isinstance(d, View) or d.write_kind != WriteKind.APPEND
        ]
        groups = self.pipeline.linked(staged)
        self._commits = {
            name: f"{self.run_id}-{min(names)}" for names in groups for name in names
        }

        futures: dict[str, Future] = {}
        with ThreadPoolExecutor(max(1, len(datasets))) as pool:
            for run_order, dataset in enumerate(datasets, start=1):
                upstream = [futures[name] for name in dataset.inputs if name in futures]
                task = partial(
                    self._refresh, dataset, (overrides or {}).get(dataset.name)
                )
                run_step = inheritable_thread_target(self.lake.spark)(self._step)
                futures[dataset.name] = pool.submit(
                    run_step, dataset.name, run_order, task, upstream
                )
        self._publish(futures)
        for future in futures.values():
            future.result()
        return self

    def change(self, name: str, task: TableTask) -> Update:
        """Write one table with ``task``, then refresh its summaries and publish them together."""
        return self.run(
            {name} | self.pipeline.dependents(name, Mode.COMPLETE), {name: task}
        )

    def joining(self, name: str, table: Table) -> Table:
        """Return a handle to ``table`` that writes in the same commit as dataset ``name``."""
        return self.lake.table(table.spec, self._commits[name])

    def flow(self, name: str) -> Flow:
        """Build the flow for an incremental dataset, using this run's quality gate."""
        dataset = self.pipeline[name]
        source = self.pipeline[dataset.inputs[0]]
        if isinstance(source, View):
            return Flow(
                dataset,
                source,
                self.pipeline[source.source],
                self._gate,
                self.started_at,
            )
        return Flow(dataset, None, source, self._gate, self.started_at)

    def read(self, name: str) -> DataFrame:
        """Read a dataset, pinning it so that all readers in this update see the same version."""
        with self._pinning:
            if name not in self._pinned:
                match self.pipeline[name]:
                    case Source(read=read):
                        df = read(self.lake.spark)
                    case View(source=source, columns=columns, rules=rules):
                        df = filter_valid_rows(
                            self.read(source).selectExpr(*columns), rules
                        )
                    case Stored() if name in self._commits:
                        df = self._table(name).read()
                    case Stored():
                        df = self.lake.read(name)
                self._pinned[name] = df
            return self._pinned[name]

    def log_outcome(
        self,
        name: str,
        run_order: int,
        outcome: str,
        seconds: float | None = None,
        error: Exception | None = None,
    ) -> None:
        """Append to the update log. Write errors are caught so an outage cannot abort retries."""
        _log.info(
            "%s %s in run %s%s",
            name,
            outcome,
            self.run_id,
            f": {error}" if error else "",
        )
        entry = {
            "run_id": self.run_id,
            "dataset_name": name,
            "run_order": run_order,
            "outcome": outcome,
            "error": error and str(error),
            "seconds": seconds,
        }
        try:
            update_log(self.lake).record(
                f"{self.run_id}-{name}-{uuid.uuid4().hex[:8]}", [entry]
            )
        except Exception:
            _log.exception("the outcome of %s could not be stored", name)

    def _table(self, name: str) -> Table:
        return self.lake.table(self.pipeline[name].spec, self._commits.get(name))

    def _step(
        self,
        name: str,
        run_order: int,
        task: Callable[[], None],
        upstream: Sequence[Future] = (),
    ) -> float:
        """Wait for upstream steps, run ``task`` with retries and return its duration in seconds."""
        for future in upstream:
            if error := future.exception():
                self.log_outcome(name, run_order, "skipped")
                raise error
        start_time, failures = time.monotonic(), 0
        while True:
            try:
                task()
                return time.monotonic() - start_time
            except Exception as error:
                failures += 1
                delay = get_retry_delay(error, failures, self._retries)
                outcome = "failed" if delay is None else "retried"
                self.log_outcome(
                    name, run_order, outcome, time.monotonic() - start_time, error
                )
                if delay is None:
                    raise
            time.sleep(delay)

    def _refresh(self, dataset: View | Stored, override: TableTask | None) -> None:
        if isinstance(dataset, View):
            # An incremental view is validated per micro-batch by its consumers.
            if dataset.mode is Mode.COMPLETE:
                self._gate.check(
                    dataset, self.read(dataset.source).selectExpr(*dataset.columns)
                )
            return
        table = self._table(dataset.name)
        if override:
            override(table)
        elif dataset.mode is Mode.INCREMENTAL:
            flow = self.flow(dataset.name)
            flow.start(table, partial(flow.apply, table)).wait()
            table.resume()
        else:
            first, *others = dataset.inputs
            df = dataset.query(
                self._first_input(dataset, first), *map(self.read, others)
            )
            table.overwrite(self._gate.check(dataset, df).rows)

    def _first_input(self, dataset: Stored, name: str) -> DataFrame:
        if not dataset.totals_by:
            return self.read(name)
        if self._by_differences:
            return update_running_totals(
                self.lake, dataset.name, self._table(name), dataset.totals_by
            )
        if self._shares_totals(dataset):
            return (
                self._shared_totals(dataset)
                .groupBy(*dataset.totals_by)
                .agg(*summed_totals())
            )
        return summarise(self.read(name), *dataset.totals_by)

    def _shares_totals(self, summary: Stored) -> bool:
        """Return whether another summary in this run rolls up from the same totals."""
        others = (self.pipeline[name] for name in self._commits if name != summary.name)
        return bool(summary.rolled_up_from) and any(
            isinstance(other, Stored)
            and other.rolled_up_from == summary.rolled_up_from
            and other.inputs[0] == summary.inputs[0]
            for other in others
        )

    def _shared_totals(self, summary: Stored) -> DataFrame:
        """Return the finer-grained totals, materialized as ``<input>_totals`` on first use."""
        name = summary.inputs[0]
        group_cols = summary.rolled_up_from
        with self._totalling:
            if (name, group_cols) not in self._totals:
                table = self.lake.table(
                    TableSpec(f"{name}_totals"), self._commits[summary.name]
                )
                version = table.overwrite(summarise(self.read(name), *group_cols))
                self._totals[name, group_cols] = table.read(version)
            return self._totals[name, group_cols]

    def _publish(self, futures: Mapping[str, Future]) -> None:
        """Commit each group without failures, register it in the catalog and log the outcomes."""
        failed_commits = {
            commit
            for name, commit in self._commits.items()
            if futures[name].exception()
        }
        for run_order, (name, future) in enumerate(futures.items(), start=1):
            if future.exception():
                continue
            is_withheld = self._commits.get(name) in failed_commits
            if not is_withheld:
                self._step(name, run_order, partial(self._release, self.pipeline[name]))
            self.log_outcome(
                name,
                run_order,
                "withheld" if is_withheld else "updated",
                future.result(),
            )

    def _release(self, dataset: View | Stored) -> None:
        if dataset.name in self._commits:
            self.lake.commit(self._commits[dataset.name])
        if isinstance(dataset, Stored):
            self.lake.name_table(self._table(dataset.name))
        elif self.lake.database and not isinstance(
            self.pipeline[dataset.source], Source
        ):
            source = f"{self.lake.database}.{dataset.source}"
            subquery = f"SELECT {', '.join(dataset.columns)} FROM {source}"
            query = f"SELECT * FROM ({subquery}) WHERE {valid_rows_condition(dataset.rules)}"
            self.lake.name_view(dataset.name, query, dataset.comment)
