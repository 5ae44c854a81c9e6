"""Dataset declarations and validation of the pipeline dependency graph."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.operators.changes import ChangeSpec
from farelake.operators.expectations import Rule
from farelake.sources.arrivals import WatchedFolder
from farelake.storage.table import Table
from farelake.storage.versions import TableSpec, WriteKind


class Mode(StrEnum):
    """Whether an update processes all of a dataset's rows or only the new ones."""

    COMPLETE = "complete"
    INCREMENTAL = "incremental"


class PipelineError(ValueError):
    """Raised for an invalid pipeline definition, before any data is written."""


@dataclass(frozen=True)
class Source:
    """An external data source: ``read`` returns all rows and ``stream`` provides new rows.

    For a stream of whole files, ``open_files`` parses a micro-batch into rows, given the files, the
    target table's schema and the run timestamp.
    """

    name: str
    read: Callable[[SparkSession], DataFrame] | None = None
    stream: Callable[[SparkSession], DataFrame | Table | WatchedFolder] | None = None
    open_files: Callable[[DataFrame, StructType, datetime], DataFrame] | None = None

    inputs = ()

    @classmethod
    def of_table(cls, table: Table, mode: Mode) -> Source:
        """Wrap a published table that another job overwrites or, if incremental, appends to."""
        stream = (lambda spark: table) if mode is Mode.INCREMENTAL else None
        return cls(table.spec.name, lambda spark: table.read(), stream)

    @property
    def mode(self) -> Mode:
        """Incremental if the source supports streaming, otherwise complete."""
        return Mode.INCREMENTAL if self.stream else Mode.COMPLETE


@dataclass(frozen=True)
class View:
    """A non-materialized SQL projection of one dataset, with quality rules on the result."""

    name: str
    mode: Mode
    source: str
    columns: tuple[str, ...] = ("*",)
    rules: tuple[Rule, ...] = ()
    comment: str | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        """The names of the datasets that this view reads."""
        return (self.source,)


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged; the default query for a single-input table."""
    return rows


@dataclass(frozen=True)
class Stored:
    """A published table defined by ``query`` over ``inputs``, with quality rules on the result.

    A complete table is overwritten on each update. An incremental table applies ``query`` to the
    new rows of its single input and appends them, or upserts them by key if ``upsert_by`` is set.

    With ``totals_by``, the first input is pre-aggregated into ride totals grouped by those columns,
    which an update can also maintain incrementally. Summaries with the same input and the same
    finer grain in ``rolled_up_from`` share one scan when they are updated together.
    """

    spec: TableSpec
    mode: Mode
    inputs: tuple[str, ...]
    query: Callable[..., DataFrame] = unchanged
    rules: tuple[Rule, ...] = ()
    upsert_by: ChangeSpec | None = None
    totals_by: tuple[str, ...] = ()
    rolled_up_from: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The table's name."""
        return self.spec.name

    @property
    def write_kind(self) -> WriteKind:
        """The write mode used by an update: overwrite, merge or append."""
        if self.mode is Mode.COMPLETE:
            return WriteKind.OVERWRITE
        return WriteKind.MERGE if self.upsert_by else WriteKind.APPEND


Dataset = Source | View | Stored


class Pipeline:
    """A validated DAG of datasets, iterated in topological order."""

    def __init__(self, datasets: Iterable[Dataset]):
        self._by_name: dict[str, Dataset] = {}
        for dataset in datasets:
            if dataset.name in self._by_name:
                raise PipelineError(f"{dataset.name} is declared twice")
            self._by_name[dataset.name] = dataset
        for dataset in self._by_name.values():
            _check_modes(dataset, [self[name] for name in dataset.inputs])
        dependencies = {name: dataset.inputs for name, dataset in self._by_name.items()}
        try:
            self._order = list(TopologicalSorter(dependencies).static_order())
        except CycleError as error:
            raise PipelineError(
                f"datasets form a cycle: {' -> '.join(error.args[1])}"
            ) from None

    def __iter__(self) -> Iterator[Dataset]:
        return (self._by_name[name] for name in self._order)

    def __getitem__(self, name: str) -> Dataset:
        if name not in self._by_name:
            raise PipelineError(f"{name} is not a declared dataset")
        return self._by_name[name]

    def leading_to(self, *names: str) -> Pipeline:
        """Return a pipeline of the named datasets and all their upstream dependencies."""
        required = {self[name].name for name in names}
        for name in reversed(self._order):
            if name in required:
                required.update(self[name].inputs)
        return Pipeline(dataset for dataset in self if dataset.name in required)

    def dependents(self, name: str, mode: Mode | None = None) -> set[str]:
        """Return all transitive dependents, traversing only datasets of ``mode`` if given."""
        reachable = {self[name].name}
        for dataset in self:
            if reachable.intersection(dataset.inputs) and mode in (None, dataset.mode):
                reachable.add(dataset.name)
        return reachable - {name}

    def linked(self, names: Iterable[str]) -> list[set[str]]:
        """Group the named datasets into connected components by their direct dependencies."""
        groups: list[set[str]] = []
        for name in sorted(names, key=self._order.index):
            upstream = [
                group for group in groups if group.intersection(self[name].inputs)
            ]
            groups = [
                *(group for group in groups if group not in upstream),
                {name}.union(*upstream),
            ]
        return groups

    def replacing(self, *datasets: Dataset) -> Pipeline:
        """Return a copy with the given datasets added, replacing any with the same names."""
        return Pipeline(
            (self._by_name | {dataset.name: dataset for dataset in datasets}).values()
        )


def _check_modes(dataset: Dataset, inputs: list[Dataset]) -> None:
    """Validate that a dataset's mode is compatible with its settings and inputs.

    An incremental dataset needs a single append-only input so that new rows can be identified.
    """
    if dataset.mode is Mode.COMPLETE:
        if isinstance(dataset, Stored) and dataset.upsert_by:
            raise PipelineError(
                f"{dataset.name} is complete, so it cannot take upserts"
            )
        for source in inputs:
            if isinstance(source, Source) and source.read is None:
                raise PipelineError(
                    f"{dataset.name} can read {source.name} only once it is stored"
                )
    elif not isinstance(dataset, Source):
        if len(inputs) != 1:
            raise PipelineError(
                f"{dataset.name} is incremental, so it takes exactly one input"
            )
        (source,) = inputs
        if source.mode is Mode.COMPLETE or (
            isinstance(source, Stored) and source.upsert_by
        ):
            raise PipelineError(
                f"{dataset.name} is incremental, but the rows of {source.name} are rewritten"
            )
        if isinstance(dataset, View) and isinstance(source, View):
            raise PipelineError(
                f"{dataset.name} must read a table or a source, not a view"
            )
        if (
            isinstance(dataset, View)
            and isinstance(source, Source)
            and source.open_files
        ):
            raise PipelineError(
                f"{dataset.name} can read {source.name} only once it is stored"
            )
        if isinstance(dataset, Stored) and dataset.spec.schema is None:
            raise PipelineError(
                f"{dataset.name} is incremental, so it needs a declared schema"
            )
