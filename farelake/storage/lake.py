"""The data lake's output root: tables, logs and Spark catalog registration."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.storage.location import Location
from farelake.storage.snapshot import sql_string_literal
from farelake.storage.table import Table
from farelake.storage.versions import TableSpec, Version

_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_COMMITS = "_commits"


class TableMoved(ValueError):
    """Raised when a table spec's location differs from where the table is stored."""


def new_run_id() -> str:
    """Generate a unique job run ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class Journal:
    """An append-only log stored as one small JSON file per event and read as a DataFrame."""

    folder: Location
    columns: str

    def record(self, event_id: str, rows: Iterable[Mapping[str, object]]) -> None:
        """Write an event's rows idempotently, so that retries do not create duplicates."""
        file = self.folder / f"{event_id}.json"
        if not file.exists():
            metadata = {"recorded_at": datetime.now(UTC).isoformat()}
            file.create("\n".join(json.dumps({**row, **metadata}) for row in rows))

    def read(self) -> DataFrame:
        """Read all recorded rows."""
        reader = self.folder.spark.read.schema(f"{self.columns}, recorded_at timestamp")
        return reader.json([self.folder.path] if self.folder.exists() else [])


class Lake:
    """A directory of published tables.

    If ``database`` is set, updates also register their datasets in the Spark catalog so that SQL
    users can query ``database.dataset``. The ``audit`` callback is passed to every :class:`Table`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        audit: Callable[[Table, Version], None] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.database = database and _validate_identifier(database)
        self.audit = audit

    def table(self, spec: TableSpec, commit_id: str | None = None) -> Table:
        """Return the table for ``spec``, whether or not it has been written yet.

        Writes made under a ``commit_id`` are not visible until :meth:`commit` is called.
        """
        root = self._locate(spec)
        # Use a relative path for tables inside the lake so that the whole lake can be relocated.
        lake_path = (
            ".." if root.path == (self.root / spec.name).path else self.root.path
        )
        return Table(
            root, spec, self.audit, commit_id and f"{lake_path}/{_COMMITS}/{commit_id}"
        )

    def commit(self, commit_id: str) -> None:
        """Atomically publish all writes made under ``commit_id``, across all tables."""
        marker = self.root / _COMMITS / commit_id
        if not marker.exists():
            marker.create("")

    def open(self, name: str) -> Table:
        """Open a published table using its stored spec."""
        return self.table(Table.open(self._locate(TableSpec(name))).spec)

    def readers_at(self, name: str) -> list[int]:
        """Return the last version of this table consumed by each downstream table in the lake."""
        table_names = filter(_NAME.fullmatch, self.root.list_folders())
        heads = (self.table(TableSpec(table_name)).head() for table_name in table_names)
        return [head.progress[name] for head in heads if name in head.progress]

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a published table."""
        return self.table(TableSpec(name)).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``df`` and read back the new version."""
        table = self.table(TableSpec(name))
        return table.read(table.overwrite(df))

    def journal(self, name: str, schema_ddl: str) -> Journal:
        """Return the event log with the given name."""
        return Journal(self.root / "logs" / name, schema_ddl)

    def name_table(self, table: Table) -> None:
        """Register the table's latest version as a catalog view, if a database is configured."""
        if self.database:
            version = table.latest()
            columns = ", ".join(
                f"`{field.name}`{_comment_clause(field.metadata.get('comment'))}"
                for field in version.spec.schema
            )
            query = table.snapshot(version).select_sql()
            self.name_view(table.spec.name, query, version.spec.comment, f"({columns})")

    def name_view(
        self, name: str, query: str, comment: str | None, columns: str = ""
    ) -> None:
        """Register a query as a catalog view without materializing it."""
        db_location = sql_string_literal((self.root / f"{self.database}.db").path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {db_location}"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{_validate_identifier(name)} {columns}"
            f"{_comment_clause(comment)} AS {query}"
        )

    def _locate(self, spec: TableSpec) -> Location:
        """Resolve a table's directory. External tables get a pointer file for lookup by name."""
        default_dir = self.root / _validate_identifier(spec.name)
        pointer = default_dir / "location"
        spec_path = spec.location and spec.location.rstrip("/")
        if spec_path and not (pointer.exists() or (default_dir / "versions").exists()):
            pointer.create(spec_path)
        table_dir = (
            Location(self.spark, pointer.read_text())
            if pointer.exists()
            else default_dir
        )
        if spec_path and spec_path != table_dir.path:
            raise TableMoved(
                f"{spec.name} is stored in {table_dir.path}, not in {spec_path}"
            )
        return table_dir


def _validate_identifier(name: str) -> str:
    if not _NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


def _comment_clause(text: str | None) -> str:
    return f" COMMENT {sql_string_literal(text)}" if text else ""
