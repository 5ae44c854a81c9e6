"""Table specifications and per-version metadata."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.operators.conform import SchemaMismatch
from farelake.storage.snapshot import Segment

HISTORY_COLUMNS = (
    "table_version bigint, write_kind string, input_rows bigint, table_rows bigint, "
    "committed_at timestamp"
)


class WriteKind(StrEnum):
    """The write operations recorded in a table's history."""

    CREATE = "create"
    OVERWRITE = "overwrite"
    APPEND = "append"
    MERGE = "merge"
    COMPACT = "compact"
    REBUILD = "rebuild"
    WITHDRAW = "withdraw"
    ADD_COLUMN = "add_column"
    RESUME = "resume"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and physical layout.

    If ``schema`` is omitted, it is taken from the data written. ``rebalance`` shuffles rows by
    partition and splits skewed partitions so that tasks do not each write a file per partition;
    the shuffle is not worth its cost for low-cardinality partition columns. ``bucket_by`` is an
    integer SQL expression that merges use to divide the table into range buckets. ``location``
    defaults to a directory named after the table under the lake root.
    """

    name: str
    schema: StructType | None = None
    partition_by: str | None = None
    rebalance: bool = False
    bucket_by: str | None = None
    comment: str | None = None
    location: str | None = None

    def arrange(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        """Rebalance ``df`` by ``leading_columns`` and the partition column, if enabled."""
        columns = (
            [*leading_columns, self.partition_by]
            if self.partition_by
            else leading_columns
        )
        return df.hint("rebalance", *columns) if self.rebalance else df

    def require_fit(self, existing: TableSpec) -> None:
        """Raise ``SchemaMismatch`` if the layout or schema is incompatible with ``existing``."""
        layouts = (self.partition_by, existing.partition_by), (
            self.bucket_by,
            existing.bucket_by,
        )
        for new, old in layouts:
            if new != old:
                raise SchemaMismatch(
                    new or old, f"changes the layout of {self.name}; rebuild it"
                )
        declared_columns = [column.simpleString() for column in self.schema or ()]
        for index, column in enumerate(existing.schema or ()):
            if declared_columns[index : index + 1] != [column.simpleString()]:
                raise SchemaMismatch(
                    column.name, f"has changed in {self.name}; rebuild it"
                )


@dataclass(frozen=True)
class Batch:
    """An idempotency key of writer and batch number. A table applies each batch at most once."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


@dataclass(frozen=True)
class Version:
    """Metadata for one table version.

    ``progress`` holds the last batch applied per writer and is committed atomically with the data.
    If ``commit`` names a marker file, readers see version ``fallback`` until that file exists.
    """

    spec: TableSpec
    table_version: int = -1
    write_kind: str = WriteKind.CREATE
    committed_at: str = ""
    input_rows: int = 0
    segments: Sequence[Segment] = ()
    progress: Mapping[str, int] = field(default_factory=dict)
    commit: str | None = None
    fallback: int = -1

    @property
    def table_rows(self) -> int:
        """The number of rows in this version."""
        return sum(segment.rows for segment in self.segments)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this version already includes ``batch``."""
        return batch is not None and self.progress.get(batch.writer, -1) >= batch.number

    def to_json(self) -> str:
        """Serialize the version metadata to JSON."""
        spec = replace(self.spec, schema=self.spec.schema.jsonValue())
        return json.dumps(
            asdict(replace(self, spec=spec)) | {"table_rows": self.table_rows}
        )

    @classmethod
    def from_json(cls, text: str) -> Version:
        """Deserialize version metadata from JSON."""
        record = json.loads(text)
        del record["table_rows"]
        spec = record["spec"] | {
            "schema": StructType.fromJson(record["spec"]["schema"])
        }
        segments = [Segment(**segment) for segment in record["segments"]]
        return cls(**record | {"spec": TableSpec(**spec), "segments": segments})
