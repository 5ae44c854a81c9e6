"""Table snapshots: scans over the Parquet directories that make up one table version."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.storage.location import Location

# Segment directories are named ``write=<name>/bucket=<number>``. Scans can add this as a column.
WRITE = "write"
BUCKET = "bucket"
SEGMENT = "segment"

_SEGMENT_SQL = (
    f"regexp_extract(_metadata.file_path, '.*/({WRITE}=[^/]+/{BUCKET}=[0-9]+)/')"
)

# Spark's placeholder for a null partition value in a directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Segment:
    """A directory of immutable files: ``rows`` records with the table's first ``width`` columns.

    In a bucketed table, it covers the key range from ``low`` up to the next segment's ``low``.
    """

    name: str
    rows: int
    width: int
    low: int | None = None


@dataclass(frozen=True)
class Snapshot:
    """A set of segments under one data directory.

    Segment directories use Hive-style partition names, so any set of them is a single Parquet scan
    with Spark's usual partition pruning and filter pushdown.
    """

    data: Location
    schema: StructType
    segments: Sequence[Segment] = ()

    def of(self, segments: Iterable[Segment]) -> Snapshot:
        """Return a copy of this snapshot with its segments replaced by ``segments``."""
        return replace(self, segments=list(segments))

    def without(self, other: Snapshot) -> Snapshot:
        """Return a copy of this snapshot excluding the segments in ``other``."""
        excluded = set(other.segments)
        return self.of(segment for segment in self.segments if segment not in excluded)

    def read(self, with_segment: bool = False) -> DataFrame:
        """Read the snapshot, optionally adding each row's segment name as :data:`SEGMENT`."""
        reader = self.data.spark.read.schema(self.schema)
        if self.segments:
            reader = reader.option("basePath", self.data.path)
        columns = [f"`{name}`" for name in self.schema.names]
        if with_segment:
            columns.append(f"{_SEGMENT_SQL} AS {SEGMENT}")
        return reader.parquet(*self._folders()).selectExpr(*columns)

    def list_files(self, partition_by: str | None) -> DataFrame:
        """List each file's :data:`SEGMENT`, ``bytes`` and ``partition`` without opening it."""
        partition = F.lit(None).cast("int")
        if partition_by:
            raw_value = F.regexp_extract("path", f".*/{partition_by}=([^/]*)/", 1)
            partition = F.nullif(raw_value, F.lit(_NULL_PARTITION))
            partition = partition.try_cast(self.schema[partition_by].dataType)
        return list_data_files(self.data.spark, self._folders()).withColumn(
            "partition", partition
        )

    def select_sql(self) -> str:
        """Build a SQL query equivalent to :meth:`read`, for use in a catalog view."""
        column_counts = sorted({segment.width for segment in self.segments})
        return " UNION ALL ".join(
            self._select_sql(count) for count in column_counts or [0]
        )

    def _select_sql(self, column_count: int) -> str:
        columns = ", ".join(
            f"CAST({f'`{field.name}`' if index < column_count else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS `{field.name}`"
            for index, field in enumerate(self.schema)
        )
        names = [
            segment.name for segment in self.segments if segment.width == column_count
        ]
        if not names:
            return f"SELECT {columns} WHERE false"
        location = self.data / (
            names[0] if len(names) == 1 else f"{{{','.join(names)}}}"
        )
        base_path = sql_string_literal(self.data.path)
        return f"SELECT {columns} FROM parquet.`{location.path}` WITH ('basePath' = {base_path})"

    def _folders(self) -> list[str]:
        return [f"{self.data.path}/{segment.name}" for segment in self.segments]


def list_data_files(spark: SparkSession, directories: list[str]) -> DataFrame:
    """Recursively list the ``path``, :data:`SEGMENT` and ``bytes`` of each data file."""
    files_df = spark.read.format("binaryFile").load(
        directories, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "path", f"{_SEGMENT_SQL} AS {SEGMENT}", "length AS bytes"
    )


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
