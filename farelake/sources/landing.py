"""The landing folder: where deliveries lie, putting archived files back, and listing it.

A file's intake time is its modification time, or the time of the run that takes it in. Most stores
cannot set the former, so a file landed from an archive carries its original time in its name
instead: ``landed-<microseconds>-<name>``.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import StrEnum
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelake.functions.csv_cells import Dialect
from farelake.functions.times import utc_date
from farelake.schemas import TRIP
from farelake.storage.location import Location

# Supported Spark reader options, split into CSV dialect options and streaming source options.
DIALECT_OPTIONS = {
    "sep": "sep",
    "delimiter": "sep",
    "quote": "quote",
    "header": "header",
    "nullvalue": "null_value",
    "timestampformat": "timestamp_format",
}
STREAM_OPTIONS = ("maxbytespertrigger", "maxfileage", "pathglobfilter")

_STAMPED_NAME = r"^landed-(-?[0-9]{1,18})-(.*)\z"

_ENTRY_COLUMNS = (
    "path string, uri string, is_folder boolean, size_bytes bigint, micros bigint"
)
_ENTRY_TYPES = (pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64())


class IntakeTime(StrEnum):
    """Source of the ingestion time that orders a ride's versions: file time or run time."""

    FILE = "file"
    CLOCK = "clock"


@dataclass(frozen=True)
class Landing:
    """Landing zone paths and CSV reader options.

    ``csv_options`` accepts :data:`DIALECT_OPTIONS` and :data:`STREAM_OPTIONS`, case-insensitively.
    """

    parquet_trips: str
    csv_trips: str
    zones: str
    zone_editions: str
    csv_options: Mapping[str, str] = field(default_factory=dict)
    intake: IntakeTime = IntakeTime.FILE

    def __post_init__(self) -> None:
        if unsupported := self._options.keys() - {*DIALECT_OPTIONS, *STREAM_OPTIONS}:
            raise ValueError(f"{min(unsupported)} is not a supported CSV reader option")

    @classmethod
    def under(cls, root: str) -> Landing:
        """Create a configuration with the default directory layout under ``root``."""
        names = (
            "taxi_trips.parquet",
            "trip_csv",
            "taxi_zones.parquet",
            "taxi_zone_editions.parquet",
        )
        return cls(*(f"{root}/{name}" for name in names))

    @property
    def dialect(self) -> Dialect:
        """The CSV dialect. Headerless files are read in the trip schema's column order."""
        options = self._options
        kwargs = {
            DIALECT_OPTIONS[name]: options[name]
            for name in options.keys() & DIALECT_OPTIONS
        }
        header = str(kwargs.pop("header", True)).lower() == "true"
        return Dialect(**kwargs, header=header, columns=tuple(TRIP.names))

    @property
    def stream_options(self) -> dict[str, str]:
        """The streaming reader options that control file selection and micro-batch size."""
        return {
            name: value
            for name, value in self._options.items()
            if name in STREAM_OPTIONS
        }

    @property
    def _options(self) -> dict[str, str]:
        return {name.lower(): value for name, value in self.csv_options.items()}


def stored_name(uri: Column) -> Column:
    """Extract the URL-decoded file name from a URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def delivered_name(name: Column) -> Column:
    """Recover a file's original name from its stored name, removing any timestamp prefix."""
    original_name = F.try_url_decode(F.regexp_extract(name, _STAMPED_NAME, 2))
    return F.coalesce(F.when(name.rlike(_STAMPED_NAME), original_name), name)


def intake_time(name: Column, modified_at: Column) -> Column:
    """Parse the ingestion time from a stored file name, falling back to ``modified_at``."""
    micros = F.regexp_extract(name, _STAMPED_NAME, 1).try_cast("bigint")
    return F.coalesce(F.timestamp_micros(micros), modified_at)


def land_files(archive_df: DataFrame, landing_dir: str, stamped: bool = True) -> None:
    """Write the text of each (``file_name``, ``landed_at``, ``csv_text``) row verbatim to a file.

    Executors write the files into one subdirectory per day so that listing can be parallelized too.
    Each file is renamed into place only when complete, and task retries reuse the same names, so a
    stream on the directory reads each file exactly once and never sees a partial write. If
    ``stamped`` is false, the name has no timestamp prefix, and on a mounted file system
    ``landed_at`` becomes the modification time.
    """
    uri = Location(archive_df.sparkSession, landing_dir).arrow_uri
    name = F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A"))
    # Escape extensions other than .csv, such as .gz, or readers would try to decompress the text.
    name = F.regexp_replace(name, r"^\.|\.(?!csv\z)", "%2E")
    micros = F.unix_micros("landed_at")
    name = F.concat_ws("-", F.lit("landed"), micros, name) if stamped else name
    files_df = archive_df.select(
        utc_date("landed_at").cast("string"),
        F.regexp_replace(name, "^_", "%5F"),
        micros,
        F.col("csv_text").cast("binary"),
    )

    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, root = fs.FileSystem.from_uri(uri)
        ensure_dir = functools.cache(filesystem.create_dir)
        for day, name, micros, content in rows:
            ensure_dir(f"{root}/{day}")
            temp_path = f"{root}/{day}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content)
            if not stamped and isinstance(filesystem, fs.LocalFileSystem):
                os.utime(temp_path, ns=(micros * 1_000,) * 2)
            filesystem.move(temp_path, f"{root}/{day}/{name}")

    files_df.foreachPartition(write_partition)


def list_files(
    spark: SparkSession,
    landing_dir: str,
    with_uris: bool = False,
    hidden: str = "/[_.]",
) -> DataFrame:
    """List the name, size, path and modification time of each landed file without opening it.

    Spark's file sources skip empty files, which an inventory needs to report, so executors list the
    directory instead: the top level once, then the subdirectories in parallel. Paths matching
    ``hidden`` are excluded; marker and temporary files start with ``_`` or ``.``.
    """
    location = Location(spark, landing_dir)
    expand = functools.partial(_expand_folders, location.arrow_uri)
    is_visible = ~F.col("path").rlike(hidden)
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder"
    )
    return (
        root_df.mapInArrow(functools.partial(expand, False), _ENTRY_COLUMNS)
        .filter(is_visible)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(functools.partial(expand, True), _ENTRY_COLUMNS)
        .filter(is_visible & ~F.col("is_folder"))
        .select(
            delivered_name(F.substring_index("path", "/", -1)).alias("file_name"),
            "size_bytes",
            F.concat(F.lit(location.path), "path").alias("file_path"),
            F.timestamp_micros("micros").alias("modified_at"),
            *(["uri"] if with_uris else []),
        )
    )


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row with its entries, passing file rows through unchanged."""
    filesystem, root = fs.FileSystem.from_uri(uri)

    def to_row(entry: fs.FileInfo) -> tuple:
        path = entry.path.removeprefix(root)
        micros = entry.mtime_ns and entry.mtime_ns // 1_000
        return path, uri + quote(path), not entry.is_file, entry.size, micros

    names = [column.split()[0] for column in _ENTRY_COLUMNS.split(",")]
    for batch in batches:
        if len(files := batch.filter(pc.invert(batch["is_folder"]))):
            # Rebuild the batch: all batches in a task must share a schema, including nullability.
            yield pa.record_batch(files.columns, names)
        for dir_path in batch["path"].filter(batch["is_folder"]).to_pylist():
            selector = fs.FileSelector(
                root + dir_path, allow_not_found=True, recursive=recursive
            )
            for entries in batched(
                map(to_row, filesystem.get_file_info(selector)), 10_000
            ):
                yield pa.record_batch(
                    list(map(pa.array, zip(*entries), _ENTRY_TYPES)), names
                )
