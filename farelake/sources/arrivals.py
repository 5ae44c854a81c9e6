"""Discover newly landed files without collecting their names on the driver.

Spark's file stream source sends the full directory listing to the driver on every trigger, and each
new file once more. Here the executors list the directory and anti-join it with a table of ingested
files, so a trigger returns only counts to the driver, regardless of the number of files.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from farelake.sources.landing import (
    delivered_name,
    intake_time,
    list_files,
    stored_name,
)
from farelake.storage.location import Location
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec, Version, WriteKind

# Maximum total file size per batch, unless overridden by the reader options.
BATCH_BYTES = 64 * 2**30
# Approximate number of new files that each task assigns to batches.
TASK_FILES = 1_000_000

# Paths that Spark's file sources ignore: markers and in-progress files, but not ``_name=value``.
_HIDDEN = r"/\.|/_[^/=]*(/|\z)|\._COPYING_(/|\z)"
_MILLIS = {
    "us": 0.001,
    "": 1,
    "ms": 1,
    "s": 1e3,
    "m": 6e4,
    "min": 6e4,
    "h": 36e5,
    "d": 864e5,
}

_TAKEN_FILES = TableSpec(
    "taken_files",
    StructType()
    .add("uri", StringType())
    .add("size_bytes", LongType())
    .add("modified_millis", LongType())
    .add("batch", LongType())
    .add("trigger", LongType()),
)


@dataclass(frozen=True)
class WatchedFolder:
    """A directory to stream as rows of ``uri``, ``size_bytes``, ``file_name`` and ``landed_at``.

    Only file names that match ``glob`` are included. A file is skipped if its modification time is
    more than ``max_age_millis`` before that of the newest file already ingested.
    """

    location: Location
    batch_bytes: int = BATCH_BYTES
    glob: str | None = None
    max_age_millis: int | None = None

    @classmethod
    def with_options(
        cls, location: Location, options: Mapping[str, str]
    ) -> WatchedFolder:
        """Create an instance from Spark file stream options, given with lower-case keys."""
        if (batch_bytes := int(options.get("maxbytespertrigger", BATCH_BYTES))) <= 0:
            raise ValueError("maxBytesPerTrigger must be positive")
        max_age = (
            _parse_duration_ms(options["maxfileage"])
            if "maxfileage" in options
            else None
        )
        return cls(location, batch_bytes, options.get("pathglobfilter"), max_age)

    def listed(self) -> DataFrame:
        """List the current files with their ``uri``, ``size_bytes`` and ``modified_millis``."""
        files = list_files(
            self.location.spark, self.location.path, with_uris=True, hidden=_HIDDEN
        )
        if self.glob is not None:
            files = files.filter(
                stored_name(F.col("uri")).rlike(_glob_to_regex(self.glob))
            )
        modified_millis = F.unix_millis("modified_at").alias("modified_millis")
        return files.select("uri", "size_bytes", modified_millis)


class IngestedFileLog:
    """Log of the files that a stream has ingested from a directory, stored as a table in ``root``."""

    def __init__(self, folder: WatchedFolder, root: Location):
        self._folder = folder
        self._taken = Table(root, _TAKEN_FILES)

    def batches(self, trigger: int) -> Iterator[tuple[int, DataFrame]]:
        """Yield batches of files not ingested by earlier triggers, oldest first, with increasing ids.

        Files are logged before they are yielded. A retried trigger first replays its earlier batches
        against the current directory listing, since a corrupt file may have been removed.
        """
        base = self._taken.head()
        batch_marker = Batch("trigger", trigger)
        ingested = self._taken.read(base)
        if base.has_applied(batch_marker):
            pending = ingested.filter(F.col("trigger") == trigger).select(
                "uri", "batch"
            )
            available = self._folder.listed().join(pending.hint("merge"), "uri")
            yield from _iter_file_batches(pending, available)

        new_files = self._unknown(ingested)
        if not (file_count := new_files.count()):
            return
        first_batch_id = (
            ingested.agg(F.max("batch")).first()[0] + 1 if base.segments else 0
        )
        batched = (
            new_files.repartitionByRange(
                math.ceil(file_count / TASK_FILES), "modified_millis", "uri"
            )
            .sortWithinPartitions("modified_millis", "uri")
            .withColumn(
                "batch",
                first_batch_id + F.spark_partition_id().cast("bigint") * file_count,
            )
        )
        batched = batched.mapInArrow(
            partial(_assign_batch_ids, self._folder.batch_bytes), batched.schema
        )
        log_entries = batched.withColumn("trigger", F.lit(trigger).cast("bigint"))
        base = self._merged(base)
        version = self._taken.rewrite(
            base, WriteKind.APPEND, base.segments, log_entries, batch_marker
        )
        appended = self._taken.appended(base.table_version, version).read()
        yield from _iter_file_batches(appended, appended)

    def _unknown(self, ingested: DataFrame) -> DataFrame:
        files = self._folder.listed()
        max_age = self._folder.max_age_millis
        if max_age is not None and (
            latest_mtime := ingested.agg(F.max("modified_millis")).first()[0]
        ):
            files = files.filter(F.col("modified_millis") >= latest_mtime - max_age)
        # Use a sort-merge join: a broadcast join would collect the ingested URIs on the driver.
        return files.join(ingested.select("uri").hint("merge"), "uri", "left_anti")

    def _merged(self, base: Version) -> Version:
        """Run size-tiered compaction once there are at least four segments of similar size.

        This keeps both the number of segments to list and write amplification low.
        """
        size_tiers = defaultdict(list)
        for segment in base.segments:
            size_tiers[segment.rows.bit_length() // 2].append(segment)
        snapshot = self._taken.snapshot(base)
        candidates = snapshot.of(max(size_tiers.values(), key=len, default=()))
        if len(candidates.segments) < 4:
            return base
        rows = candidates.read().hint("rebalance")
        return self._taken.rewrite(
            base, WriteKind.COMPACT, snapshot.without(candidates).segments, rows
        )


def _iter_file_batches(
    log_entries: DataFrame, files: DataFrame
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each batch id in ``log_entries`` together with its non-empty ``files``."""
    name = stored_name(F.col("uri"))
    columns = (
        "uri",
        "size_bytes",
        delivered_name(name).alias("file_name"),
        intake_time(name, F.timestamp_millis("modified_millis")).alias("landed_at"),
    )
    for (batch_id,) in sorted(log_entries.select("batch").distinct().collect()):
        yield batch_id, files.filter(f"batch = {batch_id} AND size_bytes > 0").select(
            *columns
        )


def _assign_batch_ids(
    max_bytes: int, arrow_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign files in order to batches of up to ``max_bytes``; an oversized file gets its own."""
    offset, batch_bytes = 0, 0
    for arrow_batch in arrow_batches:
        batch_ids = []
        for base_id, size in zip(
            arrow_batch["batch"].to_pylist(), arrow_batch["size_bytes"].to_pylist()
        ):
            if batch_bytes and batch_bytes + size > max_bytes:
                offset, batch_bytes = offset + 1, 0
            batch_bytes += size
            batch_ids.append(base_id + offset)
        yield pa.record_batch(
            [*arrow_batch.columns[:-1], batch_ids], schema=arrow_batch.schema
        )


def _parse_duration_ms(duration: str) -> int:
    match = re.fullmatch(r"(-?[0-9]+)([a-z]*)", str(duration).strip().lower())
    if not match or match[2] not in _MILLIS:
        raise ValueError(f"{duration} is not a duration such as 90s, 12h or 7d")
    return int(int(match[1]) * _MILLIS[match[2]])


def _glob_to_regex(glob: str) -> str:
    """Convert a glob to a regex, supporting ``*``, ``?``, ``[a-z]``, ``[!a-z]`` and ``{a,b}``."""
    parts, depth = [], 0
    for token in re.findall(r"\\.|\[(?:\\.|[^\]])+\]|.", glob, re.DOTALL):
        if len(token) > 2:
            parts.append(re.sub(r"^\[!", "[^", token))
        elif token == "{" or depth and token in ",}":
            parts.append({"{": "(?:", ",": "|", "}": ")"}[token])
            depth += (token == "{") - (token == "}")
        else:
            parts.append({"*": ".*", "?": "."}.get(token) or re.escape(token[-1]))
    return rf"(?s)\A(?:{''.join(parts)})\z"
