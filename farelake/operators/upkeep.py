"""Table maintenance: compact small files, delete rows and find unreferenced data folders."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import semi_join, anti_join
from farelake.storage.snapshot import SEGMENT, list_data_files
from farelake.storage.table import Table
from farelake.storage.versions import Version, WriteKind

TARGET_FILE_BYTES = 128 * 2**20


def live_files(table: Table, version: Version | None = None) -> DataFrame:
    """List a version's data files with their ``path``, ``segment``, ``bytes`` and ``partition``."""
    return table.snapshot(version).list_files(table.spec.partition_by)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Version:
    """Compact appended segments whose average file size is under a quarter of ``target_bytes``.

    Each partition gets one task per output file, so large partitions are still written in parallel
    and no partition's file count increases. Readers see the compacted files with the new version.
    Streams that consumed the old segments do not reprocess their rows, and new streams start from
    the compacted segment.
    """
    base = table.resume()
    snapshot = table.snapshot(base)
    avg_sizes = (
        live_files(table, base).groupBy(SEGMENT).agg(F.avg("bytes").alias("bytes"))
    )
    segment_names = {
        row[SEGMENT]
        for row in avg_sizes.filter(F.col("bytes") < target_bytes / 4).collect()
    }
    candidates = snapshot.of(
        segment for segment in snapshot.segments if segment.name in segment_names
    )
    partitions = candidates.list_files(table.spec.partition_by).groupBy("partition")
    plan = [
        (value, num_files, min(num_files, math.ceil(size / target_bytes)))
        for value, num_files, size in partitions.agg(
            F.count("*"), F.sum("bytes")
        ).collect()
    ]
    if all(num_files == target_files for _, num_files, target_files in plan):
        return base

    df = candidates.read()
    partition = F.expr(table.spec.partition_by or "NULL")
    task_id = F.lit(0)
    num_tasks = 0
    for value, _, target_files in plan:
        assigned_id = num_tasks + F.pmod(F.hash(*df.columns), F.lit(target_files))
        task_id = F.when(partition.eqNullSafe(value), assigned_id).otherwise(task_id)
        num_tasks = num_tasks + target_files
    compacted_df = df.repartitionById(num_tasks, task_id)
    return table.rewrite(
        base, WriteKind.COMPACT, snapshot.without(candidates).segments, compacted_df
    )


def remove_rows(table: Table, deletions: DataFrame, keys: Sequence[str]) -> Version:
    """Delete rows whose keys appear in ``deletions``, rewriting only the affected segments."""
    base = table.resume()
    snapshot = table.snapshot(base)
    matched_segments = (
        semi_join(snapshot.read(with_segment=True), deletions, keys)
        .select(SEGMENT)
        .distinct()
    )
    segment_names = {row[SEGMENT] for row in matched_segments.collect()}
    if not segment_names:
        return base
    affected = snapshot.of(
        segment for segment in snapshot.segments if segment.name in segment_names
    )
    remaining_df = table.spec.arrange(anti_join(affected.read(), deletions, keys))
    return table.rewrite(
        base, WriteKind.WITHDRAW, snapshot.without(affected).segments, remaining_df
    )


def data_folders(
    table: Table, kept_versions: int, readers_at: Iterable[int] = ()
) -> DataFrame:
    """List each data ``folder`` with its size and an ``is_needed`` flag.

    A folder is needed if a retained version references it, or if a reader at one of the
    ``readers_at`` versions has yet to consume it: later appends or, for a bucketed table, the
    buckets the reader will subtract. Do not call this during a write to the table, since a folder
    not yet recorded in a version appears unreferenced.
    """
    head = table.head()
    min_version = max(table.latest().table_version + 1 - max(kept_versions, 1), 0)
    retained = [
        table.version(number) for number in range(min_version, head.table_version + 1)
    ]
    for reader_version in readers_at:
        retained.append(
            table.version(reader_version)
            if table.spec.bucket_by
            else table.appended(reader_version, head)
        )
    segment_names = {segment.name for entry in retained for segment in entry.segments}
    data_dir = table.snapshot(head).data
    return (
        list_data_files(data_dir.spark, [data_dir.path] if data_dir.exists() else [])
        .groupBy(SEGMENT)
        .agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        .select(
            F.concat(F.lit(f"{data_dir.path}/"), SEGMENT).alias("folder"),
            "files",
            "bytes",
            F.col(SEGMENT).isin(segment_names).alias("is_needed"),
        )
    )
