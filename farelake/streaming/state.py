"""Table-backed streaming state: append-only deduplicated sets and running sums."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.values import null_safe_isin
from farelake.operators.changes import merge
from farelake.operators.frames import cached, union_by_name
from farelake.storage.lake import Lake, new_run_id
from farelake.storage.snapshot import Snapshot
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec, Version
from farelake.streaming.runner import StreamSource, TableStream

# Maximum number of row hashes to broadcast (tens of megabytes in memory).
MAX_BROADCAST_KEYS = 1_000_000


def start_stateful_stream(
    lake: Lake,
    source: StreamSource,
    state_specs: Sequence[TableSpec],
    apply: Callable[..., object],
    interval: str | None,
    prepare: Callable[[DataFrame], DataFrame],
) -> TableStream:
    """Start a stream that calls ``apply(df, batch, *tables)`` with the tables in ``state_specs``.

    The first table is the output, which ``apply`` writes last. When rows are removed from the
    source table, all state tables are rebuilt in one pass over the remaining rows, because a
    deduplicated set does not track which other rows would have produced the same entry. Readers
    see the old tables until the new ones are published atomically.
    """
    tables = [lake.table(spec) for spec in state_specs]

    def process_batch(df: DataFrame, batch: Batch) -> None:
        apply(df, batch, *tables)

    def rebuild_state(df: DataFrame, batch: Batch) -> None:
        commit_id = new_run_id()
        staged_tables = [lake.table(spec, commit_id) for spec in state_specs]
        for table in staged_tables:
            table.start_over()
        apply(df, batch, *staged_tables)
        lake.commit(commit_id)

    return TableStream(
        source, tables[0], process_batch, interval, prepare, rebuild_state
    )


def append_deduplicated(
    table: Table, df: DataFrame, key_cols: Sequence[str], batch: Batch
) -> Snapshot:
    """Append one row per key that is not yet in the table, and return the appended rows.

    Key comparison is null-safe. Incoming and existing rows share one aggregation, so duplicates are
    reduced to one row per task before the only shuffle. Among incoming duplicates, the row whose
    non-key columns sort first is kept. The partition column must be generated from ``key_cols``.
    """
    base_version = table.latest()
    if base_version.has_applied(batch):
        return table.appended(base_version.table_version - 1, base_version)
    df = table.bind(df)
    combined_df = df.withColumn("_is_new", F.lit(True))
    if base_version.table_rows:
        combined_df = union_by_name(
            [combined_df, _find_duplicate_candidates(table, df, key_cols)]
        )

    value_cols = [
        name for name in df.columns if name not in (*key_cols, table.spec.partition_by)
    ]
    aggregates = [(F.count("_is_new") == F.count("*")).alias("_is_unseen")]
    if value_cols:
        aggregates.append(F.min(F.struct(*value_cols)).alias("_first"))
    # Group by the hash first so that sorting on these keys rarely has to compare whole rows.
    new_df = (
        combined_df.groupBy(F.xxhash64(*key_cols), *key_cols)
        .agg(*aggregates)
        .filter("_is_unseen")
    )
    version = table.append(
        new_df.select(*key_cols, *(f"_first.{name}" for name in value_cols)), batch
    )
    return table.appended(base_version.table_version, version)


def _find_duplicate_candidates(
    table: Table, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the existing keys in the partitions that ``df`` touches.

    For a small batch, the key hashes are broadcast to filter out non-matching keys, which avoids
    shuffling weeks of existing rows.
    """
    partition_col = table.spec.partition_by
    partition_counts = dict(df.groupBy(partition_col).count().collect())
    existing_df = (
        table.read()
        .filter(null_safe_isin(partition_col, partition_counts))
        .select(*key_cols)
    )
    if sum(partition_counts.values()) > MAX_BROADCAST_KEYS:
        return existing_df
    hashes_df = F.broadcast(df.select(F.xxhash64(*key_cols).alias("_hash")))
    return existing_df.join(
        hashes_df, F.xxhash64(*key_cols) == F.col("_hash"), "left_semi"
    )


def upsert_sums(
    table: Table, increments_df: DataFrame, key_cols: Sequence[str], batch: Batch
) -> Version:
    """Add increments to the table's per-key sums, once per batch. All non-key columns are summed."""
    with cached(table.bind(increments_df)) as bound_df:
        sums = [
            F.sum(name).alias(name) for name in bound_df.columns if name not in key_cols
        ]
        return merge(
            table,
            bound_df,
            lambda old_df: union_by_name([old_df, bound_df])
            .groupBy(*key_cols)
            .agg(*sums),
            batch,
        )
