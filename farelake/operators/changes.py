"""Change data capture (CDC): apply upserts and deletes to a table, and diff its versions."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.ranges import bucket_index
from farelake.operators.frames import union_by_name
from farelake.operators.joins import anti_join
from farelake.storage.snapshot import BUCKET, Snapshot
from farelake.storage.table import Table
from farelake.storage.versions import Batch, TableSpec, Version, WriteKind

# Target rows per bucket. A bucket is split when it would exceed twice this size.
BUCKET_ROWS = 50_000_000


@dataclass(frozen=True)
class ChangeSpec:
    """The key columns that identify a row and the sequence column that orders its versions.

    Changes matching the SQL condition ``deletes`` delete their key instead of upserting it.
    """

    keys: tuple[str, ...]
    sequence: str
    deletes: str | None = None


def latest_per_key(rows: DataFrame, order: ChangeSpec) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest sequence value; null keys are equal.

    Ties go to the highest values of the remaining columns, compared left to right with nulls
    lowest. This total order makes the result independent of arrival order, batch boundaries and
    duplicates. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in (*order.keys, order.sequence)
    ]
    latest = rows.groupBy(*order.keys).agg(
        F.max(F.struct(order.sequence, *value_cols)).alias("_newest")
    )
    return latest.select(
        *(c if c in order.keys else f"_newest.{c}" for c in rows.columns)
    )


def upsert(
    table: Table,
    changes: DataFrame,
    order: ChangeSpec,
    batch: Batch | None = None,
    input_rows: int | None = None,
    deletions: DataFrame | None = None,
    restated: DataFrame | None = None,
) -> Version:
    """Insert new keys and replace older versions of existing keys.

    Keys are matched across all partitions, so a row whose partition value changes is removed from
    its old partition. Each row in ``deletions`` deletes its key unless a strictly newer row exists,
    and is stored as a tombstone to suppress late-arriving older rows. All stored state for the
    ``restated`` keys is discarded first. Pass ``input_rows`` if the change count is already known.
    """
    changes, tombstone_cols = table.bind(changes), [*order.keys, order.sequence]
    input_dfs = (df for df in (changes, deletions, restated) if df is not None)
    affected_keys = union_by_name(df.select(*order.keys) for df in input_dfs)

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        if restated is not None:
            existing_df = anti_join(existing_df, restated, order.keys)
        row_versions = existing_df.unionByName(changes)
        if deletions is None:
            return latest_per_key(row_versions, order)
        tombstones = _tombstone_table(table, tombstone_cols)
        tombstone_version = upsert(
            tombstones,
            deletions.select(*tombstone_cols),
            order,
            batch,
            restated=restated,
        )
        tombstone_buckets, _ = _find_affected_buckets(
            tombstones, tombstone_version, affected_keys, input_rows
        )
        # The _deleted flag is the first tiebreaker, so a delete wins when sequence values are equal.
        candidates = union_by_name(
            [tombstone_buckets.read().withColumn("_deleted", F.lit(True)), row_versions]
        )
        return (
            latest_per_key(candidates, order)
            .filter("_deleted IS NULL")
            .select(*changes.columns)
        )

    return merge(table, affected_keys, apply_changes, batch, input_rows)


def merge(
    table: Table,
    affected_rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
    input_rows: int | None = None,
) -> Version:
    """Rewrite the buckets that ``affected_rows`` map to, keeping the rest without reading them.

    ``merge_fn`` takes the existing rows of those buckets and returns their full new contents.
    Buckets are range-based, so the write scales with the input rather than the table, and version
    metadata has one entry per bucket regardless of the number of merges. Only counts are collected
    to the driver.
    """
    base, spec = table.resume(), table.spec
    if base.has_applied(batch):
        return base
    affected_buckets, incoming_counts = _find_affected_buckets(
        table, base, affected_rows, input_rows
    )
    existing_df = affected_buckets.read()
    values = union_by_name(
        df.selectExpr(f"{_bucket_expr(spec)} AS value")
        for df in (existing_df, affected_rows)
    )
    bounds = _compute_split_bounds(base, incoming_counts, values)
    df, bucket_cols = merge_fn(existing_df), []
    if len(bounds) > 1:
        df, bucket_cols = df.withColumn(
            BUCKET, bucket_index(_bucket_expr(spec), bounds[1:])
        ), [BUCKET]
    kind = WriteKind.MERGE if table.rebuilt_from is None else WriteKind.REBUILD
    unchanged_segments = table.snapshot(base).without(affected_buckets).segments
    input_rows = sum(incoming_counts.values()) if input_rows is None else input_rows
    return table.rewrite(
        base,
        kind,
        unchanged_segments,
        spec.arrange(df, *bucket_cols),
        batch,
        input_rows,
        bounds,
    )


def diff_versions(
    table: Table,
    old: Version,
    new: Version,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys whose ``compare_cols`` differ between two versions of a keyed table.

    The result has ``change_kind`` (insert, update or delete), ``changed_columns`` for updates, and
    both rows as the structs ``old`` and ``new``. Buckets shared by both versions are not read.
    """
    before = table.snapshot(old)
    after = table.snapshot(new)
    old_df = (
        before.without(after).read().select(*keys, F.struct(*compare_cols).alias("old"))
    )
    new_df = (
        after.without(before).read().select(*keys, F.struct(*compare_cols).alias("new"))
    )
    changed_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
    )
    kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changed_cols = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in compare_cols
    )
    return changed_df.select(
        *keys,
        kind.alias("change_kind"),
        F.when(kind == "update", F.concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        "old",
        "new",
    )


def _bucket_expr(spec: TableSpec) -> str:
    return spec.bucket_by or "0"


def _bucket_lower_bounds(version: Version) -> list[int | None]:
    """Return each bucket's lower bound. The first bucket is unbounded below and holds nulls."""
    return [None, *(segment.low for segment in version.segments[1:])]


def _find_affected_buckets(
    table: Table, version: Version, rows: DataFrame, input_rows: int | None
) -> tuple[Snapshot, dict[int, int]]:
    """Return the buckets that ``rows`` map to and the maximum number of rows each can gain.

    The scan is skipped if ``input_rows`` is known and the table has not been split. A count of 0
    still needs a scan: it excludes deletions and restated keys, which affect a bucket without
    adding rows.
    """
    split_points = _bucket_lower_bounds(version)[1:]
    if None in split_points:
        raise ValueError(
            f"{table.spec.name} has been appended to, so it cannot take merges"
        )
    if input_rows and not split_points:
        return table.snapshot(version), {0: input_rows}
    bucket = bucket_index(_bucket_expr(table.spec), split_points).alias(BUCKET)
    counts = dict(rows.select(bucket).groupBy(BUCKET).count().collect())
    affected_segments = (
        segment for index, segment in enumerate(version.segments) if index in counts
    )
    return table.snapshot(version).of(affected_segments), counts


def _compute_split_bounds(
    base: Version, incoming_counts: Mapping[int, int], values: DataFrame
) -> list[int | None]:
    """Return the affected buckets' lower bounds, plus ``value`` quantiles to split oversized ones."""
    old_bounds = _bucket_lower_bounds(base)
    existing_counts = [segment.rows for segment in base.segments] or [0]
    bounds = {old_bounds[bucket] for bucket in incoming_counts} or {None}
    sizes = {
        bucket: existing_counts[bucket] + count
        for bucket, count in incoming_counts.items()
    }
    if oversized := {
        bucket: size for bucket, size in sizes.items() if size > 2 * BUCKET_ROWS
    }:
        values = values.filter(bucket_index("value", old_bounds[1:]).isin(*oversized))
        num_buckets = math.ceil(sum(oversized.values()) / BUCKET_ROWS)
        probabilities = [i / num_buckets for i in range(1, num_buckets)]
        split_points = (
            values.agg(
                F.percentile_approx("value", probabilities, 10 * num_buckets)
            ).first()[0]
            or []
        )
        bounds |= {
            point
            for point in split_points
            if bisect_right(old_bounds, point, 1) - 1 in oversized
        }
    return sorted(bounds, key=lambda bound: (bound is not None, bound))


def _tombstone_table(table: Table, columns: Sequence[str]) -> Table:
    """Return the table of latest deletes per key. Only merges read it, so it needs no commit."""
    schema = StructType([table.spec.schema[name] for name in columns])
    name = f"{table.spec.name}_deleted"
    bucket_by = table.spec.bucket_by
    spec = TableSpec(name, schema, rebalance=True, bucket_by=bucket_by)
    return replace(table, root=table.root / "deleted", spec=spec, commit=None)
