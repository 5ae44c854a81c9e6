"""Tests for keyed upserts and version diffs, using a plain Python reference implementation."""

import math
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from farelake.operators.changes import ChangeSpec, diff_versions, upsert
from farelake.operators.upkeep import live_files
from farelake.session import materialise
from farelake.storage.versions import Batch, TableSpec
from tests.building import INF, NAN, make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.measuring import stages_run

SCHEMA = (
    StructType()
    .add("ride", LongType())
    .add("vendor", IntegerType())
    .add("sent", IntegerType())
    .add("zone", IntegerType())
    .add("amount", DoubleType())
)
CHANGE_ORDER = ChangeSpec(keys=("ride", "vendor"), sequence="sent")

CHANGE_STRATEGY = st.tuples(
    st.sampled_from([None, -(2**63), 1, 2, 2**63 - 1]),
    st.sampled_from([None, 1]),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, 1.0, INF, NAN]),
)


def make_changes_df(spark, rows):
    return make_dataframe(spark, [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def create_table(lake):
    name = f"rides_{uuid.uuid4().hex}"
    spec = TableSpec(
        name, SCHEMA, partition_by="zone", rebalance=True, bucket_by="ride"
    )
    return lake.table(spec)


def get_latest_records(rows):
    def sort_key(row):
        return [
            (0, 0) if v is None else (2, 0) if math.isnan(v) else (1, v)
            for v in row[2:]
        ]

    return {row[:2]: row for row in sorted(rows, key=sort_key)}.values()


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.lists(CHANGE_STRATEGY, max_size=10), min_size=2, max_size=3))
def test_upsert_is_independent_of_order_batching_and_replay(
    spark, lake, tiny_buckets, batches
):
    table = create_table(lake)
    for batch in [*batches, batches[0]]:
        upsert(table, make_changes_df(spark, batch), CHANGE_ORDER)
    expected = get_latest_records(row for batch in batches for row in batch)
    assert_rows_equal(table.read(), expected)
    assert table.latest().table_rows == len(expected)


def test_upsert_moves_row_between_partitions_without_rewriting_others(
    spark, lake, tiny_buckets
):
    table = create_table(lake)
    upsert(
        table,
        make_changes_df(
            spark, [(1, 1, 1, 1, 5.0), (2, 1, 1, 1, 5.0), (3, 1, 1, 2, 5.0)]
        ),
        CHANGE_ORDER,
    )
    unaffected_files = to_tuples(live_files(table).filter("partition = 2"))
    upsert(table, make_changes_df(spark, [(1, 1, 2, 3, 6.0)]), CHANGE_ORDER)
    assert_rows_equal(table.read().filter("zone = 1"), [(2, 1, 1, 1, 5.0)])
    assert_rows_equal(table.read().filter("zone = 3"), [(1, 1, 2, 3, 6.0)])
    assert_rows_equal(live_files(table).filter("partition = 2"), unaffected_files)


def test_small_batches_do_not_accumulate_segments(spark, lake):
    table = create_table(lake)
    for ride_id in range(3):
        version = upsert(
            table,
            make_changes_df(spark, [(ride_id, 1, 1, 1, 5.0)]),
            CHANGE_ORDER,
            Batch("feed", ride_id),
        )
    assert len(version.segments) == 1 and version.table_rows == 3
    replayed = upsert(
        table,
        make_changes_df(spark, [(9, 1, 1, 1, 5.0)]),
        CHANGE_ORDER,
        Batch("feed", 2),
    )
    assert replayed.table_version == version.table_version


def test_upserts_rewrite_only_affected_buckets_without_growing_metadata(
    spark, lake, small_buckets
):
    table = create_table(lake)
    rides = [(2**40 * (i % 3) + i, 1, 0, i % 2, 5.0) for i in range(200)]
    first = version = upsert(table, make_changes_df(spark, rides), CHANGE_ORDER)
    assert (
        len(first.segments) == 10
        and max(segment.rows for segment in first.segments) < 30
    )
    for sequence, (ride_id, *_) in enumerate(rides[::17], start=1):
        previous = version
        version = upsert(
            table,
            make_changes_df(spark, [(ride_id, 1, sequence, 7, 1.0)]),
            CHANGE_ORDER,
        )
        assert len(set(version.segments) - set(previous.segments)) == 1
    assert len(version.segments) == 10 and version.table_rows == 200
    assert len(version.to_json()) < len(first.to_json()) + 10
    assert table.read().filter("zone = 7").count() == 12


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(st.lists(CHANGE_STRATEGY, min_size=4), st.lists(CHANGE_STRATEGY)),
        min_size=2,
        max_size=2,
    )
)
def test_delete_keeps_only_strictly_newer_rows_regardless_of_arrival_order(
    spark, lake, tiny_buckets, batches
):
    table = create_table(lake)
    for changes, deletions in [*batches, batches[0]]:
        upsert(
            table,
            make_changes_df(spark, changes),
            CHANGE_ORDER,
            deletions=make_changes_df(spark, deletions),
        )
    tombstones = [row for _, deletions in batches for row in deletions]
    assert_rows_equal(
        table.read(),
        (
            row
            for row in get_latest_records(
                row for changes, _ in batches for row in changes
            )
            if all(
                tombstone[:2] != row[:2] or (tombstone[2] or 0) < (row[2] or 0)
                for tombstone in tombstones
            )
        ),
    )


def test_upsert_with_row_count_scans_changes_once_for_single_bucket_table(spark, lake):
    edge_case_rows = [
        (None, None, None, None, None),
        (1, None, 1, 1, NAN),
        (1, None, 2, None, 5.0),
    ] * 2
    table = create_table(lake)
    changes_df = materialise(make_changes_df(spark, edge_case_rows))
    for stored_row_count in (0, 2):
        with stages_run(spark) as stages:
            version = upsert(
                table, changes_df, CHANGE_ORDER, input_rows=len(edge_case_rows)
            )
        assert_rows_equal(table.read(), get_latest_records(edge_case_rows))
        assert version.input_rows == len(edge_case_rows)
        assert (
            sum(stage.read_rows for stage in stages)
            == len(edge_case_rows) + stored_row_count
        )


def test_upsert_with_row_count_buckets_table_then_rewrites_only_affected_bucket(
    spark, lake, small_buckets
):
    table = create_table(lake)
    rides = [(ride_id, 1, 0, 1, 5.0) for ride_id in range(100)]
    first = upsert(
        table, make_changes_df(spark, rides), CHANGE_ORDER, input_rows=len(rides)
    )
    second = upsert(
        table, make_changes_df(spark, [(99, 1, 1, 1, 6.0)]), CHANGE_ORDER, input_rows=1
    )
    assert (
        len(first.segments) == 5
        and len(set(second.segments) - set(first.segments)) == 1
    )
    assert_rows_equal(table.read(), [*rides[:-1], (99, 1, 1, 1, 6.0)])


def test_upsert_with_zero_row_count_skips_rewrite_unless_it_has_deletions(spark, lake):
    table = create_table(lake)
    empty_df = make_changes_df(spark, [])
    rides = [(1, None, 1, 1, 5.0), (2, 1, 1, 1, 5.0)]
    first = upsert(table, make_changes_df(spark, rides), CHANGE_ORDER, input_rows=2)
    assert (
        upsert(table, empty_df, CHANGE_ORDER, input_rows=0).segments == first.segments
    )
    upsert(
        table,
        empty_df,
        CHANGE_ORDER,
        input_rows=0,
        deletions=make_changes_df(spark, rides[:1]),
    )
    assert_rows_equal(table.read(), rides[1:])
    upsert(
        table,
        make_changes_df(spark, rides),
        CHANGE_ORDER,
        input_rows=2,
        deletions=empty_df,
    )
    assert_rows_equal(table.read(), rides[1:])


def test_diff_lists_inserts_updates_and_deletes_but_not_unchanged_rows(
    spark, lake, tiny_buckets
):
    table = create_table(lake)
    first_batch = [(1, None, 1, 1, NAN), (2, 1, 1, 1, 5.0), (3, 1, 1, 2, 5.0)]
    second_batch = [(1, None, 2, 1, NAN), (2, 1, 2, None, 6.0), (4, 1, 2, None, None)]
    old, new = (
        upsert(table, make_changes_df(spark, rows), CHANGE_ORDER)
        for rows in (first_batch, second_batch)
    )

    def diff(before, after):
        diff_df = diff_versions(
            table, before, after, CHANGE_ORDER.keys, ("zone", "amount")
        )
        return diff_df.select("ride", "change_kind", "changed_columns")

    assert_rows_equal(
        diff(old, new), [(2, "update", "zone,amount"), (4, "insert", None)]
    )
    assert_rows_equal(
        diff(new, old), [(2, "update", "zone,amount"), (4, "delete", None)]
    )
