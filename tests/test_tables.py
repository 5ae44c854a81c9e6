"""Tests for table writes: versioning, history, exactly-once appends, catalog registration and compaction."""

import threading
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from farelake.operators.changes import upsert
from farelake.operators.conform import SchemaMismatch
from farelake.operators.upkeep import compact, data_folders, live_files
from farelake.plans.taxi import BRONZE_INCREMENTAL
from farelake.rides import RIDE_CHANGE_SPEC
from farelake.storage.lake import Lake, TableMoved
from farelake.storage.versions import Batch, WriteKind
from farelake.streaming.runner import STREAM, CheckpointLostError, TableStream
from tests.building import make_dataframe, make_trip
from tests.comparing import assert_rows_equal, to_tuples
from tests.measuring import stages_run

BRONZE_SPEC = BRONZE_INCREMENTAL.spec
STRING_RIDE_ID_FIELD = StructField("ride_id", StringType())


def make_rides_df(spark, *ride_ids):
    return make_dataframe(
        spark,
        [
            make_trip(ride_id, vendor_id=(None, 1, 2)[ride_id % 3])
            for ride_id in ride_ids
        ],
    )


def collect_ride_ids(df):
    return sorted(row.ride_id for row in df.collect())


def refuse(table, version):
    raise OSError("storage went away")


def test_overwrite_replaces_rows_and_keeps_old_versions_readable(spark, lake):
    table = lake.table(BRONZE_SPEC)
    first_version = table.overwrite(make_rides_df(spark, 1, 2, 3))
    snapshot_df = table.read()
    table.overwrite(make_rides_df(spark, 4))
    assert collect_ride_ids(table.read()) == [4]
    assert (
        collect_ride_ids(snapshot_df)
        == collect_ride_ids(table.read(first_version))
        == [1, 2, 3]
    )
    assert_rows_equal(snapshot_df, to_tuples(make_rides_df(spark, 1, 2, 3)))


def test_partial_write_failure_preserves_previous_version(spark, lake):
    table = lake.table(BRONZE_SPEC)
    table.overwrite(make_rides_df(spark, 1))
    failing_col = F.when(F.col("ride_id") == 3, F.raise_error("boom")).otherwise(
        F.col("cab_number")
    )
    with pytest.raises(PySparkException):
        table.overwrite(
            make_rides_df(spark, 2, 3)
            .repartition(2)
            .withColumn("cab_number", failing_col)
        )
    assert collect_ride_ids(table.read()) == [1]


def test_empty_table_preserves_schema(spark, lake):
    empty_df = lake.publish(
        "nothing", spark.range(5).filter("id < 0").groupBy("id").count()
    )
    assert (
        empty_df.dtypes == [("id", "bigint"), ("count", "bigint")]
        and empty_df.isEmpty()
    )


def test_table_spec_and_history_persist_across_sessions(spark, lake):
    table = lake.table(BRONZE_SPEC)
    table.create()
    table.append(make_rides_df(spark, 1, 2), Batch("feed", 0))
    table.append(make_rides_df(spark), Batch("feed", 1))
    reopened = Lake(spark.newSession(), lake.root.path).open(BRONZE_SPEC.name)
    assert reopened.spec == BRONZE_SPEC
    assert_rows_equal(
        reopened.history().drop("dataset_name", "committed_at"),
        [(0, "create", 0, 0), (1, "append", 2, 2), (2, "append", 0, 2)],
    )


@pytest.mark.parametrize(
    "change",
    [
        {"partition_by": "ride_id"},
        {"schema": StructType([STRING_RIDE_ID_FIELD, *BRONZE_SPEC.schema[1:]])},
    ],
    ids=["partitioning", "type"],
)
def test_changed_spec_allows_overwrite_but_rejects_append_and_upsert(
    spark, lake, change
):
    lake.table(BRONZE_SPEC).append(make_rides_df(spark, 1), Batch("feed", 0))
    altered_table = lake.table(replace(BRONZE_SPEC, **change))
    with pytest.raises(SchemaMismatch, match="ride_id"):
        altered_table.append(make_rides_df(spark, 2), Batch("feed", 1))
    with pytest.raises(SchemaMismatch, match="ride_id"):
        upsert(altered_table, make_rides_df(spark, 2), RIDE_CHANGE_SPEC)
    assert collect_ride_ids(altered_table.read()) == [1]
    assert altered_table.overwrite(make_rides_df(spark, 2, 3)).table_rows == 2


def test_latest_returns_most_recent_of_many_versions(lake):
    table = lake.table(BRONZE_SPEC)
    for version_number in range(20):
        version = table.add_column(f"fee_{version_number}", DoubleType())
        assert version.table_version == table.latest().table_version == version_number


def test_folders_are_needed_by_recent_versions_and_lagging_streams(spark, lake):
    table = lake.table(BRONZE_SPEC)
    versions = [table.append(make_rides_df(spark, ride_id)) for ride_id in (1, 2)]
    versions += [table.overwrite(make_rides_df(spark, 1, 2, 3)) for _ in range(3)]
    folders_df = data_folders(table, kept_versions=2, readers_at=[0]).select(
        "folder", "is_needed"
    )
    folder_paths = [
        f"{table.root.path}/data/{version.segments[-1].name}" for version in versions
    ]
    assert dict(folders_df.collect()) == dict(
        zip(folder_paths, [False, True, False, True, True])
    )


def test_changing_location_of_existing_table_raises(lake, tmp_path):
    lake.table(BRONZE_SPEC).create()
    with pytest.raises(TableMoved):
        lake.table(replace(BRONZE_SPEC, location=str(tmp_path / "elsewhere")))


def test_second_commit_from_same_base_version_is_rejected(spark, lake):
    table = lake.table(BRONZE_SPEC)
    base_version = table.create()
    table.rewrite(base_version, WriteKind.OVERWRITE, (), make_rides_df(spark, 1))
    with pytest.raises(FileExistsError):
        table.rewrite(base_version, WriteKind.OVERWRITE, (), make_rides_df(spark, 2))
    assert collect_ride_ids(table.read()) == [1]


def test_batch_is_appended_and_streamed_exactly_once_despite_writer_failure(
    spark, lake
):
    source = lake.table(BRONZE_SPEC)
    sink = lake.table(replace(BRONZE_SPEC, name="copy"))
    with pytest.raises(OSError):
        replace(source, audit=refuse).append(
            make_rides_df(spark, 1, 2), Batch("feed", 0)
        )
    TableStream(source, sink, sink.append).wait()
    assert source.read().isEmpty() and sink.read().isEmpty()
    for _ in range(2):
        assert (
            source.append(make_rides_df(spark, 1, 2), Batch("feed", 0)).table_rows == 2
        )
    TableStream(source, sink, sink.append).wait()
    assert collect_ride_ids(source.read()) == collect_ride_ids(sink.read()) == [1, 2]


def test_stream_crash_after_commit_does_not_reapply_batch(spark, lake):
    source = lake.table(BRONZE_SPEC)
    sink = lake.table(replace(BRONZE_SPEC, name="copy"))
    source.append(make_rides_df(spark, 1, 2, 3), Batch("feed", 0))

    def append_then_fail(df, batch):
        refuse(sink, sink.append(df, batch))

    with pytest.raises(OSError):
        TableStream(source, sink, append_then_fail).wait()
    TableStream(source, sink, sink.append).wait()
    assert_rows_equal(sink.read(), to_tuples(source.read()))


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, lake):
    table = lake.table(BRONZE_SPEC)
    table.append(make_rides_df(spark, 1), Batch(STREAM, 4))
    with pytest.raises(CheckpointLostError):
        TableStream(table, table, table.append)


def test_stream_stop_finishes_in_flight_batch_without_starting_another(spark, lake):
    source = lake.table(BRONZE_SPEC)
    sink = lake.table(replace(BRONZE_SPEC, name="copy"))
    source.append(make_rides_df(spark, 1))
    batch_started = threading.Event()
    allow_finish = threading.Event()
    batch_log = []

    def blocking_append(df, batch):
        batch_log.append("begun")
        batch_started.set()
        allow_finish.wait(60)
        sink.append(df, batch)
        batch_log.append("finished")

    stream = TableStream(source, sink, blocking_append, "10 milliseconds")
    assert batch_started.wait(60)
    source.append(make_rides_df(spark, 2))
    threading.Timer(0.5, allow_finish.set).start()
    stream.stop()
    assert (
        stream.wait()
        and batch_log == ["begun", "finished"]
        and collect_ride_ids(sink.read()) == [1]
    )
    TableStream(source, sink, sink.append).wait()
    assert collect_ride_ids(sink.read()) == [1, 2]


def test_catalog_entry_reflects_latest_version(spark, tmp_path, tiny_buckets):
    lake = Lake(spark, str(tmp_path / "a lake's root"), database="named_tables")
    table = lake.table(replace(BRONZE_SPEC, bucket_by="ride_id"))
    name = f"named_tables.{BRONZE_SPEC.name}"
    table.create()
    initial_trips = [make_trip(1), make_trip(2, vendor_id=None), make_trip(3)]
    for changes in ([], initial_trips, [make_trip(1, total_amount=11.0)]):
        upsert(table, make_dataframe(spark, changes), RIDE_CHANGE_SPEC)
        lake.name_table(table)
        assert spark.table(name).dtypes == table.read().dtypes
        assert_rows_equal(spark.table(name), to_tuples(table.read()))
    assert len(table.latest().segments) > 1 and spark.table(name).count() == 3
    assert spark.catalog.getTable(name).description == BRONZE_SPEC.comment
    assert "primary key" in spark.catalog.listColumns(name)[0].description


def test_added_column_is_null_for_existing_rows_in_direct_and_catalog_reads(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"), database="widened_tables")
    table = lake.table(BRONZE_SPEC)
    first_version = table.append(make_rides_df(spark, 1))
    assert table.add_column("fee", DoubleType()).segments == first_version.segments
    with pytest.raises(SchemaMismatch, match="already"):
        table.add_column("FEE", DoubleType())
    table.append(make_rides_df(spark, 2).withColumn("Fee", F.lit(1.5)))
    table.append(make_rides_df(spark, 3))
    lake.name_table(table)
    for df in (table.read(), spark.table(f"widened_tables.{BRONZE_SPEC.name}")):
        assert_rows_equal(df.select("ride_id", "fee"), [(1, None), (2, 1.5), (3, None)])


def test_compaction_writes_one_file_per_partition_and_new_stream_reads_them(
    spark, lake
):
    source = lake.table(BRONZE_SPEC)
    sink = lake.table(replace(BRONZE_SPEC, name="copy"))
    for batch_id, ride_ids in enumerate([(1, 2, 3), (3, 4, 6), (7, 9)]):
        source.append(make_rides_df(spark, *ride_ids), Batch("feed", batch_id))
    expected_rows = to_tuples(source.read())
    compacted = compact(source)
    assert_rows_equal(live_files(source).select("partition"), [(None,), (1,), (2,)])
    assert (
        compacted.table_rows == 8
        and compact(source).table_version == compacted.table_version
    )
    assert source.appended(None, compacted).segments == compacted.segments
    TableStream(source, sink, sink.append).wait()
    folders_df = data_folders(source, 1, lake.readers_at(BRONZE_SPEC.name))
    assert_rows_equal(folders_df.select("is_needed"), [(False,)] * 3 + [(True,)])
    assert_rows_equal(source.read(), expected_rows)
    assert_rows_equal(sink.read(), expected_rows)


def test_empty_table_has_no_files_to_list_or_compact(spark, lake):
    table = lake.table(BRONZE_SPEC)
    for write in (
        table.create,
        lambda: table.append(make_rides_df(spark), Batch("feed", 0)),
    ):
        assert write().table_version == compact(table).table_version
        assert (
            live_files(table).isEmpty()
            and data_folders(table, kept_versions=1).isEmpty()
        )


def test_compaction_splits_large_partition_into_multiple_files(spark, lake):
    table = lake.table(BRONZE_SPEC)
    for batch_id in range(9):
        table.append(
            make_dataframe(spark, [make_trip(batch_id + 1)]), Batch("feed", batch_id)
        )
    max_file_bytes = live_files(table).agg(F.max("bytes")).first()[0]
    compact(table, target_bytes=max_file_bytes * 9 // 2)
    assert live_files(table).count() == 2
    assert collect_ride_ids(table.read()) == list(range(1, 10))


def test_append_and_compaction_do_not_buffer_rows_with_default_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    table = Lake(session, str(tmp_path)).table(BRONZE_SPEC)
    df = session.range(100_000, numPartitions=2).selectExpr(
        "id AS ride_id",
        "int(nullif(id % 3, 0)) AS vendor_id",
        *(f"NULL AS {name}" for name in BRONZE_SPEC.schema.names[2:]),
    )
    with stages_run(session) as append_stages:
        table.append(df)
    with stages_run(session) as compaction_stages:
        compact(table)
    assert (
        append_stages[-1].peak_memory_bytes
        == compaction_stages[-1].peak_memory_bytes
        == 0
    )
    assert live_files(table).count() == 3 and table.read().distinct().count() == 100_000
    assert session.conf.getAll == original_conf
