"""Tests for pipeline definitions and dataset failure handling during updates."""

import pytest
from pyspark.sql.types import LongType, StructType

from farelake.operators.changes import ChangeSpec
from farelake.operators.expectations import Action, Rule, RuleViolation
from farelake.plans.datasets import Mode, Pipeline, PipelineError, Source, Stored, View
from farelake.plans.gate import WithdrawalPolicy
from farelake.plans.logs import update_log
from farelake.plans.update import Update
from farelake.sources import parquet_files
from farelake.storage.versions import Batch, TableSpec
from tests.comparing import assert_rows_equal

ID_SCHEMA = StructType().add("id", LongType())
BATCH_SOURCE = Source("files", read=lambda spark: spark.range(3))
STREAM_SOURCE = Source("feed", stream=lambda spark: None)
FILE_STREAM_SOURCE = Source(
    "unopened", stream=lambda spark: None, open_files=lambda files, *_: files
)
ORDER_BY_ID = ChangeSpec(("id",), "id")


def make_complete_dataset(name, *inputs, **options):
    return Stored(TableSpec(name), Mode.COMPLETE, inputs, **options)


def make_incremental_dataset(name, *inputs, **options):
    return Stored(TableSpec(name, ID_SCHEMA), Mode.INCREMENTAL, inputs, **options)


def read_update_outcomes(lake):
    return update_log(lake).read().select("dataset_name", "outcome")


@pytest.mark.parametrize(
    ("datasets", "complaint"),
    [
        ([make_complete_dataset("a", "nowhere")], "nowhere is not a declared dataset"),
        ([make_complete_dataset("a", "b"), make_complete_dataset("b", "a")], "cycle"),
        ([make_complete_dataset("files", "files")], "declared twice"),
        ([make_incremental_dataset("a", "files")], "rows of files are rewritten"),
        (
            [
                make_incremental_dataset("a", "feed", upsert_by=ORDER_BY_ID),
                make_incremental_dataset("b", "a"),
            ],
            "a are rewritten",
        ),
        ([make_incremental_dataset("a", "feed", "feed")], "exactly one input"),
        (
            [make_complete_dataset("a", "files", upsert_by=ORDER_BY_ID)],
            "cannot take upserts",
        ),
        ([make_complete_dataset("a", "feed")], "only once it is stored"),
        (
            [View("a", Mode.INCREMENTAL, "feed"), View("b", Mode.INCREMENTAL, "a")],
            "not a view",
        ),
        (
            [FILE_STREAM_SOURCE, View("a", Mode.INCREMENTAL, "unopened")],
            "only once it is stored",
        ),
        (
            [Stored(TableSpec("a"), Mode.INCREMENTAL, ("feed",))],
            "needs a declared schema",
        ),
    ],
)
def test_rejects_invalid_pipeline_definitions(datasets, complaint):
    with pytest.raises(PipelineError, match=complaint):
        Pipeline([BATCH_SOURCE, STREAM_SOURCE, *datasets])


def test_datasets_are_topologically_sorted():
    tables = [
        make_complete_dataset("c", "b"),
        make_complete_dataset("d", "a"),
        make_complete_dataset("b", "a"),
    ]
    pipeline = Pipeline([*tables, Source("a", id)])
    assert [dataset.name for dataset in pipeline.leading_to("c")] == ["a", "b", "c"]
    assert pipeline.dependents("b") == {"c"}


def test_failure_skips_only_downstream_datasets(lake):
    positive_id_rule = Rule("Positive", "id > 0", Action.FAIL)
    pipeline = Pipeline(
        [
            BATCH_SOURCE,
            make_complete_dataset("checked", "files", rules=(positive_id_rule,)),
            View("child", Mode.COMPLETE, "checked"),
            make_complete_dataset("grandchild", "child"),
            make_complete_dataset("other", "files"),
        ]
    )
    with pytest.raises(RuleViolation, match="Positive"):
        Update(pipeline, lake, retries=3).run()
    assert_rows_equal(
        read_update_outcomes(lake),
        [
            ("checked", "failed"),
            ("child", "skipped"),
            ("grandchild", "skipped"),
            ("other", "updated"),
        ],
    )
    assert not lake.table(TableSpec("checked")).exists()


def test_transient_failure_is_retried(lake):
    errors = [OSError("storage is busy")] * 2

    def flaky_query(df):
        if errors:
            raise errors.pop()
        return df

    Update(
        Pipeline(
            [BATCH_SOURCE, make_complete_dataset("copy", "files", query=flaky_query)]
        ),
        lake,
        retries=2,
    ).run()
    assert_rows_equal(
        read_update_outcomes(lake),
        [("copy", "retried"), ("copy", "retried"), ("copy", "updated")],
    )


def test_incremental_table_applies_query_and_rules_to_new_rows_only(spark, lake):
    source_table = lake.table(TableSpec("numbers", ID_SCHEMA))
    doubled_dataset = make_incremental_dataset(
        "doubled",
        "numbers",
        query=lambda df: df.selectExpr("id * 2 AS id"),
        rules=(Rule("Positive", "id > 0", Action.DROP),),
    )
    pipeline = Pipeline(
        [Source.of_table(source_table, Mode.INCREMENTAL), doubled_dataset]
    )
    for batch_id, batch_df in enumerate((spark.range(2), spark.range(2, 4))):
        source_table.append(batch_df, Batch("test", batch_id))
        Update(pipeline, lake).run()
    assert_rows_equal(lake.read("doubled"), [(2,), (4,), (6,)])


def test_invalid_row_in_later_batch_leaves_earlier_batches_unpublished(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(parquet_files, "BATCH_BYTES", 1)
    feed_dir = str(tmp_path / "feed")
    feed = Source(
        "feed",
        stream=lambda spark: parquet_files.stream_files(spark, feed_dir, ID_SCHEMA),
    )
    positive_id_rule = Rule("Positive", "id > 0", Action.FAIL)
    upsert_dataset = make_incremental_dataset(
        "keyed", "feed", upsert_by=ORDER_BY_ID, rules=(positive_id_rule,)
    )
    pipeline = Pipeline(
        [feed, upsert_dataset, make_complete_dataset("summary", "keyed")]
    )

    def write_feed_files(*ids):
        for row_id in ids:
            spark.range(row_id, row_id + 1, numPartitions=1).write.parquet(
                feed_dir, mode="append"
            )

    write_feed_files(1)
    Update(pipeline, lake).run()
    write_feed_files(2, 0)
    with pytest.raises(RuleViolation):
        Update(pipeline, lake).run()
    assert lake.open("keyed").head().table_rows == 2
    for name in ("keyed", "summary"):
        assert_rows_equal(lake.read(name), [(1,)])
    Update(pipeline, lake, withdrawal=WithdrawalPolicy.ALL).run()
    assert_rows_equal(lake.read("summary"), [(1,), (2,)])
