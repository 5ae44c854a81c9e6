"""Materialize intermediate results in shared storage, with scoped cleanup.

Materialized results survive executor loss and are deleted once they are no longer needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from farelake.session import PARQUET_WRITE_OPTIONS, scratch_folder, writing_unsorted

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Ordered from innermost to outermost scope.
_active_scratch_spaces: ContextVar[tuple[ExitStack, ...]] = ContextVar(
    "scratch_spaces", default=()
)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the folders :func:`materialize` wrote in this block or decorated function."""
    with ExitStack() as cleanup_stack:
        token = _active_scratch_spaces.set(
            (cleanup_stack, *_active_scratch_spaces.get())
        )
        try:
            yield
        finally:
            _active_scratch_spaces.reset(token)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for jobs that run within the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new scratch folder to truncate its lineage and free its shuffle files.

    Set ``keep`` if the result is read after the enclosing :func:`scratch_space` exits. It is then
    retained until the parent scope exits, or indefinitely if there is no parent scope.
    """
    return materialize_with_cleanup(df, keep)[0]


def materialize_with_cleanup(
    df: DataFrame, keep: bool = False, read_by: Sequence[str] = (), repeats: bool = True
) -> tuple[DataFrame, Callable[[], None]]:
    """Like :func:`materialize`, but also return a callback that deletes the folder early.

    ``read_by`` lists partition columns for partition pruning; they must have low cardinality.
    Set ``repeats=False`` to disable dictionary encoding, e.g. for hashes and packed numbers.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "rows")
    _write_parquet(df, folder, read_by, repeats)
    cleanup = _register_cleanup(spark, folder, keep)
    return spark.read.schema(df.schema).parquet(folder), cleanup


def materialize_split(
    dfs: Sequence[DataFrame], keep_condition: Column
) -> tuple[DataFrame, DataFrame, Callable[[], None]]:
    """Materialize the union of ``dfs`` and split it on ``keep_condition``.

    Return the retained rows, the temporary rows, and a callback that deletes the temporary rows.
    Each input is computed once, sequentially, to limit how many shuffle files exist at a time.
    """
    spark = dfs[0].sparkSession
    folder = scratch_folder(spark, "rows")
    dfs = [df.withColumn("is_kept", keep_condition.cast("int")) for df in dfs]
    with writing_unsorted(spark):
        for i, df in enumerate(dfs):
            _write_parquet(
                df, folder, ["is_kept"], repeats=False, mode="append" if i else "error"
            )
    _register_cleanup(spark, folder, keep=True)
    union_df = spark.read.schema(dfs[0].schema).parquet(folder)
    retained_df, temp_df = (
        union_df.filter(f"is_kept = {flag}").drop("is_kept") for flag in (1, 0)
    )
    return retained_df, temp_df, partial(_delete_folder, spark, f"{folder}/is_kept=0")


def _register_cleanup(
    spark: SparkSession, folder: str, keep: bool
) -> Callable[[], None]:
    cleanup = partial(_delete_folder, spark, folder)
    if scopes := _active_scratch_spaces.get()[1 if keep else 0 :]:
        scopes[0].callback(cleanup)
    return cleanup


def _write_parquet(
    df: DataFrame,
    folder: str,
    read_by: Sequence[str],
    repeats: bool,
    mode: str = "error",
) -> None:
    options = PARQUET_WRITE_OPTIONS | (
        {} if repeats else {"parquet.enable.dictionary": "false"}
    )
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**options).parquet(folder, mode, partitionBy=read_by or None)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )
