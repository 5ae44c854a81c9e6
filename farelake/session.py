"""Spark session configuration and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.app.name": "farelake",
    # Unattended runs do not need the Spark UI.
    "spark.ui.enabled": "false",
    # Cache generated classes across batches and share them between streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing each column's call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PARQUET_WRITE_OPTIONS = {
    # As fast as Snappy on trip data, with nearly 20% smaller files.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # About 150 MB of trips, so that files stay small enough to rewrite regardless of task size.
    "maxRecordsPerFile": "5000000",
    # Smaller row groups improve data skipping and use less memory per open writer.
    "parquet.block.size": str(32 * 2**20),
    # Ids and timestamps have high cardinality, so a dictionary would be built and then discarded.
    "parquet.enable.dictionary#ride_id": "false",
    "parquet.enable.dictionary#pickup_time": "false",
    "parquet.enable.dictionary#drop_time": "false",
    # No reader uses the size statistics or the _SUCCESS marker.
    "parquet.size.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Parquet pages already have checksums. Avoid Hadoop's .crc sidecars on mounted file systems.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# With one concurrent writer per vendor, Bronze rows need no sort before they are written.
_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "8"

_unsorted_writes: Counter[SparkSession] = Counter()
_unsorted_writes_lock = threading.Lock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return the application's session; ``settings`` extend or override :data:`STARTUP_SETTINGS`."""
    builder = SparkSession.builder.config(map=STARTUP_SETTINGS | (settings or {}))
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for the performance settings that the deployment has left unset.

    Only :func:`build_session` calls this; caller-provided sessions are left unchanged.
    Results do not depend on these settings, or on the session's time zone or ANSI mode.
    """
    defaults = {
        # The legacy INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # The JIT compiles larger methods poorly or not at all, and CSV parsing generates one.
        "spark.sql.codegen.hugeMethodLimit": "4000",
        _OPEN_FILES_KEY: _OPEN_FILES,
        # Keep a sketch per location and month in memory; the default sort fallback is at 128 keys.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Even a small delivery writes hundreds of partition files, so keep all cores busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # Landed files are tiny. The default 4 MB open cost would limit a task to 32 of them.
        "spark.sql.files.openCostInBytes": "32k",
        # One listing task per core instead of one per partition directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            max(8, spark.sparkContext.defaultParallelism)
        ),
    }
    if _is_local(spark):
        # Target size for splitting skewed partitions. The 64 MB default suits cluster-scale tables.
        defaults["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "16m"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def writing_unsorted(spark: SparkSession, enable: bool = True) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that tasks need not sort rows by partition.

    Spark only exposes this as a session setting. A value set by the deployment is preserved;
    otherwise the setting is reference-counted and unset when the last concurrent write finishes.

    If ``enable`` is false, the block only prevents the setting from being unset. A partitioned write
    planned with the setting has no sort, and fails if it is unset before the tasks start.
    """
    with _unsorted_writes_lock:
        owns_setting = (
            spark in _unsorted_writes or spark.conf.get(_OPEN_FILES_KEY, None) is None
        )
        if owns_setting:
            if enable:
                spark.conf.set(_OPEN_FILES_KEY, _OPEN_FILES)
            _unsorted_writes[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writes_lock:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_OPEN_FILES_KEY)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    A local session falls back to a temporary directory. A cluster must configure one, since
    executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to shared storage, which survives executor loss.

    Unlike ``checkpoint()``, this computes the rows once and gives downstream joins accurate size
    statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.options(**PARQUET_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
