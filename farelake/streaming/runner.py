"""Run a stream into a table, either once over the available data or continuously."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.arrivals import IngestedFileLog, WatchedFolder
from farelake.storage.snapshot import Snapshot
from farelake.storage.table import Table
from farelake.storage.versions import Batch

# Writer ID for batches numbered by the stream. Batches from a table use its name and version.
STREAM = "stream"

# Supported sources: a streaming DataFrame, rows appended to a table, or files in a folder.
StreamSource = DataFrame | Table | WatchedFolder

# After a poll finds no new files, back off for this multiple of the poll's duration.
IDLE_BACKOFF = 3


class CheckpointLostError(RuntimeError):
    """Raised when a table has committed batches from a stream whose checkpoint is missing."""


class _StopRequested(InterruptedError):
    """Raised during shutdown to abort a batch so that it is replayed on restart."""


class TableStream:
    """A running stream that passes each micro-batch, transformed by ``prepare``, to ``apply``.

    Without an ``interval`` it processes the available data and stops; with one, such as
    ``"30 seconds"``, it runs continuously. Spark replays an interrupted batch with the same rows
    and ID, so ``apply`` gets exactly-once semantics by passing the :class:`Batch` to each write.

    A source table is streamed through its version log, so only published rows are read, using the
    columns that the table had when the stream started. If rows have been removed from that table,
    ``restate`` is called instead of ``apply``, with all remaining rows.

    A source folder is listed by the executors on each trigger; see :class:`IngestedFileLog`.
    """

    def __init__(
        self,
        source: StreamSource,
        table: Table,
        apply: Callable[[DataFrame, Batch], object],
        interval: str | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        restate: Callable[[DataFrame, Batch], object] | None = None,
    ):
        checkpoint = table.root / "checkpoint"
        progress_dir = (
            checkpoint / "files" if isinstance(source, WatchedFolder) else checkpoint
        )
        if STREAM in table.create().progress and not progress_dir.exists():
            # Batch IDs would reset, and new batches would be mistaken for ones already applied.
            raise CheckpointLostError(
                f"{progress_dir.path} is missing; restore it or rebuild the table"
            )
        self._feed = source
        self._table = table
        self._prepare = prepare
        self._apply, self._restate = apply, restate
        self._columns = (
            source.snapshot().schema.names if isinstance(source, Table) else None
        )
        self._applying = threading.Lock()
        self._stopping = False
        self._error: Exception | None = None
        self._files = (
            IngestedFileLog(source, progress_dir)
            if isinstance(source, WatchedFolder)
            else None
        )
        self._rest = IDLE_BACKOFF if interval else 0
        self._awaited = threading.Event()
        self._looked_at = -math.inf
        if self._files:
            # The rate source is only a timer: it emits one row per trigger.
            stream_df = table.root.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1
            )
        else:
            stream_df = source.watch() if isinstance(source, Table) else prepare(source)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self._query = (
            stream_df.writeStream.foreachBatch(self._take)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Block until termination or timeout, and return whether the stream has terminated."""
        with self._raising_cause():
            self._query.awaitTermination(timeout_seconds)
        return not self._query.isActive

    def catch_up(self) -> None:
        """Block until all currently available data has been processed."""
        requested_at = time.monotonic()
        with self._raising_cause():
            if not self._files:
                self._query.processAllAvailable()
                return
            while self._looked_at <= requested_at and not self._query.awaitTermination(
                0.05
            ):
                self._awaited.set()

    def stop(self) -> None:
        """Stop gracefully once the in-flight batch finishes. A restart resumes from there."""
        self._stopping = True
        self._awaited.set()
        with self._applying:
            pass
        self._query.stop()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._applying:
            self._refuse_if_stopping()
            try:
                if self._files:
                    self._take_files(batch_id)
                elif isinstance(self._feed, Table):
                    self._take_version(
                        batch_df.coalesce(1).agg(F.max("table_version")).first()[0]
                    )
                else:
                    self._apply(batch_df, Batch(STREAM, batch_id))
            except _StopRequested:
                raise
            except Exception as error:
                self._error = error
                raise

    def _take_files(self, trigger_id: int) -> None:
        started_at, is_idle = time.monotonic(), True
        for batch_id, files_df in self._files.batches(trigger_id):
            self._refuse_if_stopping()
            self._apply(self._prepare(files_df), Batch(STREAM, batch_id))
            is_idle = False
        self._looked_at = started_at
        self._awaited.clear()
        if is_idle and not self._stopping:
            self._awaited.wait(self._rest * (time.monotonic() - started_at))

    def _refuse_if_stopping(self) -> None:
        if self._stopping:
            # Returning normally would make Spark commit the batch.
            raise _StopRequested("the stream is being stopped")

    def _take_version(self, version_number: int) -> None:
        source = self._feed
        version = source.version(min(version_number, source.latest().table_version))
        batch = Batch(source.spec.name, version.table_version)
        head = self._table.head()
        if self._restate:
            # Use the published progress so that an interrupted restatement is retried.
            published_version = self._table.latest().progress.get(batch.writer)
            if source.has_lost_rows(published_version, version):
                self._restate(self._prepared(source.snapshot(version)), batch)
                return
        appended = source.appended(head.progress.get(batch.writer), version)
        # Apply a replayed batch even though the table has its rows: its update is incomplete.
        if appended.segments or head.has_applied(batch):
            self._apply(self._prepared(appended), batch)

    def _prepared(self, snapshot: Snapshot) -> DataFrame:
        return self._prepare(snapshot.read().select(*self._columns))

    @contextmanager
    def _raising_cause(self) -> Iterator[None]:
        """Re-raise the original exception from ``apply`` instead of Spark's wrapper exception."""
        try:
            yield
        except StreamingQueryException:
            if self._error is not None:
                raise self._error from self._error.__cause__
            if not self._stopping:
                raise
