"""Run a pipeline in continuous mode."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from farelake.plans.datasets import Mode, Pipeline, Stored
from farelake.plans.update import Update, get_retry_delay
from farelake.storage.lake import Lake
from farelake.storage.versions import Batch
from farelake.streaming.runner import TableStream

_log = logging.getLogger(__name__)


class ContinuousUpdate:
    """Context manager that continuously refreshes a pipeline's datasets until stopped.

    Runs one catch-up update, then starts a stream for each incremental table. Each micro-batch is
    a separate update, published together with the incrementally maintained summaries. A failed
    stream restarts from its checkpoint, up to ``retries`` consecutive times. Triggered and
    continuous runs share checkpoints, so either can resume from the other.
    """

    def __init__(self, pipeline: Pipeline, lake: Lake, interval: str, retries: int = 0):
        self._new_update = partial(Update, pipeline, lake, by_differences=True)
        self._tables = {
            dataset.name: lake.table(dataset.spec)
            for dataset in pipeline
            if isinstance(dataset, Stored) and dataset.mode is Mode.INCREMENTAL
        }
        self._in_session = inheritable_thread_target(lake.spark)
        self._interval, self._retries = interval, retries
        self._pool = ThreadPoolExecutor(max(1, len(self._tables)))
        self._keepers: dict[str, Future] = {}
        self._streams: dict[str, TableStream] = {}
        self._failures: Counter[str] = Counter()
        self._starting = threading.Lock()
        self._stopped = threading.Event()

    def __enter__(self) -> ContinuousUpdate:
        self._new_update(retries=self._retries).run()
        for name in self._tables:
            self._keepers[name] = self._pool.submit(
                self._in_session(self._keep_running), name
            )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def catch_up(self) -> None:
        """Block until all available data is processed end to end or a stream fails permanently."""
        for name, future in self._keepers.items():
            while not self._has_caught_up(name):
                if future.done() or self._stopped.wait(0.05):
                    return future.result()

    def wait(self, stop_requested: threading.Event) -> None:
        """Block until the event is set; if a stream fails permanently, raise its last error."""
        while not stop_requested.wait(0.2):
            for future in self._keepers.values():
                if future.done():
                    return future.result()

    def stop(self) -> None:
        """Finish in-flight batches and stop gracefully so that a later run can resume."""
        with self._starting:
            self._stopped.set()
        for stream in self._streams.values():
            stream.stop()
        self._pool.shutdown()

    def _keep_running(self, name: str) -> None:
        while True:
            update = self._new_update()
            try:
                with self._starting:
                    if self._stopped.is_set():
                        return
                    self._streams[name] = update.flow(name).start(
                        self._tables[name], partial(self._take, name), self._interval
                    )
                self._streams[name].wait()
                return
            except Exception as error:
                self._failures[name] += 1
                retry_delay = get_retry_delay(
                    error, self._failures[name], self._retries
                )
                outcome = "stopped" if retry_delay is None else "restarted"
                update.log_outcome(name, 0, outcome, error=error)
                if retry_delay is None:
                    raise
            self._stopped.wait(retry_delay)

    def _take(self, name: str, batch_df: DataFrame, batch: Batch) -> None:
        update = self._new_update()
        update.change(
            name, lambda table: update.flow(name).apply(table, batch_df, batch)
        )
        self._failures[name] = 0

    def _has_caught_up(self, name: str) -> bool:
        if name not in self._streams:
            return False
        try:
            self._streams[name].catch_up()
        except Exception as error:
            _log.debug("waiting for %s to be started again after: %s", name, error)
            return False
        return True
