"""Base class for streaming jobs."""

from __future__ import annotations

import logging
import signal
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerhound.session import scratch_space
from ledgerhound.sources import storage
from ledgerhound.sources.stored_table import StoredTable
from ledgerhound.streaming.arrivals import MICRO_BATCH_BYTES

log = logging.getLogger(__name__)

_BATCH_LIMIT_MESSAGE = (
    "Stopping after the given number of micro-batches, with arrivals pending"
)


class StreamJob(ABC):
    """A streaming job whose micro-batches update stored tables in ``output_dir``.

    The checkpoint is kept in the same directory, so a restarted job resumes where it stopped. Each
    micro-batch writes its own table version and reads its tables as they were before that
    version. Replaying a batch after a failure is therefore idempotent: it repeats the same work, and its
    writes supersede the previous attempt. Version 0 is reserved for a table's initial contents.
    """

    output_mode = "append"

    # Maximum bytes per micro-batch; None if a backlog must be processed as a single batch.
    max_batch_bytes: int | None = MICRO_BATCH_BYTES

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.progress_dir = f"{output_dir}/progress"

    def table(self, name: str, *keys: str, index: str | None = None) -> StoredTable:
        """Return the job's stored table with the given name."""
        return StoredTable(self.spark, f"{self.output_dir}/{name}", keys, index=index)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query itself, which may be stateful."""
        return stream

    @abstractmethod
    def handle(self, batch: DataFrame, version: int) -> None:
        """Process and write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        max_batches: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. "10 seconds", or with ``availableNow`` if None."""
        batch_counter = count()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if next(batch_counter) == max_batches:
                raise InterruptedError(_BATCH_LIMIT_MESSAGE)
            with scratch_space(self.spark):
                self.handle(batch, batch_id + 1)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.progress_dir)
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        max_batches: int | None = None,
        poll: Callable[[], None] = lambda: None,
    ) -> None:
        """Start the query and block until it has caught up or, if ``every`` is set, until SIGINT or SIGTERM.

        The job stops after ``max_batches`` micro-batches, leaving pending data for the next run. ``poll`` is
        called at startup and then once per interval, for sources that must be polled for new data.
        """
        poll()
        query = self.start(stream, every, max_batches)
        try:
            if every:
                interval_ms = self.spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
                    every
                ).intervalMs()
                _await_stop_signal(query, poll, interval_ms / 1000)
            else:
                query.awaitTermination()
        except StreamingQueryException as exc:
            if _BATCH_LIMIT_MESSAGE not in str(exc):
                raise
            log.info(_BATCH_LIMIT_MESSAGE)
        finally:
            query.stop()
        if not storage.matching(self.spark, self.progress_dir, "offsets/[0-9]*"):
            # No data has arrived yet. Create the tables from an empty batch, which the first real batch supersedes.
            self.handle(
                self.spark.createDataFrame([], self.transform(stream).schema), 1
            )


def _await_stop_signal(
    query: StreamingQuery, poll: Callable[[], None], interval_seconds: float
) -> None:
    """Block until the process receives a stop signal or the query terminates, propagating any query failure.

    PySpark's SIGINT handler calls into the JVM, which breaks the Py4J connection blocked here, so it
    is temporarily replaced. Only the main thread receives signals.
    """
    stop_requested = threading.Event()
    signals = (
        (signal.SIGINT, signal.SIGTERM)
        if threading.current_thread() is threading.main_thread()
        else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    last_poll_time = time.monotonic()
    try:
        while not query.awaitTermination(timeout=1):
            if stop_requested.is_set():
                log.info("Stopping on request")
                return
            if time.monotonic() - last_poll_time >= interval_seconds:
                poll()
                last_poll_time = time.monotonic()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
