"""Streams that keep running together: started, watched, restarted and stopped as one application.

A stream that fails starts again after a pause and carries on from its
checkpoint; one that keeps failing stops the others and its error is raised.

Streams that look things up can wait until another one has caught up
(:class:`Progress`): a trigger of that stream that began after the waiting
started has seen everything that had arrived by then.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryIdleEvent, QueryProgressEvent, QueryStartedEvent, QueryTerminatedEvent

#: How often idle streams report that they found nothing new.
IDLE_REPORTS = "spark.sql.streaming.noDataProgressEventInterval"


class Progress(StreamingQueryListener):
    """Knows how far the stream of one name has come."""

    def __init__(self, name: str):
        self.name = name
        self.run: str | None = None
        self.repeating = False
        self.seen_until = 0.0
        self.stopped = False
        self.changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self.name:
            # The first batch of a run may repeat one planned before: it says nothing about newer input.
            self.run, self.repeating = str(event.runId), True

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._ended(str(event.progress.runId), event.progress.timestamp)

    def onQueryIdle(self, event: QueryIdleEvent) -> None:
        self.repeating = self.repeating and str(event.runId) != self.run
        self._ended(str(event.runId), event.timestamp)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        pass

    def _ended(self, run: str, began: str) -> None:
        """A trigger of the stream ended."""
        if run != self.run:
            return
        with self.changed:
            if not self.repeating:
                self.seen_until = max(self.seen_until, datetime.fromisoformat(began).timestamp())
            self.repeating = False
            self.changed.notify_all()

    def wait(self) -> None:
        """Return once the stream has handled all input that has arrived so far."""
        now = time.time()
        with self.changed:
            self.changed.wait_for(lambda: self.stopped or self.seen_until >= now)
        if self.stopped:
            raise RuntimeError("the streams are being stopped")

    def stop(self) -> None:
        with self.changed:
            self.stopped = True
            self.changed.notify_all()


class LiveStreams:
    """Streams of one application: ``each`` batch function and source by name."""

    def __init__(self, spark: SparkSession, streams: dict[str, tuple[DataFrame, Callable[[DataFrame, int], None]]],
                 folder: str, progress: Progress, every: str = "5 seconds", restarts: int = 5, pause: float = 5.0):
        self.spark, self.streams, self.folder, self.every = spark, streams, folder, every
        self.progress, self.pause = progress, pause
        self.left = dict.fromkeys(streams, restarts)
        self.queries: dict[str, StreamingQuery] = {}

    def start(self) -> LiveStreams:
        """Start all streams; each carries on from its checkpoint."""
        self.spark.streams.addListener(self.progress)
        for name in self.streams:
            self._start(name)
        return self

    def _start(self, name: str) -> None:
        source, each = self.streams[name]
        before = self.spark.conf.get(IDLE_REPORTS)
        self.spark.conf.set(IDLE_REPORTS, "0")  # a stream takes the setting it finds when it starts
        try:
            self.queries[name] = (
                source.writeStream.queryName(name).foreachBatch(each).trigger(processingTime=self.every)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}").start())
        finally:
            self.spark.conf.set(IDLE_REPORTS, before)

    def watch(self) -> None:
        """Start failed streams again; stop all and raise the error of one that failed too often."""
        for name, query in list(self.queries.items()):
            if query.isActive:
                continue
            error = query.exception()
            if self.left[name] == 0:
                self.stop()
                raise error or RuntimeError(f"the stream {name} ended")
            self.left[name] -= 1
            time.sleep(self.pause)
            self._start(name)

    def run(self, seconds: float | None = None) -> None:
        """Keep the streams running: without end, or for so many seconds."""
        end = None if seconds is None else time.monotonic() + seconds
        while end is None or time.monotonic() < end:
            self.watch()
            time.sleep(1)

    def catch_up(self) -> None:
        """Return once all streams have handled what has arrived; the streams run on."""
        def wait(query: StreamingQuery) -> bool:
            try:
                query.processAllAvailable()
                return True
            except StreamingQueryException:
                return False

        with ThreadPoolExecutor(len(self.streams)) as waiting:
            while not all(waiting.map(wait, self.queries.values())):
                self.watch()

    def stop(self) -> None:
        """Stop all streams; a batch cut short is done again at the next start."""
        self.progress.stop()
        for query in self.queries.values():
            query.stop()
        self.spark.streams.removeListener(self.progress)
