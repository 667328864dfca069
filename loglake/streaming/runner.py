"""Starting, draining and supervising streaming queries.

Writers return the running query and never block.  Callers that need a
bounded run (scheduled jobs, backfills, tests) use ``trigger(availableNow)``
and wait here; long-running jobs wait on :func:`await_all`, which fails as
soon as any one of several queries fails instead of hiding it behind a
query that is still running.
"""

from __future__ import annotations

import contextlib
import threading
import time
from collections import defaultdict

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from loglake.session import STATE_ON_DISK, path_exists


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start stateful queries inside this block with ``n`` state partitions.

    A streaming query copies the session's settings when it starts and its
    first checkpoint fixes the shuffle partition count of its state for
    good, so the setting is changed only around ``start()`` and restored.
    """
    with _setting(spark, "spark.sql.shuffle.partitions", n):
        yield


@contextlib.contextmanager
def state_on_disk(spark: SparkSession):
    """Start queries inside this block with state that needn't fit the executors' heap, whatever the session's setting."""
    with contextlib.ExitStack() as settings:
        for key, value in STATE_ON_DISK.items():
            settings.enter_context(_setting(spark, key, value))
        yield


def closing_batches(spark: SparkSession, wanted: bool):
    """Whether queries started inside write windows that close once all input is taken.

    Spark does so in a last micro-batch without data.  Without it these
    windows stay in the query's state, and the next run on the checkpoint
    judges late rows as if there had been no stop.
    """
    return _setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", str(wanted).lower())


@contextlib.contextmanager
def _setting(spark: SparkSession, key: str, value: object):
    """A session setting changed inside this block; left alone without a value."""
    if not value:
        yield
        return
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def with_trigger(writer: DataStreamWriter, available_now: bool, processing_time: str | None = None) -> DataStreamWriter:
    """Apply an availableNow or processing-time trigger, or none."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def await_all(
    spark: SparkSession, queries: list[StreamingQuery], timeout_s: float | None = None, poll_s: float = 5.0
) -> None:
    """Wait until every query ends; raise the first failure of any of them.

    On a failure the other queries are stopped, so a job never keeps running
    with one of its outputs silently stalled.  Terminations are reset before
    the queries are checked, so one that ends in between is seen next round.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = {q.id for q in queries}
    while True:
        for q in queries:
            if q.id in pending and not q.isActive:
                err = q.exception()
                if err is not None:
                    _stop_all(queries)
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
                pending.discard(q.id)
        if not pending:
            return
        if deadline is not None and time.monotonic() > deadline:
            raise TimeoutError(f"{len(pending)} streaming queries still running after {timeout_s}s")
        # Raises the failure of any query of the session; whether it is one of these is seen next round.
        with contextlib.suppress(StreamingQueryException):
            spark.streams.awaitAnyTermination(poll_s)
        spark.streams.resetTerminated()


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (availableNow) query to finish; raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def guard_checkpoint(spark: SparkSession, output_path: str, checkpoint_path: str) -> None:
    """Refuse a new checkpoint over output written under another checkpoint.

    A file sink's output holds a manifest of committed batches; a fresh
    checkpoint would restart batch numbering and skip them silently.
    """
    has_output = path_exists(spark, f"{output_path}/_spark_metadata")
    has_checkpoint = path_exists(spark, f"{checkpoint_path}/offsets")
    if has_output and not has_checkpoint:
        raise RuntimeError(
            f"{output_path} already holds streaming output but {checkpoint_path} has no checkpoint; "
            "reuse the original checkpoint or write to a new output path"
        )


class LateRows(StreamingQueryListener):
    """Counts the rows that streaming queries drop as late, over all their micro-batches.

    A query's own progress list holds only its latest micro-batches.  Use as a
    context: queries started inside are counted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.dropped: dict[str, dict[int, int]] = defaultdict(dict)
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def __enter__(self) -> LateRows:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        late = sum(op.numRowsDroppedByWatermark or 0 for op in progress.stateOperators or [])
        self.dropped[str(progress.runId)][progress.batchId] = late

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def of(self, query: StreamingQuery, timeout_s: float = 60.0) -> int:
        """Rows dropped by a query that has ended; its last events may still be on their way."""
        run = str(query.runId)
        if not self.ended[run].wait(timeout_s):
            raise TimeoutError(f"no end of streaming query {query.name or run} was reported within {timeout_s}s")
        return sum(self.dropped[run].values())
