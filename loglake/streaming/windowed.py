"""Windowed hit counts over the topic stream, with a watermark.

The watermark is the greatest event time seen minus the allowed lateness.  In
append mode a window is written once, when its end is at or before the
watermark, and rows that arrive for a window that has already closed are
dropped.  Lateness is judged against the watermark of the previous
micro-batch.  The same functions work on a batch DataFrame, where there is no
watermark and every window is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.config import LATENESS, WINDOW
from loglake.functions.times import event_day, event_time
from loglake.streaming.runner import guard_checkpoint, with_trigger

ET = "event_time"


def timed_stream(parsed: DataFrame, lateness: str | None = LATENESS) -> DataFrame:
    """Parsed records with their event time (NULL times dropped) and ``day``.

    The NULL filter comes after the watermark, which keeps Catalyst from
    pushing it below the projection and parsing each time twice.
    """
    timed = parsed.withColumn(ET, event_time(F.col("timestamp")))
    if lateness and parsed.isStreaming:
        timed = timed.withWatermark(ET, lateness)
    return timed.where(F.col(ET).isNotNull()).withColumn("day", event_day(F.col(ET)))


def windowed_count(
    parsed: DataFrame,
    key: str | None,
    size: str = WINDOW,
    slide: str | None = None,
    lateness: str | None = LATENESS,
) -> DataFrame:
    """``window_start, window_end, [key,] count`` per event-time window.

    ``key`` is ``ip``, ``agent``, ``day`` or None for all hits.  Windows are
    aligned to the epoch and half-open.  With ``slide`` they overlap.  The
    aggregation keeps one state row per open window and key; the watermark
    evicts it when the window closes.
    """
    timed = timed_stream(parsed, lateness)
    win = F.window(ET, size, slide) if slide else F.window(ET, size)
    keys = [win.alias("window")] + ([F.col(key)] if key else [])
    counts = timed.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *([key] if key else []),
        "count",
    )


def start_window_query(
    counts: DataFrame,
    output_path: str,
    checkpoint_path: str,
    fmt: str = "json",
    name: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append closed windows to files under ``output_path``; return the query.

    A new checkpoint over existing output is refused.
    """
    guard_checkpoint(counts.sparkSession, output_path, checkpoint_path)
    writer = (
        counts.writeStream.outputMode("append")
        .format(fmt)
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now).start()


def rank_windows(counts: DataFrame, key: str, n: int) -> DataFrame:
    """Top ``n`` keys of each window by count, ties by key ascending.

    NULL keys are not ranked.  Used per micro-batch on closed windows: in
    append mode every key of a window is emitted in the batch that closes it.
    """
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col(key).asc())
    ranked = counts.where(F.col(key).isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("window_start", "window_end", "rank", key, "count")


def start_top_per_window_query(
    counts: DataFrame,
    key: str,
    n: int,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Write the top ``n`` keys of each closed window as Parquet.

    Each micro-batch's closed windows are ranked in ``foreachBatch`` and
    written to a folder named after the batch, overwriting it, so a replayed
    batch replaces its own output instead of duplicating it.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rank_windows(batch, key, n).write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint_path)
    return with_trigger(writer.foreachBatch(write_batch), available_now).start()


def session_counts(parsed: DataFrame, key: str = "ip", gap: str = "30 minutes", lateness: str | None = LATENESS) -> DataFrame:
    """Activity sessions per ``key``: ``key, session_start, session_end, hits``.

    A session window grows while hits arrive at most ``gap`` apart (windows
    that touch merge) and closes ``gap`` after its last hit; in append mode
    it is written once the watermark passes that point.  ``session_end`` is the last hit's time.
    A NULL key is a group of its own, like the other streamed counts, so
    the watermark is computed over every timed row.
    """
    timed = timed_stream(parsed, lateness)
    sessions = timed.groupBy(F.session_window(ET, gap).alias("session"), key).agg(
        F.min(ET).alias("session_start"), F.max(ET).alias("session_end"), F.count(F.lit(1)).alias("hits")
    )
    return sessions.select(key, "session_start", "session_end", "hits")
