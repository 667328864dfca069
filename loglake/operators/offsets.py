"""Audits of streaming offset logs against the topic's retained messages.

An offset log has one row per query, micro-batch and topic partition with the
offset range ``[start_offset, end_offset)`` the batch read.  A repeated row
(a batch logged again after a restart) counts once.

Counting the messages of a partition below an offset is done without a range
join: messages are counted per fixed-width offset bucket (a small table whose
running totals answer "how many before this bucket"), and only the one bucket
holding the threshold is joined message by message, on (partition, bucket).
Work per threshold is bounded by the bucket width, and no task holds a whole
partition's messages however large it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.operators.joins import join_small

DEFAULT_BUCKET = 1 << 20


def distinct_log(offset_log: DataFrame) -> DataFrame:
    """The offset log with repeated rows counted once."""
    return offset_log.dropDuplicates()


def count_below(
    messages: DataFrame, thresholds: DataFrame, bucket: int = DEFAULT_BUCKET, name: str = "below"
) -> DataFrame:
    """For each threshold row (``partition, threshold, ...``), the partition's
    messages with ``offset < threshold``, as column ``name`` (NULL threshold:
    NULL).  Distinct (partition, threshold) pairs are counted once.

    Messages below the threshold's bucket come from a running total of
    per-bucket counts, looked up as of the bucket before the threshold's:
    each threshold is merged into its partition's bucket sequence as a marker
    row and takes the last running total before it.  That window holds one
    row per non-empty bucket plus the thresholds, never the messages.  The
    messages inside the threshold's own bucket are counted by an equi-join on
    (partition, bucket), bounded by the bucket width.
    """
    msgs = messages.select("partition", "offset", F.floor(F.col("offset") / F.lit(bucket)).alias("_b"))
    per_bucket = msgs.groupBy("partition", "_b").agg(F.count(F.lit(1)).alias("_n"))
    keys = ["partition", "threshold"]
    th = (
        thresholds.select(*keys)
        .where(F.col("threshold").isNotNull())
        .distinct()
        .withColumn("_tb", F.floor(F.col("threshold") / F.lit(bucket)))
    )
    running = per_bucket.select(
        "partition",
        F.col("_b").cast("double").alias("_pos"),
        F.lit(None).cast("long").alias("threshold"),
        F.sum("_n").over(Window.partitionBy("partition").orderBy("_b")).alias("_cum"),
    )
    markers = th.select(
        "partition",
        (F.col("_tb").cast("double") - F.lit(0.5)).alias("_pos"),
        "threshold",
        F.lit(None).cast("long").alias("_cum"),
    )
    w = Window.partitionBy("partition").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = (
        running.unionByName(markers)
        .withColumn("_full", F.last("_cum", ignorenulls=True).over(w))
        .where(F.col("threshold").isNotNull())
        .select(*keys, "_full")
    )
    edge = (
        join_small(msgs.withColumnRenamed("_b", "_tb"), th, on=["partition", "_tb"])
        .where(F.col("offset") < F.col("threshold"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_edge"))
    )
    total = F.coalesce(F.col("_full"), F.lit(0)) + F.coalesce(F.col("_edge"), F.lit(0))
    counts = th.join(full, on=keys, how="left").join(edge, on=keys, how="left").select(
        *keys, total.cast("long").alias(name)
    )
    return thresholds.join(counts, on=keys, how="left")


def offset_findings(offset_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Offsets skipped (``gap``), read twice (``overlap``) or lost (``expired``).

    Per query and partition, batches are taken in batch-id order: a start
    above the previous end is a gap, below it an overlap.  A batch starting
    below the partition's earliest retained offset lost the messages before
    it.  ``from_offset`` is inclusive and ``to_offset`` exclusive.
    """
    log = distinct_log(offset_log)
    w = Window.partitionBy("query_name", "partition").orderBy("batch_id")
    prev_end = F.lag("end_offset").over(w)
    with_prev = log.withColumn("_prev_end", prev_end)
    base = ["query_name", "partition", "batch_id"]
    gaps = with_prev.where(F.col("start_offset") > F.col("_prev_end")).select(
        *base, F.lit("gap").alias("kind"), F.col("_prev_end").alias("from_offset"),
        F.col("start_offset").alias("to_offset"),
    )
    overlaps = with_prev.where(F.col("start_offset") < F.col("_prev_end")).select(
        *base, F.lit("overlap").alias("kind"), F.col("start_offset").alias("from_offset"),
        F.col("_prev_end").alias("to_offset"),
    )
    earliest = messages.groupBy("partition").agg(F.min("offset").alias("_earliest"))
    expired = (
        log.join(earliest, on="partition")
        .where(F.col("start_offset") < F.col("_earliest"))
        .select(
            *base, F.lit("expired").alias("kind"), F.col("start_offset").alias("from_offset"),
            F.least(F.col("end_offset"), F.col("_earliest")).alias("to_offset"),
        )
    )
    return gaps.unionByName(overlaps).unionByName(expired)


def consumer_lag(offset_log: DataFrame, messages: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Per query and partition: committed offset, log end offset and lag.

    The committed offset is the end offset of the committed batch with the
    greatest batch id (NULL when none); lag counts the partition's messages
    at or above it, or all of them.
    """
    log = distinct_log(offset_log)
    committed = log.groupBy("query_name", "partition").agg(
        F.max(F.when(F.col("committed"), F.struct("batch_id", "end_offset"))).getField("end_offset").alias(
            "committed_offset"
        )
    )
    per_partition = messages.groupBy("partition").agg(
        (F.max("offset") + 1).alias("latest_offset"), F.count(F.lit(1)).alias("_total")
    )
    with_below = count_below(
        messages, committed.withColumn("threshold", F.col("committed_offset")), bucket, name="_below"
    )
    joined = with_below.join(per_partition, on="partition", how="left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    lag = F.when(F.col("committed_offset").isNull(), total).otherwise(total - F.col("_below"))
    return joined.select(
        "query_name", "partition", "committed_offset", "latest_offset", lag.cast("long").alias("lag")
    )


def uncommitted_batches(offset_log: DataFrame, messages: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Planned but uncommitted batches, with the messages each must replay."""
    log = distinct_log(offset_log).where(~F.col("committed"))
    cols = ["query_name", "batch_id", "partition", "start_offset", "end_offset"]
    ends = count_below(messages, log.select(*cols).withColumn("threshold", F.col("end_offset")), bucket, "_to")
    both = count_below(messages, ends.drop("threshold").withColumn("threshold", F.col("start_offset")), bucket, "_from")
    return both.select(*cols, (F.col("_to") - F.col("_from")).alias("messages"))
