"""First occurrences on the topic stream: payloads without retries, and clients never seen before.

A stateful count keeps, for every key, its first message and the micro-batches
in which it first and last came.  A key whose first batch is the present one
is new; no other key gives a row.  The state is read for the keys of a batch
only, outlives restarts, and never forgets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.functions.lines import decode_payload, line_field, split_line
from loglake.operators.records import parse
from loglake.streaming.runner import state_on_disk, with_trigger

PLACE = ("timestamp", "partition", "offset")


def start_first_messages(
    messages: DataFrame,
    key: str,
    finish: Callable[[DataFrame], DataFrame],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Write ``finish(new)`` as Parquet, where ``new`` has the first message of each new key.

    Its columns are the key and the message's ``timestamp, partition,
    offset``, by which the earliest in a micro-batch is first.  NULL is a key.
    A replayed batch replaces its own output.
    """
    # Spark gives all rows of a micro-batch one current time, and a replayed batch the same again.
    batch_time = F.current_timestamp()
    firsts = messages.withColumn("_batch", batch_time).groupBy(key).agg(
        F.min(F.struct(*PLACE)).alias("_first"), F.min("_batch").alias("_since"), F.max("_batch").alias("_latest")
    )

    def write(counted: DataFrame, batch_id: int) -> None:
        new = counted.where("_since = _latest").select(key, *(F.col("_first")[name].alias(name) for name in PLACE))
        finish(new).write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = firsts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    with state_on_disk(messages.sparkSession):
        return with_trigger(writer, available_now).start()


def kept_records(kept: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, ip, agent`` of kept messages."""
    parts = split_line(decode_payload(F.col("value")))
    return kept.select(
        "partition",
        "offset",
        line_field(parts, 0).alias("timestamp"),
        line_field(parts, 1).alias("ip"),
        line_field(parts, 2).alias("agent"),
    )


def start_dedupe(messages: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = False) -> StreamingQuery:
    """Write the records of the topic without repeated payloads; return the query.

    All NULL payloads count as one payload.
    """
    return start_first_messages(messages, "value", kept_records, output_path, checkpoint_path, available_now)


def start_client_alerts(
    messages: DataFrame,
    known: Callable[[], DataFrame],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Announce each client address once, with its first message, unless a row of ``known()`` has it as ``ip``.

    Addresses are compared as exact text; messages without one are left out.
    """
    clients = parse(messages.withColumn("arrived_at", F.col("timestamp")), keep=("arrived_at", "partition", "offset"))
    clients = clients.select("ip", F.col("arrived_at").alias("timestamp"), "partition", "offset").where(F.col("ip").isNotNull())

    def unknown(new: DataFrame) -> DataFrame:
        alerts = new.join(known().select("ip").where(F.col("ip").isNotNull()).distinct(), "ip", "left_anti")
        return alerts.withColumnRenamed("timestamp", "arrived_at")

    return start_first_messages(clients, "ip", unknown, output_path, checkpoint_path, available_now)
