"""Landing raw log messages as parsed records, exactly once per message.

The landing query parses every message of the topic and appends the records
to a JSON Lines directory.  Its checkpoint (kept inside the lake) records the
offsets of each micro-batch, and the file sink's manifest records the files
each batch committed, so a restart lands every message after the last
committed batch exactly once and replays an uncommitted one.
"""

from __future__ import annotations

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.config import TopicSource
from loglake.operators.records import parse
from loglake.sources.topic import read_topic_stream
from loglake.session import path_exists
from loglake.streaming.runner import guard_checkpoint, with_trigger

PREVIEW_ROWS = 10


def parsed_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as a stream of ``timestamp, ip, agent`` records."""
    return parse(read_topic_stream(spark, source))


def start_landing(
    records: DataFrame,
    landing_path: str,
    checkpoint_path: str,
    fmt: str = "json",
    available_now: bool = False,
    name: str = "land_logs",
) -> StreamingQuery:
    """Append parsed records to the landing directory; return the query.

    A NULL field is omitted from its JSON line and reads back as NULL; an
    empty field stays ``""``.
    """
    guard_checkpoint(records.sparkSession, landing_path, checkpoint_path)
    writer = (
        records.writeStream.format(fmt)
        .outputMode("append")
        .option("path", landing_path)
        .option("checkpointLocation", checkpoint_path)
        .queryName(name)
    )
    return with_trigger(writer, available_now).start()


PREVIEW_REPORT_SCHEMA = "batch_id bigint, rows_read bigint, rows_shown bigint"


def start_console_preview(
    records: DataFrame,
    checkpoint_path: str | None = None,
    rows: int = PREVIEW_ROWS,
    available_now: bool = False,
    report_path: str | None = None,
) -> StreamingQuery:
    """Print up to ``rows`` untruncated rows of each micro-batch.

    Spark's console sink sends every row of a batch to the driver and prints
    the first few; here each batch is cut to ``rows`` before it leaves the
    executors, so the preview costs the same at any input rate.  With
    ``report_path`` each batch also records ``batch_id, rows_read,
    rows_shown`` there (a count of the batch; one number reaches the driver),
    overwriting its own record when a batch is replayed.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.limit(rows).show(rows, truncate=False)
        if report_path:
            n = batch.count()
            report = batch.sparkSession.createDataFrame([(batch_id, n, min(rows, n))], PREVIEW_REPORT_SCHEMA)
            report.write.mode("overwrite").parquet(f"{report_path}/batch={batch_id}")

    writer = records.writeStream.foreachBatch(show)
    if checkpoint_path:
        writer = writer.option("checkpointLocation", checkpoint_path)
    return with_trigger(writer, available_now).start()


def read_preview_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The preview's per-batch records (empty before the first batch)."""
    if not path_exists(spark, report_path):
        return spark.createDataFrame([], PREVIEW_REPORT_SCHEMA)
    return spark.read.schema(PREVIEW_REPORT_SCHEMA + ", batch bigint").parquet(report_path).drop("batch")


def resume_offsets(offset_log: DataFrame, messages: DataFrame, query_name: str, topic: str) -> DataFrame:
    """Per topic partition, the offset from which a stopped query resumes.

    A repeated log row counts once.  It is the end offset of the partition's
    committed batch with the greatest batch id; uncommitted batches after it
    are replayed.  A partition without a committed batch starts at its
    earliest retained offset.  One row per partition: ``partition, offset``.
    """
    log = offset_log.where((F.col("query_name") == query_name) & (F.col("topic") == topic)).dropDuplicates()
    committed = log.where(F.col("committed")).groupBy("partition").agg(
        F.max(F.struct("batch_id", "end_offset")).getField("end_offset").alias("resume")
    )
    earliest = messages.groupBy("partition").agg(F.min("offset").alias("earliest"))
    return earliest.join(committed, on="partition", how="left").select(
        "partition", F.coalesce(F.col("resume"), F.col("earliest")).alias("offset")
    )


def kafka_starting_offsets(offsets: list[tuple[int, int]], topic: str) -> str:
    """The Kafka source's ``startingOffsets`` JSON for per-partition offsets."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets}})


def resumed_topic_stream(spark: SparkSession, source: TopicSource, offsets: DataFrame) -> DataFrame:
    """The topic stream from per-partition resume offsets (``partition, offset``).

    ``offsets`` has one row per topic partition, so it is small by
    construction.  A broker is asked to start there (``startingOffsets``);
    a Parquet topic is filtered by a stream-static join with the offsets
    broadcast to every task.
    """
    if source.fmt == "text":
        raise ValueError("line files carry no offsets; resume a text source from its checkpoint")
    if source.fmt == "kafka":
        pairs = [(r.partition, r.offset) for r in offsets.collect()]
        return read_topic_stream(spark, replace(source, starting_offsets=kafka_starting_offsets(pairs, source.topic)))
    stream = read_topic_stream(spark, source)
    bounds = F.broadcast(offsets.withColumnRenamed("offset", "_resume"))
    return stream.join(bounds, on="partition").where(F.col("offset") >= F.col("_resume")).drop("_resume")
