"""Streaming queries over the topic, run to completion and read back.

Each query starts the streaming job with ``trigger(availableNow)`` in a fresh
run folder under the session's work folder, waits for it to drain the topic,
and returns the job's output table read back with its declared schema.  All
files of the topic table arrive in one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.operators.records import parse
from loglake.plans.catalog import LakeTables
from loglake.plans.maintenance import batch_metrics
from loglake.schemas import RECORD_SCHEMA, TOPIC_SCHEMA, windowed_metric_schema
from loglake.session import new_run_dir, path_exists
from loglake.sources.landing import read_landing
from loglake.sources.topic import read_topic_stream
from loglake.streaming import backlog
from loglake.streaming import dedupe as D
from loglake.streaming import landing as LD
from loglake.streaming import windowed as W
from loglake.streaming.runner import await_all, drain, state_partitions

METRIC_KEYS = {"ip": "ip", "agent": "agent", "day": "day"}


def _sized(spark: SparkSession, tables_dir: str):
    """The chosen number of state partitions for a stream started inside."""
    return state_partitions(spark, LakeTables(spark, tables_dir).state_partitions())


def _parsed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LD.parsed_topic_stream(spark, LakeTables(spark, tables_dir).topic_source())


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream's micro-batches wrote below ``path``; no rows if it had no micro-batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch int").parquet(path).drop("batch")


def source_line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of topic ``logs``, its seven columns unchanged, in offset order within a partition."""
    tables = LakeTables(spark, tables_dir)
    run = new_run_dir(spark, "source_line_stream")
    stream = read_topic_stream(spark, tables.topic_source())
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    drain(q)
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{run}/out").orderBy("partition", "offset")


def _windowed(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    run = new_run_dir(spark, f"stream_counts_by_{key}")
    counts = W.windowed_count(_parsed_stream(spark, tables_dir), key)
    with _sized(spark, tables_dir):
        q = W.start_window_query(counts, f"{run}/out", f"{run}/checkpoint", available_now=True)
    drain(q)
    return spark.read.schema(windowed_metric_schema(key)).json(f"{run}/out")


def stream_counts_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 10-minute windows: hits per window and client address."""
    return _windowed(spark, tables_dir, "ip")


def stream_counts_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 10-minute windows: hits per window and user agent."""
    return _windowed(spark, tables_dir, "agent")


def stream_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 10-minute windows: hits per window, labelled with the UTC day."""
    return _windowed(spark, tables_dir, "day")


def stream_metrics_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three windowed counts as concurrent queries over one parsed stream.

    Each query has its own checkpoint and output; a failure of any one of
    them fails the job.
    """
    run = new_run_dir(spark, "stream_metrics_fan_out")
    parsed = _parsed_stream(spark, tables_dir)
    queries = []
    with _sized(spark, tables_dir):
        for metric, key in METRIC_KEYS.items():
            counts = W.windowed_count(parsed, key)
            queries.append(
                W.start_window_query(
                    counts, f"{run}/{metric}", f"{run}/checkpoints/{metric}", name=None, available_now=True
                )
            )
    await_all(spark, queries)
    parts = []
    for metric, key in METRIC_KEYS.items():
        df = spark.read.schema(windowed_metric_schema(key)).json(f"{run}/{metric}")
        parts.append(
            df.select(F.lit(metric).alias("metric"), "window_start", "window_end", F.col(key).alias("value"), "count")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def serve_combined_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of each ip, agent and day in all: batch counts plus streamed counts of newer messages."""
    batch = batch_metrics(spark, tables_dir).select("metric", "value", F.col("count").alias("b"), F.lit(0).alias("s"))
    streamed = stream_metrics_fan_out(spark, tables_dir).select("metric", "value", F.lit(0).alias("b"), F.col("count").alias("s"))
    sums = batch.unionByName(streamed).groupBy("metric", "value").agg(
        F.sum("b").alias("batch_count"), F.sum("s").alias("stream_count")
    )
    return sums.withColumn("total", F.col("batch_count") + F.col("stream_count"))


def sliding_window_counts_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per address in 10-minute windows sliding every 5 minutes."""
    run = new_run_dir(spark, "sliding_window_counts_by_ip")
    counts = W.windowed_count(_parsed_stream(spark, tables_dir), "ip", slide="5 minutes")
    with _sized(spark, tables_dir):
        q = W.start_window_query(counts, f"{run}/out", f"{run}/checkpoint", available_now=True)
    drain(q)
    return spark.read.schema(windowed_metric_schema("ip")).json(f"{run}/out")


def daily_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per UTC day, with one-day windows and 10 minutes of lateness."""
    run = new_run_dir(spark, "daily_stream_counts")
    counts = W.windowed_count(_parsed_stream(spark, tables_dir), None, size="1 day")
    with _sized(spark, tables_dir):
        q = W.start_window_query(counts, f"{run}/out", f"{run}/checkpoint", available_now=True)
    drain(q)
    schema = T.StructType([f for f in windowed_metric_schema("x").fields if f.name != "x"])
    return spark.read.schema(schema).json(f"{run}/out")


def top_ips_per_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest addresses of each closed 10-minute window."""
    run = new_run_dir(spark, "top_ips_per_window_stream")
    counts = W.windowed_count(_parsed_stream(spark, tables_dir), "ip")
    with _sized(spark, tables_dir):
        q = W.start_top_per_window_query(counts, "ip", 3, f"{run}/out", f"{run}/checkpoint", available_now=True)
    drain(q)
    schema = "window_start timestamp, window_end timestamp, rank int, ip string, count bigint"
    return _written(spark, f"{run}/out", schema)


def ip_session_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 30-minute-gap sessions per address over the topic stream."""
    run = new_run_dir(spark, "ip_session_stream")
    sessions = W.session_counts(_parsed_stream(spark, tables_dir), "ip")
    with _sized(spark, tables_dir):
        q = W.start_window_query(sessions, f"{run}/out", f"{run}/checkpoint", available_now=True)
    drain(q)
    schema = "ip string, session_start timestamp, session_end timestamp, hits bigint"
    return spark.read.schema(schema).json(f"{run}/out")


def dedupe_retried_messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic with repeated payloads dropped, earliest message kept."""
    tables = LakeTables(spark, tables_dir)
    run = new_run_dir(spark, "dedupe_retried_messages_stream")
    stream = read_topic_stream(spark, tables.topic_source())
    with _sized(spark, tables_dir):
        q = D.start_dedupe(stream, f"{run}/out", f"{run}/checkpoint", available_now=True)
    drain(q)
    schema = "partition int, offset bigint, timestamp string, ip string, agent string"
    return _written(spark, f"{run}/out", schema)


def alert_unknown_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client addresses on the topic that the log table has never held, each with its first message."""
    tables = LakeTables(spark, tables_dir)
    run = new_run_dir(spark, "alert_unknown_clients")
    stream = read_topic_stream(spark, tables.topic_source())
    with _sized(spark, tables_dir):
        q = D.start_client_alerts(stream, lambda: tables.read("lake_logs"), f"{run}/out", f"{run}/checkpoint", available_now=True)
    drain(q)
    schema = "ip string, arrived_at timestamp, partition int, offset bigint"
    return _written(spark, f"{run}/out", schema)


def land_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every message of the topic as a parsed JSON record.

    The landing query runs next to a console preview of each batch, then is
    rerun on the same checkpoint to show that a restart adds nothing.
    """
    run = new_run_dir(spark, "land_raw_logs")
    landing, checkpoint = f"{run}/logs", f"{run}/_checkpoints/land_logs"
    for _ in range(2):
        parsed = _parsed_stream(spark, tables_dir)
        land = LD.start_landing(parsed, landing, checkpoint, available_now=True)
        preview = LD.start_console_preview(parsed, f"{run}/_checkpoints/preview", available_now=True)
        await_all(spark, [land, preview])
    return read_landing(spark, landing)


def land_topic_backlog(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Land the whole topic from its earliest offsets, ``limit`` messages at a time.

    Without a limit a micro-batch takes a tenth of the topic.  The query runs
    twice on its checkpoint; the second run finds nothing left to land.
    """
    tables = LakeTables(spark, tables_dir)
    run = new_run_dir(spark, "land_topic_backlog")
    limit = limit or max(1, -(-tables.topic().count() // 10))
    for _ in range(2):
        drain(backlog.start_backlog_landing(spark, tables.topic_source(), f"{run}/logs", f"{run}/checkpoint", limit))
    return backlog.read_landed(spark, f"{run}/logs")


def sink_json_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all landing rows into a new JSON Lines directory, then read it back."""
    tables = LakeTables(spark, tables_dir)
    run = new_run_dir(spark, "sink_json_stream")
    rows_schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("file_name", T.StringType())])
    stream = tables.stream("landing_rows", rows_schema).select("timestamp", "ip", "agent")
    for _ in range(2):
        drain(LD.start_landing(stream, f"{run}/out", f"{run}/checkpoint", available_now=True, name="sink_json"))
    return read_landing(spark, f"{run}/out")


def sink_console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Console preview of the parsed topic; rows read and shown per batch.

    The preview reads only until it has its rows, so its source is not
    spread over the cores first; each batch is counted for its report.
    """
    source = LakeTables(spark, tables_dir).topic_source(min_partitions=None)
    run = new_run_dir(spark, "sink_console_preview")
    drain(
        LD.start_console_preview(
            LD.parsed_topic_stream(spark, source), f"{run}/checkpoint", available_now=True, report_path=f"{run}/report"
        )
    )
    return LD.read_preview_report(spark, f"{run}/report")


def batch_stream_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: batch hits, hits in written stream windows, and the gap.

    Both counts are tagged and unioned, then summed per address in one
    aggregation, so a NULL address is matched like any other value.
    """
    batch = parse(LakeTables(spark, tables_dir).topic()).select("ip", F.lit(1).alias("_b"), F.lit(0).alias("_s"))
    streamed = stream_counts_by_ip(spark, tables_dir).select("ip", F.lit(0).alias("_b"), F.col("count").alias("_s"))
    sums = batch.unionByName(streamed).groupBy("ip").agg(
        F.sum("_b").cast("long").alias("batch_count"), F.sum("_s").cast("long").alias("stream_count")
    )
    return sums.where(F.col("batch_count") > 0).select(
        "ip", "batch_count", "stream_count", (F.col("batch_count") - F.col("stream_count")).alias("not_streamed")
    )
