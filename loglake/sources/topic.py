"""The message topic, read as a stream or as a bounded batch.

The format is an explicit setting (:class:`loglake.config.TopicSource`):
``kafka`` reads a broker, ``parquet`` reads messages stored in the Kafka
source's column layout.  Both deliver the same seven columns, so everything
downstream is format-independent.  The Kafka source always returns bytes, so
no deserializer options are set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.config import TopicSource
from loglake.schemas import TOPIC_SCHEMA

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def _kafka_options(source: TopicSource, streaming: bool) -> dict:
    opts = {
        "kafka.bootstrap.servers": source.bootstrap_servers,
        "subscribe": source.topic,
        "startingOffsets": source.starting_offsets,
    }
    if not streaming:
        opts["endingOffsets"] = "latest"
    if streaming and source.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(source.max_offsets_per_trigger)
    if source.min_partitions:
        opts["minPartitions"] = str(source.min_partitions)
    opts.update(source.options)
    return opts


def _lines_as_messages(lines: DataFrame, topic: str) -> DataFrame:
    """Text lines in the topic's column layout; broker metadata is NULL."""
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("timestampType"),
    )


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Subscribe to one topic from its earliest offsets; every message once.

    Messages of other topics give no row.  Within a partition messages come
    in offset order.
    """
    if source.fmt == "kafka":
        reader = spark.readStream.format("kafka")
        for key, value in _kafka_options(source, streaming=True).items():
            reader = reader.option(key, value)
        return reader.load().select(*TOPIC_COLUMNS)
    if source.fmt == "text":
        reader = spark.readStream
        if source.file_pattern:
            reader = reader.option("pathGlobFilter", source.file_pattern)
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
        return _lines_as_messages(reader.text(source.path), source.topic)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if source.file_pattern:
        reader = reader.option("pathGlobFilter", source.file_pattern)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
    for key, value in source.options.items():
        reader = reader.option(key, value)
    df = reader.parquet(source.path).where(F.col("topic") == F.lit(source.topic)).select(*TOPIC_COLUMNS)
    return df.repartition(source.min_partitions) if source.min_partitions else df


def read_topic(spark: SparkSession, source: TopicSource, all_topics: bool = False) -> DataFrame:
    """The topic's retained messages as a bounded batch DataFrame."""
    if source.fmt == "kafka":
        reader = spark.read.format("kafka")
        opts = _kafka_options(source, streaming=False)
        if all_topics:
            opts.pop("subscribe")
            opts["subscribePattern"] = ".*"
        for key, value in opts.items():
            reader = reader.option(key, value)
        return reader.load().select(*TOPIC_COLUMNS)
    if source.fmt == "text":
        return _lines_as_messages(spark.read.text(source.path), source.topic)
    reader = spark.read.schema(TOPIC_SCHEMA)
    if source.file_pattern:
        reader = reader.option("pathGlobFilter", source.file_pattern)
    df = reader.parquet(source.path)
    if not all_topics:
        df = df.where(F.col("topic") == F.lit(source.topic))
    df = df.select(*TOPIC_COLUMNS)
    return df.repartition(source.min_partitions) if source.min_partitions else df
