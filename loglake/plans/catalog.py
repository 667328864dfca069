"""The lake's tables, stored as Parquet files named after the table.

``topic_records`` holds the message topic in the Kafka source's layout;
``landing_rows`` and ``landing_files`` are the landing table's rows (with the
file holding each) and its file list with the sink-manifest ``committed``
flag; ``consumed_files`` is the log of files taken by the file-consuming
queries; ``stream_offsets`` is the streaming checkpoints' offset log;
``lake_logs`` is the transactional log table; ``staged_drops`` are Parquet
drops waiting to be cleaned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loglake.config import DEFAULT_TOPIC, TopicSource
from loglake.session import use_utc
from loglake.sources.landing import committed_landing_rows, landing_rows_with_files
from loglake.sources.topic import read_topic

STATE_PARTITIONS_KEY = "spark.loglake.statePartitions"


class LakeTables:
    """Access to the lake tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def pattern(self, name: str) -> str:
        """A path pattern for a table that is one file or a folder of files; streams read a single file by pattern only."""
        return os.path.join(self.folder, f"{{{name}}}.parquet")

    def state_partitions(self) -> int:
        """State partitions for a new stream, whatever its input holds today.

        The setting ``spark.loglake.statePartitions``; without it the cluster's
        cores, at most the session's shuffle partitions.
        """
        cores = self.spark.sparkContext.defaultParallelism
        limit = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return int(self.spark.conf.get(STATE_PARTITIONS_KEY, str(min(limit, cores))))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def topic_source(self, topic: str = DEFAULT_TOPIC, **kwargs) -> TopicSource:
        return TopicSource(fmt="parquet", topic=topic, path=self.pattern("topic_records"), **kwargs)

    def stream(self, name: str, schema) -> DataFrame:
        """A table read as a stream source; all its present files arrive in one micro-batch."""
        return self.spark.readStream.schema(schema).parquet(self.pattern(name))

    def topic(self, topic: str = DEFAULT_TOPIC) -> DataFrame:
        """Messages of one topic, as a batch."""
        return read_topic(self.spark, self.topic_source(topic))

    def all_messages(self) -> DataFrame:
        """Messages of every topic, as a batch."""
        return read_topic(self.spark, self.topic_source(), all_topics=True)

    def landing(self) -> DataFrame:
        """The landing table: rows of committed files only."""
        return committed_landing_rows(self.read("landing_rows"), self.read("landing_files"))

    def landing_with_files(self) -> DataFrame:
        return landing_rows_with_files(self.read("landing_rows"), self.read("landing_files"))
