"""Settings shared by the jobs: topic, lake layout, formats and time rules.

One object holds what the original scripts spread over hard-coded paths and
environment variables, so every job agrees on the topic name, the lake paths
and the table format.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

DEFAULT_TOPIC = "logs"
WINDOW = "10 minutes"
LATENESS = "10 minutes"
TABLE_FORMATS = ("delta", "parquet")
TOPIC_FORMATS = ("kafka", "parquet", "text")


@dataclass(frozen=True)
class TopicSource:
    """Where the log messages come from.

    ``fmt`` is ``kafka`` for a broker, or ``parquet`` for a directory of
    messages stored in the Kafka source's column layout (exports, replays and
    tests) or ``text`` for a directory of line files (one message per line;
    broker metadata is NULL); ``file_pattern`` selects files by name.  There is no fallback from one to the other.  ``min_partitions``
    spreads each micro-batch over at least that many tasks (Kafka's
    ``minPartitions``; a round-robin repartition for files), for topics with
    fewer partitions or files than there are cores.
    """

    fmt: str = "kafka"
    topic: str = DEFAULT_TOPIC
    path: str | None = None
    file_pattern: str | None = None
    bootstrap_servers: str | None = None
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.fmt not in TOPIC_FORMATS:
            raise ValueError(f"unknown topic source format {self.fmt!r}; use one of {TOPIC_FORMATS}")
        if self.fmt == "kafka" and not self.bootstrap_servers:
            raise ValueError("a kafka topic source needs bootstrap_servers")
        if self.fmt in ("parquet", "text") and not self.path:
            raise ValueError(f"a {self.fmt} topic source needs a path")


@dataclass(frozen=True)
class LakeLayout:
    """Paths of the lake's tables and checkpoints under one root.

    Checkpoints live inside the lake, next to the output they describe, so a
    fresh checkpoint can never be paired with old output by accident.
    """

    root: str
    topic: str = DEFAULT_TOPIC
    table_format: str = "parquet"

    def __post_init__(self):
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(f"unknown table format {self.table_format!r}; use one of {TABLE_FORMATS}")

    def _p(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    @property
    def landing(self) -> str:
        return self._p(self.topic)

    @property
    def compacted(self) -> str:
        return self._p("merged")

    @property
    def lake_table(self) -> str:
        return self._p("delta")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def client_alerts(self) -> str:
        return self._p("alerts", "clients")

    def batch_metric(self, name: str) -> str:
        return self._p("metrics", "batch", name)

    def stream_metric(self, name: str) -> str:
        return self._p("metrics", "streaming", name)

    def checkpoint(self, query_name: str) -> str:
        return self._p("_checkpoints", query_name)
