"""Readers: the message topic, the landing table, staged drops and the log table."""

from loglake.sources.landing import (
    committed_landing_rows,
    landing_rows_with_files,
    read_landing,
    read_landing_inferred,
)
from loglake.sources.tables import read_lake_table, read_staged
from loglake.sources.topic import read_topic, read_topic_stream

__all__ = [
    "committed_landing_rows",
    "landing_rows_with_files",
    "read_lake_table",
    "read_landing",
    "read_landing_inferred",
    "read_staged",
    "read_topic",
    "read_topic_stream",
]
