"""Record-level operators: decode, parse, encode, time columns and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.lines import decode_payload, encode_line, line_field, split_line
from loglake.functions.times import event_day, event_time
from loglake.schemas import RECORD_COLUMNS


def decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep only the payload as text (plus the ``keep`` columns)."""
    return messages.select(*keep, decode_payload(F.col("value")).alias("value"))


def parse(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each message's line into ``timestamp, ip, agent``.

    Fields 0 to 2 of the comma-split payload; a missing field is NULL, an
    empty one is ``''``; nothing is trimmed and later fields are dropped.  A
    NULL payload gives three NULLs, an empty payload ``''`` and two NULLs.
    """
    parts = split_line(decode_payload(F.col("value")))
    return messages.select(
        *keep,
        line_field(parts, 0).alias("timestamp"),
        line_field(parts, 1).alias("ip"),
        line_field(parts, 2).alias("agent"),
    )


def encode(records: DataFrame) -> DataFrame:
    """One ``value`` of UTF-8 line bytes per record, NULL fields written empty."""
    return records.select(encode_line(F.col("timestamp"), F.col("ip"), F.col("agent")).alias("value"))


def with_event_time(records: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time of the ``timestamp`` text."""
    return records.withColumn(name, event_time(F.col("timestamp")))


def with_day(records: DataFrame, name: str = "day", time_col: str | None = None) -> DataFrame:
    """Add the ``yyyy-MM-dd`` UTC day of the event time (NULL when unparseable)."""
    ts = F.col(time_col) if time_col else event_time(F.col("timestamp"))
    return records.withColumn(name, event_day(ts))


def drop_incomplete(records: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """Remove rows with a NULL in any of ``columns``; ``''`` is a value."""
    return records.na.drop(how="any", subset=list(columns))


def drop_duplicates(records: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """One copy of each distinct row; NULLs compare equal to each other.

    Spark plans this as a partial then a final aggregate, so copies collapse
    before the shuffle and a hot row costs one record per task.
    """
    return records.select(*columns).dropDuplicates()


def clean(records: DataFrame) -> DataFrame:
    """Drop incomplete rows first (cheap, pushed down), then duplicates."""
    return drop_duplicates(drop_incomplete(records))
