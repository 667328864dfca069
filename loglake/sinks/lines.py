"""Publishing records as log lines to a topic or to text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.operators.records import encode

LINE_SINKS = ("kafka", "text")


def publish_lines(
    records: DataFrame, fmt: str, topic: str | None = None, path: str | None = None, servers: str | None = None
) -> None:
    """Write one ``timestamp,ip,agent`` line per record, with no message key.

    ``fmt`` is ``kafka`` (needs ``topic`` and ``servers``) or ``text``
    (needs ``path``).  A text file can't hold a record with a line feed, so
    such a record fails the write; other control characters are kept.
    """
    lines = encode(records)
    if fmt == "kafka":
        if not (topic and servers):
            raise ValueError("a kafka line sink needs topic and servers")
        lines.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    elif fmt == "text":
        if not path:
            raise ValueError("a text line sink needs a path")
        line = F.col("value").cast("string")
        checked = F.when(line.contains("\n"), F.raise_error("a record with a line feed can't be a text line")).otherwise(line)
        lines.select(checked.alias("value")).write.mode("overwrite").text(path, lineSep="\n")
    else:
        raise ValueError(f"unknown line sink {fmt!r}; use one of {LINE_SINKS}")
