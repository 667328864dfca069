"""Plain file outputs: JSON Lines metric tables and day-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.times import event_day, event_time


def write_json_overwrite(df: DataFrame, path: str) -> None:
    """Replace the directory's contents with ``df`` as JSON Lines.

    NULL fields are left out of each line and read back as NULL.
    """
    df.write.mode("overwrite").json(path)


def write_partitioned_by_day(records: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Rewrite records into a table partitioned by UTC event day.

    Rows are clustered by day before writing (a ``rebalance`` hint), so each
    task writes few partition folders; adaptive execution splits a day that
    holds an outsized share of the rows over several tasks and merges small
    ones, so no single task writes a hot day.  Rows whose time does not parse
    go to the NULL partition.  Readers filtering on ``day`` then read only
    those folders.
    """
    dated = records.withColumn("day", event_day(event_time(F.col("timestamp"))))
    dated.hint("rebalance", "day").write.mode("overwrite").format(fmt).partitionBy("day").save(path)
