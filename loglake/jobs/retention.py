"""Jobs on the days of the log table: replacing them, archiving them, and shortening old addresses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions.addresses import network_of
from loglake.functions.times import event_time
from loglake.operators.records import parse, with_day
from loglake.schemas import DATED_SCHEMA
from loglake.session import path_exists, work_root
from loglake.sinks.lake import empty_days, forget_old_versions, replace_days, replace_table_contents
from loglake.sources.tables import read_lake_table


def backfill_days(messages: DataFrame, table_path: str, first_day: str, last_day: str, fmt: str = "delta") -> None:
    """Replace a range of days of the day-partitioned log table with the messages of those days.

    Both days are included.  A day without messages ends up empty.
    """
    rows = with_day(parse(messages)).where(F.col("day").between(first_day, last_day))
    replace_days(rows, table_path, first_day, last_day, fmt)


def anonymise_old_rows(spark: SparkSession, table_path: str, cutoff_day: str, fmt: str = "delta") -> None:
    """Cut the client addresses of rows before a day, and of rows without a readable time, to their networks.

    No older version of the table keeps the whole addresses.
    """
    time = event_time(F.col("timestamp"))
    midnight = dt.datetime.fromisoformat(cutoff_day).replace(tzinfo=dt.timezone.utc)
    recent = F.coalesce(time >= F.lit(midnight), F.lit(False))
    ip = F.when(recent, F.col("ip")).otherwise(network_of(F.col("ip")))
    replace_table_contents(read_lake_table(spark, table_path, fmt).withColumn("ip", ip), table_path, fmt)
    forget_old_versions(spark, table_path, fmt)


class LogArchive:
    """An archive that takes old days over from a live log table; both are Parquet partitioned by day.

    A move copies the expired files' rows to a folder of its own, then records
    the files as moved in one commit, and at last empties their days in the
    live table.  Rows count as archived from the record on, so a move that is
    stopped at any point and repeated neither loses nor doubles one.  Nothing
    may append to expired days while they are emptied.
    """

    def __init__(self, spark: SparkSession, live_path: str, archive_path: str):
        self.spark, self.live_path = spark, live_path
        self.rows_path, self.moves_path = f"{archive_path}/rows", f"{archive_path}/moves"
        work_root(spark)

    def _moves(self) -> DataFrame:
        schema = "move long, file string"
        if not path_exists(self.spark, self.moves_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.moves_path)

    def _live_files(self) -> DataFrame:
        live = self.spark.read.schema(DATED_SCHEMA).parquet(self.live_path)
        return live.withColumn("file", F.col("_metadata.file_path"))

    def live(self) -> DataFrame:
        """The rows that are not archived."""
        return self._live_files().join(self._moves(), "file", "left_anti").drop("file")

    def archived(self) -> DataFrame:
        """The rows that recorded moves took."""
        if not path_exists(self.spark, self.rows_path):
            return self.spark.createDataFrame([], DATED_SCHEMA)
        rows = self.spark.read.schema(T.StructType([*DATED_SCHEMA, T.StructField("move", T.LongType())])).parquet(self.rows_path)
        return rows.join(F.broadcast(self._moves().agg(F.max("move").alias("last"))), F.col("move") <= F.col("last")).drop("move", "last")

    def move_before(self, cutoff_day: str) -> int:
        """Archive all days before ``cutoff_day``, never rows without a day; returns the number of files taken."""
        expired = self._live_files().where(F.col("day") < cutoff_day)
        taken = expired.select("file").distinct().join(self._moves(), "file", "left_anti").checkpoint()
        n_files = taken.count()
        if n_files:
            move = (self._moves().agg(F.max("move")).first()[0] or 0) + 1
            rows = expired.join(taken, "file", "left_semi").drop("file")
            rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{self.rows_path}/move={move}")
            self._record(taken.select(F.lit(move).cast("long").alias("move"), "file"))
        self.empty_moved_days()
        return n_files

    def _record(self, taken: DataFrame) -> None:
        # One file, so that all its entries appear at once.
        taken.coalesce(1).write.mode("append").parquet(self.moves_path)

    def empty_moved_days(self) -> None:
        """Free the space of days of which every row is archived."""
        files = self._live_files().select("day", "file").distinct().join(self._moves(), "file", "left")
        done = files.groupBy("day").agg(F.count_if(F.col("move").isNull()).alias("left")).where("left = 0")
        empty_days(self.spark, self.live_path, [r.day for r in done.collect()])
