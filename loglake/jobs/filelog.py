"""The consumed-files log: which landing files a query has already taken.

It is the checkpoint of the file-consuming queries (compaction, table
append, incremental metrics).  A run lists the committed landing files the
query has not taken, processes them, writes its output for its own batch id,
and only then records them here.  A run that fails before recording is
simply repeated under the same batch id and overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.schemas import CONSUMED_FILE_SCHEMA


class FileLog:
    """A Parquet log of ``query_name, batch_id, file_name, file_modified, consumed_at``."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        """``base`` holds earlier, read-only entries (an older log) to start from."""
        self.spark = spark
        self.path = path
        self.base = base

    def read(self) -> DataFrame:
        try:
            own = self.spark.read.schema(CONSUMED_FILE_SCHEMA).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            own = self.spark.createDataFrame([], CONSUMED_FILE_SCHEMA)
        if self.base is None:
            return own
        return self.base.select(*CONSUMED_FILE_SCHEMA.fieldNames()).unionByName(own)

    def seed(self, entries: DataFrame) -> None:
        """Start the log from existing entries (e.g. an older log)."""
        entries.select(*CONSUMED_FILE_SCHEMA.fieldNames()).write.mode("append").parquet(self.path)

    def taken(self, query_name: str) -> DataFrame:
        return self.read().where(F.col("query_name") == query_name).select("file_name")

    def next_batch_id(self, query_name: str) -> int:
        row = self.read().where(F.col("query_name") == query_name).agg(F.max("batch_id").alias("m")).first()
        return 0 if row is None or row.m is None else int(row.m) + 1

    def record(self, files: DataFrame, query_name: str, batch_id: int) -> None:
        """Append the files (``file_name, modified_at``) as taken in ``batch_id``."""
        entries = files.select(
            F.lit(query_name).alias("query_name"),
            F.lit(batch_id).cast("long").alias("batch_id"),
            "file_name",
            F.col("modified_at").alias("file_modified"),
            F.current_timestamp().alias("consumed_at"),
        )
        entries.write.mode("append").parquet(self.path)


def new_files(files: DataFrame, log: FileLog, query_name: str) -> DataFrame:
    """Committed landing files the query has not taken (any other query may have)."""
    committed = files.where(F.col("committed"))
    return committed.join(log.taken(query_name), on="file_name", how="left_anti")
