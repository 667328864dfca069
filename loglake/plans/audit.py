"""Audits of the streaming checkpoints and the file-consumption logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.jobs.filelog import FileLog, new_files
from loglake.operators import offsets as O
from loglake.operators.ordering import with_position
from loglake.plans.catalog import LakeTables
from loglake.session import new_run_dir


def _log_and_messages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = LakeTables(spark, tables_dir)
    return tables.read("stream_offsets"), tables.topic().select("partition", "offset")


def checkpoint_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets the streaming checkpoints skipped, read twice or lost to expiry."""
    log, msgs = _log_and_messages(spark, tables_dir)
    return O.offset_findings(log, msgs)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many messages each query's committed progress trails each partition by."""
    log, msgs = _log_and_messages(spark, tables_dir)
    return O.consumer_lag(log, msgs)


def uncommitted_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned but uncommitted micro-batches and the messages a restart replays."""
    log, msgs = _log_and_messages(spark, tables_dir)
    return O.uncommitted_batches(log, msgs)


def list_new_files(files: DataFrame, log: FileLog, query_name: str) -> DataFrame:
    """Committed files the query has not taken, oldest first, numbered."""
    listing = new_files(files, log, query_name).select("file_name", "batch_id", "modified_at", "size_bytes")
    ordered = with_position(listing, [F.col("modified_at"), F.col("file_name")])
    return ordered.select("position", "file_name", "batch_id", "modified_at", "size_bytes")


def consume_new_files(spark: SparkSession, tables_dir: str, query_name: str = "lake_append") -> DataFrame:
    """List the files ``query_name`` has not taken, then record them as taken.

    The log starts from the lake's consumed-files log and records into a new
    log of this run.  The listing is materialised before recording, so the
    returned rows are the files this run took.
    """
    tables = LakeTables(spark, tables_dir)
    log = FileLog(spark, f"{new_run_dir(spark, 'consume_new_files')}/log", base=tables.read("consumed_files"))
    listing = list_new_files(tables.read("landing_files"), log, query_name).checkpoint(eager=True)
    log.record(listing.select("file_name", "modified_at"), query_name, log.next_batch_id(query_name))
    return listing
