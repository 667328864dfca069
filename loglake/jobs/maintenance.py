"""Incremental compaction, appends to the log table, and cleaning of drops.

Each run takes only the committed landing files its query has not taken yet
(:mod:`loglake.jobs.filelog`), so no landing row is compacted or appended
twice, and landing files are never deleted, moved or changed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.jobs.filelog import FileLog, new_files
from loglake.operators.lake import rows_missing_from
from loglake.operators.records import clean
from loglake.sinks.lake import append_to_table
from loglake.sources.landing import rows_of_files

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


@dataclass
class RunSummary:
    """What one run of a file-consuming job did."""

    batch_id: int
    files_taken: int
    rows_written: int


def _take_new_files(files: DataFrame, log: FileLog, query_name: str) -> tuple[DataFrame, int, int, int]:
    """The run's file list, materialised before anything is recorded."""
    batch_id = log.next_batch_id(query_name)
    listing = new_files(files, log, query_name).select("file_name", "modified_at", "size_bytes")
    taken = listing.checkpoint(eager=True)
    stats = taken.agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b")).first()
    return taken, batch_id, int(stats.n or 0), int(stats.b or 0)


def compact_new_files(
    rows: DataFrame,
    files: DataFrame,
    log: FileLog,
    output_path: str,
    query_name: str = "compact",
    target_bytes: int = DEFAULT_TARGET_BYTES,
    fmt: str = "json",
) -> RunSummary:
    """Rewrite the rows of not-yet-compacted files as fewer, larger files.

    ``rows`` are the landing rows with their ``file_name``.  The output of
    batch ``b`` goes to ``output_path/batch=b`` (overwritten on a rerun of a
    failed batch); earlier compacted output is kept.  The file count is the
    input bytes divided by ``target_bytes``, rounded up.
    """
    taken, batch_id, n_files, n_bytes = _take_new_files(files, log, query_name)
    if n_files == 0:
        return RunSummary(batch_id, 0, 0)
    chosen = rows_of_files(rows, taken)
    n_out = max(1, math.ceil(n_bytes / target_bytes))
    out = f"{output_path}/batch={batch_id}"
    chosen.repartition(n_out).write.mode("overwrite").format(fmt).save(out)
    written = chosen.sparkSession.read.schema(chosen.schema).format(fmt).load(out).count()
    log.record(taken, query_name, batch_id)
    return RunSummary(batch_id, n_files, written)


def append_new_files(
    rows: DataFrame,
    files: DataFrame,
    log: FileLog,
    table_path: str,
    fmt: str = "delta",
    query_name: str = "lake_append",
) -> tuple[RunSummary, DataFrame]:
    """Append the rows of not-yet-appended files to the log table, once.

    Returns the run summary and the appended rows (read again from the taken
    landing files, which never change, when they are used).  With Delta the append carries
    the run's batch id as its transaction version, so a rerun after a failure
    between the append and the log record does not append twice.
    """
    taken, batch_id, n_files, _ = _take_new_files(files, log, query_name)
    chosen = rows_of_files(rows, taken)
    n_rows = 0
    if n_files:
        append_to_table(chosen, table_path, fmt, txn=(f"loglake-{query_name}", batch_id))
        # Counted from the files, because Delta skips an append that it has already committed.
        n_rows = chosen.count()
        log.record(taken, query_name, batch_id)
    return RunSummary(batch_id, n_files, n_rows), chosen


def clean_and_append(staged: DataFrame, table_path: str, fmt: str = "delta") -> DataFrame:
    """Drop incomplete and duplicate staged rows, append the rest; return them."""
    cleaned = clean(staged).checkpoint(eager=True)
    append_to_table(cleaned, table_path, fmt)
    return cleaned


def append_missing_rows(landing: DataFrame, table: DataFrame, table_path: str, fmt: str = "delta") -> DataFrame:
    """Insert-only merge: append distinct landing rows the table lacks.

    The rows are materialised before the append, because they are computed
    from the table being appended to.  A second run appends nothing.
    """
    missing = rows_missing_from(landing, table).checkpoint(eager=True)
    append_to_table(missing, table_path, fmt)
    return missing
