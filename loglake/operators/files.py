"""File-level views of the landing table: sizes, batches and compaction bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.times import event_time


def landing_file_stats(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per sink batch: files, committed files, bytes, size range and rows.

    Rows are counted per file first (partial aggregation by file name), so
    the join works on one row per file on both sides.
    """
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    joined = files.join(per_file, on="file_name", how="left")
    n = F.coalesce(F.col("_rows"), F.lit(0))
    return joined.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("committed").cast("long")).alias("committed_files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
        F.min("size_bytes").alias("min_file_bytes"),
        F.max("size_bytes").alias("max_file_bytes"),
        F.sum(F.when(F.col("committed"), n).otherwise(F.lit(0))).cast("long").alias("rows"),
        F.sum(F.when(~F.col("committed"), n).otherwise(F.lit(0))).cast("long").alias("orphan_rows"),
    )


def compaction_bin_plan(files: DataFrame, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Assign committed files to bins that each reach ``target_bytes``, all but the last.

    A file of at least the target is a bin of its own; these bins come first.
    The others are taken oldest first, by ``(modified_at, file_name)``: a file
    joins the bin in whose range the bytes before it end.  A range is as wide
    as the target and the largest of these files together, so that a bin
    reaches the target even where the file before it takes up its start.
    Running totals are computed per day of modification and shifted by those
    of earlier days, so no task sees the whole file list.

    Columns: ``bin, file_name, batch_id, modified_at, size_bytes,
    bin_files, bin_bytes``.
    """
    large = F.col("size_bytes") >= target_bytes
    committed = files.where(F.col("committed")).select(
        "file_name",
        "batch_id",
        "modified_at",
        "size_bytes",
        F.to_date("modified_at").alias("_day"),
        F.when(large, 1).otherwise(0).alias("_large"),
        F.when(large, 0).otherwise(F.coalesce("size_bytes", F.lit(0))).alias("_small_bytes"),
    )
    totals = committed.agg(F.sum("_large").alias("large"), F.max("_small_bytes").alias("widest")).first()
    width = target_bytes + (totals.widest or 0)

    def before(column: str, *order: str, by: tuple[str, ...] = ()):
        window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    days = committed.groupBy("_day").agg(F.sum("_large").alias("n"), F.sum("_small_bytes").alias("b"))
    # One row per day.
    days = days.select(
        F.col("_day").alias("_of"), before("n", "_day").alias("_large_offset"), before("b", "_day").alias("_offset")
    )
    order = ("modified_at", "file_name")
    within = committed.withColumns(
        {
            "_large_before": before("_large", *order, by=("_day",)),
            "_bytes_before": before("_small_bytes", *order, by=("_day",)),
        }
    )
    placed = within.join(days, F.col("_day").eqNullSafe(F.col("_of"))).withColumn(
        "bin",
        F.when(F.col("_large") == 1, F.col("_large_offset") + F.col("_large_before"))
        .otherwise((totals.large or 0) + F.floor((F.col("_offset") + F.col("_bytes_before")) / F.lit(width)))
        .cast("long"),
    )
    w_bin = Window.partitionBy("bin")
    return placed.select(
        "bin",
        "file_name",
        "batch_id",
        "modified_at",
        "size_bytes",
        F.count(F.lit(1)).over(w_bin).alias("bin_files"),
        F.sum("size_bytes").over(w_bin).cast("long").alias("bin_bytes"),
    )


def landing_freshness(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per sink batch: newest event time held, when its files were written, delay.

    ``batch_id, newest_event, written_at, delay_s`` over committed files; the
    newest event is the greatest parsed time of the batch's rows (batches
    whose rows hold no parseable time are left out).  Rows reduce to one
    value per file before the file-level join.
    """
    per_file = rows.groupBy("file_name").agg(F.max(event_time(F.col("timestamp"))).alias("_newest"))
    committed = files.where(F.col("committed")).select("file_name", "batch_id", "modified_at")
    per_batch = committed.join(per_file, on="file_name").groupBy("batch_id").agg(
        F.max("_newest").alias("newest_event"), F.max("modified_at").alias("written_at")
    )
    delay = (F.unix_micros("written_at") - F.unix_micros("newest_event")) / F.lit(1_000_000.0)
    return per_batch.where(F.col("newest_event").isNotNull()).select(
        "batch_id", "newest_event", "written_at", delay.alias("delay_s")
    )
