"""Queries that run the lake's maintenance and batch jobs on its tables.

Outputs are written to a fresh run folder under the session's work folder
and read back, so each result is what the job actually wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.config import LakeLayout
from loglake.jobs import batch as B
from loglake.jobs.filelog import FileLog
from loglake.jobs.maintenance import DEFAULT_TARGET_BYTES, compact_new_files
from loglake.operators import files as FL
from loglake.operators.lake import copy_count_differences
from loglake.operators.messages import classify_lines, recover_times
from loglake.operators.ordering import with_position
from loglake.operators.records import drop_duplicates as dedupe_rows
from loglake.operators.records import drop_incomplete as drop_incomplete_rows
from loglake.plans.catalog import LakeTables
from loglake.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from loglake.session import new_run_dir, path_exists
from loglake.sinks.files import write_json_overwrite, write_partitioned_by_day
from loglake.sinks.lines import publish_lines
from loglake.sources.landing import read_landing
from loglake.sources.tables import read_lake_table, read_staged


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount hits per ip, agent and day; replace the three metric tables."""
    layout = LakeLayout(new_run_dir(spark, "batch_metrics"))
    B.write_batch_metrics(LakeTables(spark, tables_dir).landing(), layout)
    return B.read_batch_metrics(spark, layout)


def compact_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the committed landing files the compaction has not taken yet.

    The run starts from the lake's consumed-files log and records the files
    it takes in its own log; the result is the rows it added.
    """
    tables = LakeTables(spark, tables_dir)
    run = new_run_dir(spark, "compact_landing")
    log = FileLog(spark, f"{run}/log", base=tables.read("consumed_files"))
    summary = compact_new_files(
        tables.read("landing_rows"), tables.read("landing_files"), log, f"{run}/merged", "compact"
    )
    path = f"{run}/merged/batch={summary.batch_id}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).json(path)


def compact_files(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite the whole landing table into a new path as few large files.

    The file count is the committed bytes divided by the target size, rounded
    up; the rows are dealt out evenly, so each file holds about that size.
    """
    tables = LakeTables(spark, tables_dir)
    files = tables.read("landing_files").where(F.col("committed"))
    stats = files.agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b")).first()
    n_out = max(1, -(-int(stats.b or 0) // target_bytes))
    out = f"{new_run_dir(spark, 'compact_files')}/merged"
    tables.landing().repartition(n_out).write.mode("overwrite").json(out)
    return spark.read.schema(RECORD_SCHEMA).json(out)


def compaction_bin_plan(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Which committed files are rewritten together to reach the target size."""
    return FL.compaction_bin_plan(LakeTables(spark, tables_dir).read("landing_files"), target_bytes)


def day_partitioned_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing table rewritten partitioned by UTC event day, read back."""
    out = f"{new_run_dir(spark, 'day_partitioned_landing')}/by_day"
    write_partitioned_by_day(LakeTables(spark, tables_dir).landing(), out)
    schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("day", T.StringType())])
    return spark.read.schema(schema).parquet(out)


def publish_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the landing table as text lines and read them back."""
    out = f"{new_run_dir(spark, 'publish_log_lines')}/lines"
    publish_lines(LakeTables(spark, tables_dir).landing(), "text", path=out)
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def sink_json_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged drops, then overwrite the directory with the landing table."""
    tables = LakeTables(spark, tables_dir)
    out = f"{new_run_dir(spark, 'sink_json_overwrite')}/out"
    write_json_overwrite(read_staged(spark, tables.path("staged_drops")), out)
    write_json_overwrite(tables.landing(), out)
    return read_landing(spark, out)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every message; land good records, quarantine bad ones with a reason."""
    tables = LakeTables(spark, tables_dir)
    run = new_run_dir(spark, "quarantine_bad_lines")
    judged = classify_lines(tables.topic())
    judged.write.mode("overwrite").partitionBy("status").parquet(f"{run}/judged")
    schema = "partition int, offset bigint, reason string, timestamp string, ip string, agent string, status string"
    stored = spark.read.schema(schema).parquet(f"{run}/judged")
    stored.where(F.col("status") == "good").select(*RECORD_COLUMNS).write.mode("append").json(f"{run}/logs")
    stored.where(F.col("status") == "quarantined").drop("status").write.mode("append").parquet(f"{run}/quarantine")
    return stored.select("partition", "offset", "status", "reason", "timestamp", "ip", "agent")


def recover_unreadable_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read quarantined times in further layouts; land the records recovered, keep the rest in quarantine.

    Landed records carry the time read, in the layout that all jobs read.
    """
    run = new_run_dir(spark, "recover_unreadable_times")
    recover_times(classify_lines(LakeTables(spark, tables_dir).topic())).write.partitionBy("status").parquet(f"{run}/judged")
    schema = "partition int, offset bigint, event_time timestamp, timestamp string, ip string, agent string, status string"
    judged = spark.read.schema(schema).parquet(f"{run}/judged")
    recovered = judged.where(F.col("status") == "recovered")
    landed = recovered.withColumn("timestamp", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss")).select(*RECORD_COLUMNS)
    landed.write.mode("append").json(f"{run}/logs")
    left = judged.where(F.col("status") == "quarantined").select("partition", "offset", *RECORD_COLUMNS)
    left.write.mode("append").parquet(f"{run}/quarantine")
    return judged.select("partition", "offset", "status", "event_time", "ip", "agent")


def reconcile_landing_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose copy counts differ between the landing table and the log table."""
    tables = LakeTables(spark, tables_dir)
    return copy_count_differences(tables.landing(), tables.read("lake_logs")).select(
        *RECORD_COLUMNS, "landing_copies", "lake_copies"
    )


def scan_staged_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged Parquet drops as stored."""
    return read_staged(spark, LakeTables(spark, tables_dir).path("staged_drops"))


def scan_lake_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table's current contents; here stored as plain Parquet."""
    return read_lake_table(spark, LakeTables(spark, tables_dir).path("lake_logs"), "parquet")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without a NULL in any field; empty text stays."""
    return drop_incomplete_rows(scan_staged_parquet(spark, tables_dir))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct staged row, NULLs compared as equal."""
    return dedupe_rows(scan_staged_parquet(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` log-table rows by timestamp, ip, agent (NULLs first)."""
    rows = scan_lake_table(spark, tables_dir)
    order = [F.col(c).asc_nulls_first() for c in RECORD_COLUMNS]
    return with_position(rows.orderBy(*order).limit(n), order).select("position", *RECORD_COLUMNS)
