"""Batch metrics over the landing table, and their incremental upkeep.

The full recount scans the landing table once for all three metrics (a
grouping-sets aggregate) and replaces the three metric tables.  The
incremental form folds only landing files not read before into stored counts,
which is cheaper when the landing table is large and grows slowly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.config import LakeLayout
from loglake.functions.times import event_day, event_time
from loglake.jobs.filelog import FileLog, new_files
from loglake.operators.counts import count_by_each
from loglake.schemas import METRIC_SCHEMA
from loglake.session import work_root
from loglake.sinks.files import write_json_overwrite
from loglake.sources.landing import rows_of_files

# Metric name, key column and output folder of each batch metric table.
BATCH_METRICS = (("ip", "ip", "ip"), ("agent", "agent", "agent"), ("day", "day", "daily"))


def metric_counts(records: DataFrame) -> DataFrame:
    """``metric, value, count`` per ip, agent and UTC event day, one pass."""
    keys = {"ip": F.col("ip"), "agent": F.col("agent"), "day": event_day(event_time(F.col("timestamp")))}
    return count_by_each(records, keys)


def write_batch_metrics(records: DataFrame, layout: LakeLayout) -> None:
    """Recount the landing rows and replace the three metric tables.

    The one aggregate is materialised once (a reliable checkpoint) and each
    table is a filter of it; an empty landing table gives empty tables.
    """
    work_root(records.sparkSession)
    counts = metric_counts(records).checkpoint(eager=True)
    for metric, key, folder in BATCH_METRICS:
        table = counts.where(F.col("metric") == metric).select(F.col("value").alias(key), "count")
        write_json_overwrite(table, layout.batch_metric(folder))


def read_batch_metrics(spark: SparkSession, layout: LakeLayout) -> DataFrame:
    """The three metric tables as one ``metric, value, count`` table."""
    parts = []
    for metric, key, folder in BATCH_METRICS:
        schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("count", T.LongType())])
        df = spark.read.schema(schema).json(layout.batch_metric(folder))
        parts.append(df.select(F.lit(metric).alias("metric"), F.col(key).alias("value"), "count"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def update_metrics_incrementally(
    rows: DataFrame, files: DataFrame, log: FileLog, state_path: str, query_name: str = "batch_metrics"
) -> int:
    """Fold the rows of landing files not read before into the stored counts.

    ``rows`` are landing rows with their ``file_name``.  Run ``b`` writes the
    merged counts to ``state_path/run=b`` and then records its files; the
    current table is the newest recorded run.  A failed run is repeated under
    the same id and overwrites its own folder.  Returns the run id.
    """
    spark = rows.sparkSession
    run_id = log.next_batch_id(query_name)
    taken = new_files(files, log, query_name).select("file_name", "modified_at").checkpoint(eager=True)
    fresh = rows_of_files(rows, taken)
    delta = metric_counts(fresh)
    if run_id > 0:
        stored = spark.read.schema(METRIC_SCHEMA).parquet(f"{state_path}/run={run_id - 1}")
        delta = delta.unionByName(stored)
    merged = delta.groupBy("metric", "value").agg(F.sum("count").cast("long").alias("count"))
    merged.write.mode("overwrite").parquet(f"{state_path}/run={run_id}")
    log.record(taken, query_name, run_id)
    return run_id


def read_incremental_metrics(spark: SparkSession, log: FileLog, state_path: str, query_name: str = "batch_metrics") -> DataFrame:
    """The stored counts of the newest recorded incremental run."""
    run_id = log.next_batch_id(query_name) - 1
    if run_id < 0:
        return spark.createDataFrame([], METRIC_SCHEMA)
    return spark.read.schema(METRIC_SCHEMA).parquet(f"{state_path}/run={run_id}")
