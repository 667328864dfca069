"""The transactional log table: append and replace, in one commit each.

The table format is a setting: ``delta`` (transactional: each write is one
atomic commit and readers see whole versions) or ``parquet`` (no atomic
commit and no protection against concurrent writers; a failed write can
leave partial files).  Schemas are compared before writing, so a schema
conflict raises and never leads to overwriting the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.session import work_root
from loglake.sources.tables import check_table_format, is_missing_table


class SchemaMismatch(ValueError):
    """The rows to write do not have the table's column names and types."""


def _table_schema(spark: SparkSession, path: str, fmt: str):
    try:
        return spark.read.format(fmt).load(path).schema
    except Exception as err:
        if is_missing_table(err):
            return None
        raise


def _same_columns(a, b) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def append_to_table(df: DataFrame, path: str, fmt: str = "delta", txn: tuple[str, int] | None = None) -> None:
    """Append rows; create the table on first use; refuse another schema.

    ``txn`` is an (application id, version) pair.  Delta records it with the
    commit and skips a later write carrying the same pair, so a job that
    failed after appending but before recording its progress can simply be
    rerun.  Parquet has no such record.
    """
    check_table_format(fmt)
    current = _table_schema(df.sparkSession, path, fmt)
    if current is not None and not _same_columns(current, df.schema):
        raise SchemaMismatch(
            f"table at {path} has columns {current.simpleString()}, rows have {df.schema.simpleString()}"
        )
    writer = df.write.format(fmt).mode("append")
    if txn is not None and fmt == "delta":
        writer = writer.option("txnAppId", txn[0]).option("txnVersion", str(txn[1]))
    writer.save(path)


def replace_table_contents(df: DataFrame, path: str, fmt: str = "delta") -> None:
    """Replace the table's rows with ``df`` (which may be derived from it).

    Delta writes a new version in one commit while readers keep the old
    one.  A Parquet table cannot be overwritten while it is read, so ``df``
    is first materialised with ``checkpoint()`` into the session's reliable
    checkpoint folder, cutting its lineage to the table.
    """
    check_table_format(fmt)
    current = _table_schema(df.sparkSession, path, fmt)
    if current is not None and not _same_columns(current, df.schema):
        raise SchemaMismatch(
            f"table at {path} has columns {current.simpleString()}, rows have {df.schema.simpleString()}"
        )
    if fmt == "parquet":
        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    df.write.format(fmt).mode("overwrite").save(path)


def _files_with_rows(table: DataFrame) -> DataFrame:
    """``day, file`` for each file of a day-partitioned table that holds rows; reads no column."""
    return table.select("day", F.col("_metadata.file_path").alias("file")).distinct()


def empty_days(spark: SparkSession, path: str, days: list[str]) -> None:
    """Leave the given partitions of a day-partitioned Parquet table without rows."""
    columns = spark.read.parquet(path).drop("day").schema
    for day in days:
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/day={day}")


def replace_days(rows: DataFrame, path: str, first_day: str, last_day: str, fmt: str = "delta") -> None:
    """Make ``rows`` the whole contents of a range of days in a table partitioned by ``day``.

    The range includes both days, and the rows must lie in it.  Files of other
    days aren't touched.  Delta does this in one commit; Parquet day by day,
    so a run that was stopped must be repeated.
    """
    check_table_format(fmt)
    spark = rows.sparkSession
    chosen = F.col("day").between(first_day, last_day)
    # Large days are written by several tasks, small ones by one.
    writer = rows.hint("rebalance", "day").write.format(fmt).mode("overwrite").partitionBy("day")
    if fmt == "delta":
        writer.option("replaceWhere", f"day >= '{first_day}' AND day <= '{last_day}'").save(path)
        return
    work_root(spark)
    table = spark.read.schema(rows.schema).parquet(path)
    before = _files_with_rows(table.where(chosen)).checkpoint()
    writer.option("partitionOverwriteMode", "dynamic").save(path)
    left = _files_with_rows(spark.read.schema(rows.schema).parquet(path).where(chosen)).join(before, ["day", "file"], "left_semi")
    empty_days(spark, path, [r.day for r in left.select("day").distinct().collect()])


def forget_old_versions(spark: SparkSession, path: str, fmt: str = "delta") -> None:
    """Delete the files of all table versions but the current one; a Parquet table has no others."""
    check_table_format(fmt)
    if fmt == "delta":
        spark.conf.set("spark.databricks.delta.retentionDurationCheck.enabled", "false")
        spark.sql(f"VACUUM delta.`{path}` RETAIN 0 HOURS")
