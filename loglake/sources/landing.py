"""The landing table: JSON Lines files written by the landing stream.

A streaming file sink records its committed files in ``_spark_metadata``.
Reading the directory by path honours that manifest, so files left by failed
attempts are never seen.  The same rule applies to a catalogue of the landing
table (a file list with a ``committed`` flag plus the rows with their file
name): :func:`committed_landing_rows` keeps only rows of committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.operators.joins import join_small
from loglake.schemas import RECORD_COLUMNS, RECORD_SCHEMA


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Landing rows under the declared record schema (no inference).

    Columns come as ``timestamp, ip, agent`` whatever the order in the files;
    an absent field reads as NULL.  An empty or missing directory gives no rows.
    """
    try:
        return spark.read.schema(RECORD_SCHEMA).json(path).select(*RECORD_COLUMNS)
    except Exception as err:  # an absent directory means an empty table
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], RECORD_SCHEMA)
        raise


def read_landing_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Landing rows under a schema inferred from the JSON records.

    Inference orders columns by name (``agent, ip, timestamp``) and keeps
    time-like text as strings.  An empty table yields those three string
    columns instead of the inference error Spark raises for no input.
    """
    empty = spark.createDataFrame([], RECORD_SCHEMA).select(*sorted(RECORD_COLUMNS))
    try:
        df = spark.read.option("primitivesAsString", "true").json(path)
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return empty
        raise
    if not df.columns:
        return empty
    for name in RECORD_COLUMNS:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("string"))
    return df.select(*sorted(df.columns))


def committed_landing_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows whose file is committed in the landing manifest.

    A semi-join: each row appears once whatever the file list holds.  The
    file list (one row per file) is broadcast when its size is within
    the limit of :func:`loglake.operators.joins.join_small`, so the rows are
    never shuffled by file and a file holding many rows is no hot spot.
    """
    return landing_rows_with_files(rows, files).select(*RECORD_COLUMNS)


def landing_rows_with_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Committed rows keeping their ``file_name``, for file-level bookkeeping."""
    committed = files.where(F.col("committed")).select("file_name")
    return join_small(rows, committed, on="file_name", how="left_semi")


def landing_catalog(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows (with ``file_name``) and the file list of a landing directory.

    Both honour the sink's manifest: only committed files are listed, with
    their modification time and size.  Listing opens no file, and the rows
    carry ``modified_at``, by which :func:`rows_of_files` leaves older files
    unopened.  The sink batch of a file is not recorded in the data, so
    ``batch_id`` is 0.
    """
    rows = spark.read.schema(RECORD_SCHEMA).json(path).select(
        *RECORD_COLUMNS,
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    # Without its content column this source only asks for each file's status.
    files = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(0).cast("long").alias("batch_id"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
        F.lit(True).alias("committed"),
    ).where("size_bytes > 0")
    return rows, files


def rows_of_files(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Landing rows of the taken files (``file_name, modified_at``).

    If the rows carry ``modified_at``, files older than all taken ones are
    left out of the scan, so a run's cost follows the new files and not the
    history.
    """
    if "modified_at" in rows.columns:
        oldest = taken.agg(F.min(F.unix_micros("modified_at"))).first()[0]
        if oldest is not None:
            rows = rows.where(F.col("modified_at") >= F.timestamp_micros(F.lit(oldest)))
    return join_small(rows, taken.select("file_name"), on="file_name", how="left_semi").select(*RECORD_COLUMNS)
