"""The transactional log table and the staged Parquet drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.config import TABLE_FORMATS
from loglake.schemas import RECORD_COLUMNS, RECORD_SCHEMA


def check_table_format(fmt: str) -> str:
    """Reject a table format other than delta or parquet."""
    if fmt not in TABLE_FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; use one of {TABLE_FORMATS}")
    return fmt


def is_missing_table(err: Exception) -> bool:
    """Whether a read failed because there is no table at the path."""
    text = str(err)
    return "PATH_NOT_FOUND" in text or "is not a Delta table" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_lake_table(spark: SparkSession, path: str, fmt: str = "delta") -> DataFrame:
    """Current contents of the log table at ``path``, in format ``fmt``.

    ``fmt`` is ``delta`` or ``parquet``; there is no fallback between them.
    A path without a table raises an error that names the path.
    """
    check_table_format(fmt)
    try:
        return spark.read.format(fmt).load(path).select(*RECORD_COLUMNS)
    except Exception as err:
        if is_missing_table(err):
            raise FileNotFoundError(f"no {fmt} table at {path}: {err}") from err
        raise


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged Parquet drops as stored: NULLs, empty text and copies kept."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)
