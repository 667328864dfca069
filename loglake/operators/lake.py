"""Row-level comparisons of the landing table and the log table.

Rows are equal when each field is equal as exact text or both are NULL.
Instead of joining on nullable keys, both tables are tagged and unioned and
one aggregation counts each distinct row's copies per side: one shuffle, with
copies of a row combined inside each task before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.schemas import RECORD_COLUMNS


def _copies(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    cols = list(RECORD_COLUMNS)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("_l").cast("long").alias(left_name), F.sum("_r").cast("long").alias(right_name)
    )


def copy_count_differences(landing: DataFrame, lake: DataFrame) -> DataFrame:
    """Distinct rows whose copy counts differ between the two tables."""
    counts = _copies(landing, lake, "landing_copies", "lake_copies")
    return counts.where(F.col("landing_copies") != F.col("lake_copies"))


def rows_missing_from(rows: DataFrame, table: DataFrame) -> DataFrame:
    """One copy of each distinct row of ``rows`` that ``table`` does not hold."""
    counts = _copies(rows, table, "_in_rows", "_in_table")
    return counts.where((F.col("_in_rows") > 0) & (F.col("_in_table") == 0)).select(*RECORD_COLUMNS)


def distinct_rows(table: DataFrame) -> DataFrame:
    """One copy of each distinct row, NULLs compared as equal."""
    return table.select(*RECORD_COLUMNS).dropDuplicates()
