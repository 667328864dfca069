"""Consecutive positions over a total order, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.session import work_root

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's index within its partition below it.
_LOCAL_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order``, distributed.

    The rows are sorted once (range-partitioned, sorted within each range)
    and tagged with ``monotonically_increasing_id``, which encodes the range
    and the row's index inside it.  The tagged rows are materialised with a
    reliable checkpoint, so the numbering cannot change if a task is rerun.
    Each range is then shifted by the row counts of the ranges before it; that
    table has one row per range, so no task ever holds more than its range.
    """
    work_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), _LOCAL_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), on="_part")
    position = (F.col("_offset") + local + F.lit(1)).cast("int")
    return numbered.withColumn(name, position).drop("_part", "_offset", "_id")
