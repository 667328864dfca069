"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from loglake.session import work_root

#: Lets Spark delete a query's shuffle files when it ends, not when their handles are collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_table_path(spark, name: str) -> str:
    """A fresh path below ``spark.checkpoint.dir`` for one intermediate table."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_watched: list[list[str]] = []


@contextmanager
def noted(paths: list[str]) -> Iterator[None]:
    """Add the path of every table stored inside to ``paths``."""
    _watched.append(paths)
    try:
        yield
    finally:
        _watched.remove(paths)


def emptied(spark, paths: list[str]) -> None:
    """Free the space of stored tables that nothing reads any more."""
    while paths:
        spark.range(0).write.mode("overwrite").parquet(paths.pop())


def stored(df: DataFrame, name: str, rows_together: int | None = None) -> DataFrame:
    """Write a table once and read it back.

    Spark holds a Parquet row group's rows in memory together.  Give a small
    number of ``rows_together`` for tables whose single rows take megabytes.

    This cuts the lineage: a lost executor repeats only what follows, and
    several readers share one computation.
    """
    spark = df.sparkSession
    path = new_table_path(spark, name)
    for paths in _watched:
        paths.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        writer = df.write.option("compression", "zstd")
        if rows_together:
            writer = writer.option("parquet.block.row.count.limit", rows_together)
        writer.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
