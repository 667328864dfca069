"""Hit counts: per key, per several keys in one pass, per pair, and top-k.

Every count is a partial aggregate before the shuffle and a final one after,
so a key holding a large share of the rows adds one partial row per task, not
its rows, to the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(records: DataFrame, *keys: str) -> DataFrame:
    """Rows per distinct key value (or combination); NULL is its own group."""
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_by_each(records: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Counts per each of several keys in one pass over the input.

    ``keys`` maps a metric name to its key expression.  The result has one row
    per metric and key value: ``metric, value, count``.  The grouping-sets
    aggregate scans the input once; ``grouping_id`` tells the metrics apart,
    since a NULL key is real data.
    """
    names = list(keys)
    key_names = [f"_k{i}" for i in range(len(names))]
    keyed = records.select(*[keys[n].cast("string").alias(k) for n, k in zip(names, key_names)])
    grouped = keyed.groupingSets([[k] for k in key_names], *key_names).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("count")
    )
    full = (1 << len(names)) - 1
    metric = None
    value = None
    for i, name in enumerate(names):
        # grouping_id has bit (n-1-i) clear when key i is grouped.
        gid = full ^ (1 << (len(names) - 1 - i))
        cond = F.col("_gid") == F.lit(gid)
        metric = F.when(cond, F.lit(name)) if metric is None else metric.when(cond, F.lit(name))
        value = F.when(cond, F.col(key_names[i])) if value is None else value.when(cond, F.col(key_names[i]))
    return grouped.select(metric.alias("metric"), value.alias("value"), F.col("count"))


def top_n(counts: DataFrame, n: int, order_key: str, count_col: str = "count", rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows with the largest counts, ties by ``order_key`` ascending.

    ``orderBy().limit()`` becomes a bounded top-k in each task and a final
    merge of at most ``n`` rows per task: no full sort of the input.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(order_key).asc()).limit(n)
    w = Window.orderBy(F.col(count_col).desc(), F.col(order_key).asc())
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_n_per_group(
    counts: DataFrame, group: str, n: int, order_key: str, count_col: str = "count", rank_col: str = "rank"
) -> DataFrame:
    """The ``n`` largest counts within each group, ties by ``order_key``.

    Spark pushes the rank filter below the shuffle (a per-task group limit),
    so each group ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(order_key).asc())
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def group_without_nulls(df: DataFrame, keys: list, required: list[str], *aggs: Column) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` keeping only groups where ``required`` keys are not NULL.

    The NULL groups are removed after the aggregation with ``count(key) > 0``
    rather than with ``key IS NOT NULL``: Catalyst pushes a predicate on a
    grouping key below the aggregate and then below the projection that
    derives the key, so a derived key (an event day parsed from text) would be
    computed twice for every input row.  A predicate on an aggregate result is
    not pushed.
    """
    present = [F.count(F.col(k)).alias(f"_present_{k}") for k in required]
    out = df.groupBy(*keys).agg(*aggs, *present)
    for k in required:
        out = out.where(F.col(f"_present_{k}") > 0)
    return out.drop(*[f"_present_{k}" for k in required])
