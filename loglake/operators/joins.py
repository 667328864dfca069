"""Joins against a side that is usually small, behind a measured size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bytes of the small side, written as JSON, that are broadcast.
DEFAULT_BROADCAST_BYTES = 128 << 20


def join_small(
    big: DataFrame, small: DataFrame, on, how: str = "inner", max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    The small side is measured first (one cheap job).  Up to ``max_bytes`` it
    is broadcast, so the big side is never shuffled and a key holding a large
    share of its rows costs nothing extra.  Above it the join is left to the
    optimizer: a shuffled join on the key, whose skewed partitions adaptive
    execution splits.
    """
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= max_bytes:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
