"""Finding hashes that several owners share, as packed arrays instead of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_bucket(hashes: np.ndarray, owners: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row ``(bucket, hashes, owners)`` for each bucket that the hashes fall into."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(ends))
    arrays = [
        pa.array([v[ends[b] : ends[b + 1]].tobytes() for b in used], pa.binary()) for v in (hashes[order], owners[order])
    ]
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *arrays], ["bucket", "hashes", "owners"])


def joined(table: pa.Table, column: str, dtype) -> np.ndarray:
    """The packed values of all rows of a column."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def shared_hashes(packed: DataFrame) -> DataFrame:
    """``(owner, hashes, spread)``: lists of packed arrays with each owner's hashes that others have too.

    ``spread`` has one byte for each hash that grows with the number of its
    owners.  ``packed`` holds rows from ``by_bucket``.
    """
    found = packed.groupBy("bucket").applyInArrow(_shared, "owner long, hashes binary, spread binary")
    return found.groupBy("owner").agg(F.collect_list("hashes").alias("hashes"), F.collect_list("spread").alias("spread"))


def _shared(table: pa.Table) -> pa.Table:
    hashes, owners = joined(table, "hashes", np.uint64), joined(table, "owners", np.int64)
    order = np.lexsort((owners, hashes))
    hashes, owners = hashes[order], owners[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    sizes = np.diff(np.append(starts, len(hashes)))
    several = np.repeat(owners[starts] != owners[starts + sizes - 1], sizes)
    several[1:] &= (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[several], owners[several]
    starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    n_owners = np.diff(np.append(starts, len(hashes)))
    spread = np.repeat(np.minimum(8 * np.log2(np.maximum(n_owners, 1)), 255).astype(np.uint8), n_owners)
    order = np.argsort(owners, kind="stable")
    own, first = np.unique(owners[order], return_index=True)
    parts = [[x.tobytes() for x in np.split(v[order], first[1:])] if len(own) else [] for v in (hashes, spread)]
    return pa.table({"owner": own, "hashes": pa.array(parts[0], pa.binary()), "spread": pa.array(parts[1], pa.binary())})
