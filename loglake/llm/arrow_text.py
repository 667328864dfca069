"""Cutting Arrow text columns into pieces without a Python loop over them.

The operators that run in Python receive Arrow batches.  They cut whole texts
into words or segments with these helpers, handle each distinct piece of a
batch once, and put the results together by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of each hold about ``most`` bytes.

    A text longer than that comes alone and whole.  Null texts become empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, text, pc.fill_null(batch.column(at).cast(pa.string()), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words (runs without ASCII white space), and the row each comes from.

    ``lower`` lower-cases the letters A-Z only.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, rows = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(real), rows[real.to_numpy(zero_copy_only=False)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and each text's offset in them (one more than rows)."""
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut(texts: pa.Array, starts: Callable[[np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each byte that ``starts`` marks.

    Returns the segments in order and, for each row, the index of its first
    segment (with the total at the end).  Empty texts have no segments.
    """
    data, offsets = text_bytes(texts)
    mark = np.zeros(len(data) + 1, bool)
    if len(data):
        mark[:-1] = starts(data)
    mark[offsets] = True
    at = np.flatnonzero(mark).astype(np.int32)
    segments = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data)))
    return segments, np.searchsorted(at, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + length - 1`` of every item, one after another."""
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - first, lengths)


class Remembered:
    """Values of distinct pieces, computed once while they are remembered.

    ``compute`` gives one row of values for each piece.  All is forgotten when
    more than ``most`` pieces are known, so a worker's memory stays bounded.
    """

    def __init__(self, compute: Callable[[pa.Array], np.ndarray], most: int = 1_000_000):
        self.compute, self.most = compute, most
        self.pieces, self.values = pa.array([], pa.string()), None

    def __call__(self, pieces: pa.Array) -> np.ndarray:
        if self.values is None or len(self.pieces) > self.most:
            self.pieces, self.values = pieces, self.compute(pieces)
            return self.values
        at = pc.index_in(pieces, self.pieces)
        new = pc.is_null(at)
        fresh = pieces.filter(new)
        at = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        at[new.to_numpy(zero_copy_only=False)] = len(self.pieces) + np.arange(len(fresh))
        if len(fresh):
            self.pieces = pa.concat_arrays([self.pieces, fresh])
            self.values = np.concatenate([self.values, self.compute(fresh)])
        return self.values[at]
