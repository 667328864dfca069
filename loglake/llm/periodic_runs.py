"""Stretches of words that repeat themselves over and over, found in whole texts.

A run is a stretch of consecutive words with smallest period ``q`` that holds
the period at least twice and that no neighbouring word extends.  Periods
below 16 words are found by comparing each text with itself at every such lag.
For longer ones, windows of growing width pick their least word group: inside
a run the same group is picked again one period later, so equal groups that
lie a possible period apart seed a run, which is then extended as far as the
words agree.

All texts of a batch are handled as one sequence, parted by marks of which no
two are equal, so no run crosses texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.arrow_text import ragged, slices, words

SLICE_BYTES = 4 << 20
LEAST_WORDS = 12
#: Words in the narrowest group; shorter periods than twice this are found by direct comparison.
GROUP = 8


def _agreeing(x: np.ndarray, at: np.ndarray, lag: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many positions from ``at`` on, in direction ``step``, agree with those ``lag`` later; at most ``most``."""
    count = np.zeros(len(at), np.int64)
    active = np.flatnonzero(most > 0)
    block = 16
    while len(active):
        size = np.minimum(block, most[active] - count[active])
        places = ragged(np.zeros(len(active), np.int64), size)
        places = np.repeat(at[active] + step * count[active], size) + step * places
        differs = x[places] != x[places + np.repeat(lag[active], size)]
        ends = np.cumsum(size)
        wrong = np.append(np.flatnonzero(differs), len(differs))
        first = wrong[np.searchsorted(wrong, ends - size)]
        count[active] += np.minimum(first, ends) - (ends - size)
        active = active[(first >= ends) & (count[active] < most[active])]
        block = min(2 * block, 1 << 16)
    return count


def _extended(x: np.ndarray, at: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """Runs ``(start, length, period)`` around positions that agree with those ``lag`` later."""
    seeds = np.unique(np.stack([lag, at]), axis=1)
    lag, at = seeds
    if not len(at):
        return np.zeros((3, 0), np.int64)
    same = np.append(lag[1:] == lag[:-1], False)
    room = np.where(same, np.append(at[1:], 0) - at, len(x) - lag - at)
    right = _agreeing(x, at, lag, room, 1)
    joined = same & (right == room)
    head = np.flatnonzero(~np.append(False, joined[:-1]))
    tail = np.flatnonzero(~joined)
    before = np.where(np.append(False, same[:-1])[head], at[head] - np.append(0, at[:-1])[head] - 1, at[head])
    start = at[head] - _agreeing(x, at[head] - 1, lag[head], before, -1)
    length = at[tail] + right[tail] - start + lag[head]
    twice = (right[head] > 0) & (length >= 2 * lag[head])
    return np.stack([start, length, lag[head]])[:, twice]


def _short_periods(x: np.ndarray) -> np.ndarray:
    """Runs of at least ``GROUP`` words with periods below ``2 * GROUP``."""
    runs = []
    for lag in range(1, min(2 * GROUP, len(x))):
        agrees = np.concatenate([[False], x[lag:] == x[:-lag], [False]])
        start, end = np.flatnonzero(agrees[1:] != agrees[:-1]).reshape(-1, 2).T
        enough = end - start >= max(lag, GROUP - lag)
        runs.append(np.stack([start[enough], end[enough] - start[enough] + lag, np.full(enough.sum(), lag)]))
    return np.concatenate(runs, axis=1) if runs else np.zeros((3, 0), np.int64)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One of each stretch, with its smallest period, by start."""
    start, length, period = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    first = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[: len(start)]
    return np.stack([start, length, period])[:, first]


def _least_of_windows(order: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the leftmost least value of some ``width`` neighbours."""
    least, reach = np.arange(len(order)), 1
    while reach < width:
        shift = min(reach, width - reach)
        left, right = least[:-shift], least[shift:]
        least = np.where(order[right] < order[left], right, left)
        reach += shift
    return np.unique(least)


def _repeated_groups(groups: np.ndarray, repetitive: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags of equal word groups that lie ``2 * width`` to ``4 * width`` words apart.

    Groups that repeat themselves within half their width are left out, so
    the same group comes at most eight times within the greatest lag.
    """
    order = np.where(repetitive, np.uint64(2**64 - 1), groups)
    picked = _least_of_windows(order, width)
    picked = picked[~repetitive[picked]]
    picked = picked[np.lexsort((picked, groups[picked]))]
    at, lags = [], []
    for step in range(1, 9):
        lag = picked[step:] - picked[:-step]
        near = (groups[picked[step:]] == groups[picked[:-step]]) & (lag >= 2 * width) & (lag < 4 * width)
        at.append(picked[:-step][near])
        lags.append(lag[near])
    return np.concatenate(at), np.concatenate(lags)


def _touching_runs(x: np.ndarray, runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags where two runs of one short period touch out of step.

    Around such a border stretches repeat at every lag that brings both runs
    in step, although no group in them is free of shorter repeats.
    """
    start, length, period = runs[:, (runs[2] <= width // 2) & (runs[1] >= 2 * width)]
    order = np.lexsort((start, period))
    start, end, period = start[order], (start + length)[order], period[order]
    at, lags = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1])):
        p, border = period[i], end[i]
        unit = x[border - p : border]
        twice = x[start[i + 1] : start[i + 1] + 2 * p]
        shifts = [o for o in np.flatnonzero(twice[:p] == unit[0]) if np.array_equal(twice[o : o + p], unit)]
        if shifts:
            lag = start[i + 1] + shifts[0] - (border - p)
            lag = np.arange(lag % p, 4 * width, p)
            lag = lag[lag >= 2 * width]
            # The first copy ends where the second begins, in the part that both runs cover.
            middle = np.maximum(start[i + 1], start[i] + lag)
            fits = middle <= np.minimum(border, end[i + 1] - lag)
            at.append((middle - lag)[fits])
            lags.append(lag[fits])
    return np.concatenate(at), np.concatenate(lags)


def find_runs(x: np.ndarray, longest: int) -> np.ndarray:
    """All runs ``(start, length, period)`` of a sequence whose parts have at most ``longest`` numbers, by start.

    A run has at least ``LEAST_WORDS`` numbers.
    """
    runs = _smallest_periods(_short_periods(x))
    groups = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while 4 * width <= longest:
        if width >= GROUP:
            covered = np.zeros(len(groups) + 1, np.int64)
            start, length, _ = runs[:, (runs[2] <= width // 2) & (runs[1] >= width)]
            np.add.at(covered, start, 1)
            np.add.at(covered, start + length - width + 1, -1)
            seeds = _repeated_groups(groups, np.cumsum(covered[:-1]) > 0, width), _touching_runs(x, runs, width)
            at, lag = (np.concatenate(values) for values in zip(*seeds, strict=True))
            runs = _smallest_periods(np.concatenate([runs, _extended(x, at, lag)], axis=1))
        mixed = groups[:-width] ^ (groups[:-width] >> np.uint64(29))
        groups = (mixed * np.uint64(0xBF58476D1CE4E5B9) + groups[width:]) * np.uint64(0x94D049BB133111EB)
        groups ^= groups >> np.uint64(32)
        width *= 2
    runs = runs[:, runs[1] >= LEAST_WORDS]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _lists(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Values that lie in the order of their rows, as one list for each row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)), values)


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SLICE_BYTES):
        flat, rows = words(batch.column("text"))
        n = np.bincount(rows, minlength=batch.num_rows)
        # Word i of a row lies i places after the row's mark.
        place = np.arange(len(flat)) + rows + 1
        coded = flat.dictionary_encode()
        x = len(coded.dictionary) + np.arange(len(flat) + batch.num_rows + 1)
        x[place] = coded.indices.to_numpy()
        start, length, period = find_runs(x, int(n.max()))
        first = np.cumsum(n) - n + np.arange(batch.num_rows) + 1
        row = np.searchsorted(first, start, side="right") - 1

        dropped = np.zeros(len(x) + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, start + length, -1)
        kept = np.cumsum(dropped)[place] == 0
        collapsed = pc.binary_join(_lists(flat.filter(pa.array(kept)), rows[kept], batch.num_rows), " ")

        struct = pa.StructArray.from_arrays(
            [pa.array(v, pa.int64()) for v in (start - first[row], length, period)], ["start", "length", "period"]
        )
        others = [batch.column(name) for name in batch.schema.names if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*others, pa.array(n, pa.int64()), _lists(struct, row, batch.num_rows), collapsed],
            [*names, "n_words", "runs", "collapsed"],
        )


def periodic_runs(documents: DataFrame, carried: dict[str, Column], text: str = "text") -> DataFrame:
    """The ``carried`` columns with ``n_words``, ``runs`` and ``collapsed`` for every row.

    ``runs`` lists ``(start, length, period)`` in words from 0, by start and
    period.  ``collapsed`` is the text without the words that a run repeats
    after its first period, its words parted by single spaces.  Null and empty
    texts have no words and no runs; repeated rows get the same result each;
    an empty table gives an empty one.
    """
    texts = documents.select(*(column.alias(name) for name, column in carried.items()), F.col(text).alias("text"))
    kinds = [field for field in texts.schema.fields if field.name != "text"]
    found = T.StructType.fromDDL(
        "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return texts.mapInArrow(_runs_of_texts, T.StructType(kinds + found.fields))
