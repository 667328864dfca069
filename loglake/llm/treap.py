"""A K2-treap: a sparse grid of numbers as a quadtree whose cells know their largest number.

The grid is cut into square blocks, and each block into quarters down to
single cells; quarters without a number are left out.  A node stores which of
its quarters exist and by how much its largest number falls short of its
parent's, so what is stored is small numbers that compress well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EXISTING = np.array([[(mask & ((1 << q) - 1)).bit_count() for q in range(5)] for mask in range(16)], np.int64)


def _quarters(rows: np.ndarray, columns: np.ndarray, height: int) -> np.ndarray:
    """Where cells lie, as one number: the block first, then a quarter for each level."""
    codes = (rows >> height) + (columns >> height) << 2 * height
    for bit in range(height):
        codes |= ((rows >> bit) & 1) << 2 * bit + 1 | ((columns >> bit) & 1) << 2 * bit
    return codes


def build(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int) -> dict:
    """The stored form of a grid with ``values`` at distinct ``(rows, columns)``, all else being empty."""
    height = max(min(n_rows - 1, n_columns - 1), 0).bit_length()
    codes = _quarters(rows.astype(np.int64), columns.astype(np.int64), height)
    order = np.argsort(codes)
    codes, values = codes[order], values[order].astype(np.int64)
    masks, drops = [], []
    for _ in range(height):
        above = codes >> 2
        first = np.flatnonzero(np.diff(above, prepend=-1))
        largest = np.maximum.reduceat(values, first) if len(first) else values
        exists = np.bitwise_or.reduceat(1 << (codes & 3), first) if len(first) else codes
        drops.append((np.repeat(largest, np.diff(np.append(first, len(codes)))) - values).astype("<u4"))
        masks.append(exists.astype(np.uint8))
        codes, values = above[first], largest
    return {
        "height": height,
        "blocks": codes.astype("<i8").tobytes(),
        "largest": values.astype("<i8").tobytes(),
        "masks": b"".join(m.tobytes() for m in reversed(masks)),
        "drops": b"".join(d.tobytes() for d in reversed(drops)),
    }


@dataclass
class Treap:
    """A grid ready for descent.

    Nodes are numbered from the blocks downwards; one more node stands for
    all that is empty.  ``below`` has the four quarters of each node above the
    single cells, and last those of the empty node.
    """

    height: int
    blocks: np.ndarray
    below: np.ndarray
    largest: np.ndarray

    @classmethod
    def load(cls, stored: dict) -> Treap:
        blocks, largest = np.frombuffer(stored["blocks"], "<i8"), np.frombuffer(stored["largest"], "<i8")
        masks, drops = np.frombuffer(stored["masks"], np.uint8), np.frombuffer(stored["drops"], "<u4")
        sizes = EXISTING[masks, 4]
        first = len(blocks) + np.cumsum(sizes) - sizes
        empty = len(blocks) + len(drops)
        values = np.concatenate([largest, np.zeros(len(drops) + 1, np.int64)])
        start, stop = 0, len(blocks)
        for _ in range(stored["height"]):
            parents = np.repeat(values[start:stop], sizes[start:stop])
            values[stop : stop + len(parents)] = parents - drops[stop - len(blocks) : stop - len(blocks) + len(parents)]
            start, stop = stop, stop + len(parents)
        below = np.full((len(masks) + 1, 4), empty, np.int32)
        below[:-1][(masks[:, None] >> np.arange(4, dtype=np.uint8)) & 1 == 1] = np.arange(len(blocks), empty)
        return cls(stored["height"], blocks, below.ravel(), values)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, places: np.ndarray, k: int, least: int, width: int = 512):
        """The ``k`` columns with the greatest weighted sums over ``rows``, and those sums, if ``least`` or more.

        Column ranges are opened best first, by the sum of what each row's
        node promises at most, ``width`` ranges at a time; the paths of all
        rows go down together.  Of equal sums those with the least of
        ``places``, one for each column, are better.
        """
        empty = len(self.largest) - 1
        starts = np.arange(((len(places) - 1) >> self.height) + 1)
        blocks = (rows >> self.height)[None, :] + starts[:, None]
        nodes = np.minimum(np.searchsorted(self.blocks, blocks), len(self.blocks) - 1)
        nodes = np.where(self.blocks[nodes] == blocks, nodes, empty)
        lower = 2 * ((rows[None, :] >> np.arange(self.height + 1)[:, None]) & 1)
        levels = np.full(len(starts), self.height)
        bounds = self.largest[nodes] @ weights
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            column = (levels == 0) & (bounds >= least)
            found, sums = np.append(found, starts[column]), np.append(sums, bounds[column])
            if len(sums) >= k:
                order = np.lexsort((places[found], -sums))[:k]
                found, sums = found[order], sums[order]
                least = max(least, int(sums[-1]))
            wide = np.flatnonzero((levels > 0) & (bounds >= least))
            if not len(wide):
                return found, sums
            if len(wide) > width:
                wide = wide[np.argpartition(-bounds[wide], width)]
            best, rest = wide[:width], wide[width:]
            level = levels[best] - 1
            quarters = 4 * np.minimum(nodes[best], len(self.below) // 4 - 1) + lower[level]
            both = [self.below[quarters], self.below[quarters + 1]]
            starts = np.concatenate([starts[rest], 2 * starts[best], 2 * starts[best] + 1])
            levels = np.concatenate([levels[rest], level, level])
            nodes = np.concatenate([nodes[rest], *both])
            bounds = np.append(bounds[rest], self.largest[np.concatenate(both)] @ weights)
