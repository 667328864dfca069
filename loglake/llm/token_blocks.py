"""Token ids stored as grammar-compressed blocks.

A table of token blocks holds the ids of a corpus in the order of its document
keys.  Each row is one block (shard) of some megabytes:

======== ============================================================
part     number of the key range; ranges are in ascending order
first    ids of this range before the block
n_ids    ids in the block
keys     document keys, ascending (nulls first)
sizes    ids of each document, little-endian int32
rules    left and right symbol of each nonterminal, little-endian int32
symbols  the compressed sequence, little-endian int32
======== ============================================================

Symbols below ``FIRST_RULE`` are token ids; symbol ``FIRST_RULE + i`` stands for
rule ``i``.  Compression is Re-Pair: pairs of neighbouring symbols that occur
often become nonterminals, again and again.  One step replaces many frequent
pairs at once; where two of them overlap, the more frequent one wins.  The
lengths that the rules expand to follow from the rules, so any range of ids can
be decoded without expanding what lies before it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.arrow_text import cut, ragged, slices, text_bytes

FIRST_RULE = 1 << 24
BLOCK_BYTES = 8 << 20
PAIRS_A_STEP = 4096
LEAST_COUNT = 8
MOST_STEPS = 6
CELL_BITS = 18
MOST_KNOWN = 1_000_000
#: First bytes of UTF-8 characters among which Unicode has white space.
WIDE_SPACE_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass
class Grammar:
    """A compressed sequence with its rules and the length each rule expands to."""

    symbols: np.ndarray
    rules: np.ndarray

    def __post_init__(self):
        expanded: list[np.ndarray] = []

        def of(symbol: int):
            return expanded[symbol - FIRST_RULE] if symbol >= FIRST_RULE else (symbol,)

        for left, right in self.rules.reshape(-1, 2).tolist():
            expanded.append(np.array([*of(left), *of(right)], np.int32))
        self.lengths = np.array([len(x) for x in expanded], np.int64)
        self.flat = np.concatenate([*expanded, np.zeros(0, np.int32)])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _widths(self, symbols: np.ndarray) -> np.ndarray:
        widths = np.ones(len(symbols), np.int64)
        ruled = symbols >= FIRST_RULE
        widths[ruled] = self.lengths[symbols[ruled] - FIRST_RULE]
        return widths

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` (all by default); only symbols that reach into the range are expanded."""
        widths = self._widths(self.symbols)
        ends = np.cumsum(widths)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.int32)
        low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        symbols, widths = self.symbols[low:high], widths[low:high]
        out = np.repeat(symbols, widths)
        ruled = symbols >= FIRST_RULE
        out[np.repeat(ruled, widths)] = self.flat[ragged(self.starts[symbols[ruled] - FIRST_RULE], widths[ruled])]
        skipped = start - int(ends[low] - widths[0])
        return out[skipped : skipped + stop - start]


def compress(ids: np.ndarray, most_steps: int = MOST_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (left, right, left, right, ...) for a sequence of ids below ``FIRST_RULE``."""
    symbols, rules = ids.astype(np.int32), []
    n_rules = 0
    for _ in range(most_steps):
        if len(symbols) < 2:
            break
        # Pairs are counted in the cells of a hash table; each cell stands for one of its pairs.
        pairs = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        cells = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CELL_BITS)).astype(np.int32)
        pair_of = np.full(1 << CELL_BITS, -1, np.int64)
        pair_of[cells] = pairs
        own = pair_of[cells] == pairs
        counts = np.bincount(cells[own], minlength=1 << CELL_BITS)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        often = often[np.argsort(-counts[often], kind="stable")[:PAIRS_A_STEP]]
        rank_of = np.full(1 << CELL_BITS, len(often), np.int32)
        rank_of[often] = np.arange(len(often), dtype=np.int32)
        rank = np.where(own, rank_of[cells], len(often))
        best = rank < len(often)
        best[1:] &= rank[1:] < rank[:-1]
        best[:-1] &= rank[:-1] <= rank[1:]
        at = np.flatnonzero(best)
        used = np.bincount(rank[at], minlength=len(often)) > 0
        number = np.cumsum(used) - 1
        symbols[at] = FIRST_RULE + n_rules + number[rank[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        chosen = pair_of[often[used]]
        rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF], 1).astype(np.int32).ravel())
        n_rules += len(chosen)
    return symbols, np.concatenate([*rules, np.zeros(0, np.int32)])


class ByteLevelEncoder:
    """Encodes whole columns with a byte-level BPE file of the tokenizers library.

    The library's word pattern always starts a new word at a space before a
    visible character.  Texts are cut there, and each distinct piece of a
    block goes through the library once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        # A byte-level token has one character for each byte.
        self.widths = np.array(
            [len(self.library.id_to_token(i) or "") for i in range(self.library.get_vocab_size())], np.int64
        )

        self.known = pa.array([], pa.string())
        self.known_ids, self.known_counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of each text."""
        pieces, rows = cut(texts, _word_starts)
        coded = pieces.dictionary_encode()
        which = self._numbers(coded.dictionary)[coded.indices.to_numpy()]
        sizes = self.known_counts[which]
        first = np.cumsum(self.known_counts) - self.known_counts
        return self.known_ids[ragged(first[which], sizes)], np.diff(np.concatenate([[0], np.cumsum(sizes)])[rows])

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Where each distinct piece stands among the known ones; new ones are encoded first.

        The known pieces are forgotten when they are more than ``MOST_KNOWN``.
        """
        if len(self.known) > MOST_KNOWN:
            self.known = self.known[:0]
            self.known_ids, self.known_counts = self.known_ids[:0], self.known_counts[:0]
        at = pc.index_in(pieces, self.known)
        new = pc.is_null(at)
        fresh = pieces.filter(new)
        # Those after a space can go through the library as one text.
        spaced = pc.starts_with(fresh, " ")
        together, alone = fresh.filter(spaced), fresh.filter(pc.invert(spaced))
        data, ends = text_bytes(together)
        joined = self.library.encode_batch_fast([data.tobytes().decode()], add_special_tokens=False)[0].ids
        ids = [np.array(joined, np.int32)]
        token_ends = np.concatenate([[0], np.cumsum(self.widths[ids[0]])])
        counts = [np.diff(np.searchsorted(token_ends, ends))]
        rest = [x.ids for x in self.library.encode_batch_fast(alone.to_pylist(), add_special_tokens=False)]
        ids += [np.array(x, np.int32) for x in rest]
        counts.append(np.array([len(x) for x in rest], np.int64))
        out = pc.fill_null(at, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        spaced, new = spaced.to_numpy(zero_copy_only=False), np.flatnonzero(new.to_numpy(zero_copy_only=False))
        out[new[spaced]] = len(self.known) + np.arange(len(together))
        out[new[~spaced]] = len(self.known) + len(together) + np.arange(len(alone))
        self.known = pa.concat_arrays([self.known, together, alone])
        self.known_ids = np.concatenate([self.known_ids, *ids])
        self.known_counts = np.concatenate([self.known_counts, *counts])
        return out


def _word_starts(data: np.ndarray) -> np.ndarray:
    mark = data == 0x20
    after = data[1:]
    mark[:-1] &= (after > 0x20) & (after != 0x7F) & ~np.isin(after, WIDE_SPACE_BYTES)
    mark[-1:] = False
    return mark


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> ByteLevelEncoder:
    """One tokenizer per Python worker."""
    return ByteLevelEncoder(tokenizer_file)


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, end it with ``end_id``, and store the ids as token blocks at ``path``.

    Null and empty texts hold the end id alone.  Documents are in ascending
    key order, null keys first; rows with equal keys are ordered by text.  An
    empty table gives an empty table of blocks.
    """

    def pack(batches):
        part, first = TaskContext.get().partitionId(), 0
        for batch in slices(batches, text, BLOCK_BYTES):
            ids, sizes = encoder(tokenizer_file).encode(batch.column(text))
            ids = np.insert(ids, np.cumsum(sizes), end_id)
            symbols, rules = compress(ids)
            keys = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(key))
            binary = [pa.array([x.astype("<i4").tobytes()], pa.binary()) for x in (sizes + 1, rules, symbols)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([first]), pa.array([len(ids)]), keys, *binary],
                ["part", "first", "n_ids", "keys", "sizes", "rules", "symbols"],
            )
            first += len(ids)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"part int, first long, n_ids long, keys array<{kind}>, sizes binary, rules binary, symbols binary"
    in_order = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    in_order.mapInArrow(pack, schema).write.option("compression", "zstd").parquet(path)


def read_token_blocks(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a table of token blocks.

    Returns the key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian int32).
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for i, part in enumerate(batch.column("part").to_pylist()):
                sizes, rules, symbols = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), "<i4") for c in ("sizes", "rules", "symbols")
                )
                ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                ids = Grammar(symbols, rules).decode().astype("<i4")
                offsets = pa.py_buffer((ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sizes), part, np.int32)),
                        batch.column("keys")[i].values,
                        pa.array(batch.column("first")[i].as_py() + ends[:-1]),
                        pa.array(sizes.astype(np.int64)),
                        pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["part", "key", "start", "n_tokens", "ids"],
                )

    schema = f"part int, key {kind}, start long, n_tokens long, ids binary"
    # One row per key range: the ids of all ranges before it.
    ends = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ends.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return (
        blocks.mapInArrow(unpack, schema)
        .join(F.broadcast(ranges), "part")
        .select(F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
    )

