"""Prediction by partial matching (PPM) over the bytes of words and texts.

A context tree holds, for each context of up to ``DEPTH`` bytes, how often each
byte followed it.  A byte is coded in the longest known context.  If it never
followed that context, an escape is coded and the next shorter context tries,
without the bytes that the longer one has already ruled out (symbol
exclusion); the last resort is an even share for each byte not seen at all.
The escape gets the weight of the number of different bytes seen (method C).

Contexts reach back in one of two ways:

* over a whole text, across its words (``running_contexts``);
* to the space before a word (``byte_contexts``), so that its code length doesn't depend on its
  neighbours and is computed once.

Each word ends with a space.  The empty word stands for the end of a text.

Trees are learnt by Spark from all contexts (``all_contexts``).  There are two ways to use them:

* ``coded`` and ``spelled`` code bytes and words under the whole tree, which stays a table.  The
  contexts of a byte all end with the same bytes, so bytes and contexts meet by the last
  ``SHALLOW + 1`` of these; only contexts of up to ``SHALLOW`` bytes, whose number the alphabet
  bounds, are sent to every task.
* ``ContextTree`` holds a whole tree in memory, for trees learnt from a bounded number of texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.arrow_text import text_bytes
from loglake.llm.hash_exchange import joined

DEPTH = 5
SHALLOW = 2


def byte_contexts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each word and its final space: the word's number, the context's depth, and the
    context with the byte, as a number of at most ``DEPTH + 1`` bytes."""
    data, offsets = text_bytes(words)
    sizes = np.diff(offsets) + 1
    ends = np.cumsum(sizes)
    spaced = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    inner = np.ones(len(spaced), bool)
    inner[ends - 1] = False
    spaced[inner] = data
    word = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(spaced)) - np.repeat(ends - sizes, sizes) + 1
    depth = np.minimum(depth, DEPTH)
    # The eight bytes up to each one, as a number.
    before = np.concatenate([np.full(7, 0x20, np.uint8), spaced])
    gram = np.ndarray(len(spaced), ">i8", before, strides=(1,)).astype(np.int64)
    gram &= ((1 << 8 * np.arange(1, DEPTH + 2)) - 1)[depth]
    return word, depth, gram


def running_contexts(kinds: pa.Array, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for the words of whole texts, where contexts reach back to the start of the text.

    ``which`` numbers the words of all texts in ``kinds``; an empty word ends each text.
    """
    spelt = pc.if_else(pc.equal(kinds, ""), "", pc.binary_join_element_wise(kinds, "", " "))
    data, offsets = text_bytes(spelt.take(pa.array(which)))
    sizes = np.diff(offsets)
    starts = np.append(0, offsets[:-1][sizes == 0]).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return np.repeat(np.arange(len(which)), np.maximum(sizes, 1)), *byte_contexts(texts)[1:]


def count_contexts(words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Depth, number and count of each distinct context with its byte."""
    word, depth, gram = byte_contexts(words)
    coded = pa.array(gram << 3 | depth).dictionary_encode()
    kinds = coded.dictionary.to_numpy()
    n = np.bincount(coded.indices.to_numpy(), counts[word], len(kinds)).astype(np.int64)
    return (kinds & 7).astype(np.int32), kinds >> 3, n


def all_contexts(counted: DataFrame, *tree: str) -> DataFrame:
    """Add up ``(depth, gram, n)`` rows of each tree and derive all shorter contexts."""
    full = counted.groupBy(*tree, "depth", "gram").agg(F.sum("n").alias("n"))
    levels = F.transform(
        F.sequence(F.lit(0), F.col("depth")),
        lambda k: F.struct(k.alias("depth"), F.col("gram").bitwiseAND(_mask(k)).alias("gram")),
    )
    return (
        full.select(*tree, F.explode(levels).alias("at"), "n")
        .groupBy(*tree, "at.depth", "at.gram")
        .agg(F.sum("n").alias("n"))
    )


def _mask(depth: Column) -> Column:
    masks = F.array(*[F.lit((1 << 8 * (k + 1)) - 1).cast("long") for k in range(DEPTH + 1)])
    return F.get(masks, depth)


class ContextTree:
    """Frozen statistics of one tree, ready to code whole columns of words.

    Only the counts travel to the tasks; what coding needs is derived from them at its first use.
    """

    def __init__(self, depth: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.counts = depth, gram, n

    @cached_property
    def levels(self) -> list[dict[str, np.ndarray]]:
        (depth, gram, n), levels = self.counts, []
        for k in range(DEPTH + 1):
            here = np.flatnonzero(depth == k)
            here = here[np.argsort(gram[here])]
            grams, counts = gram[here], n[here].astype(float)
            contexts, owner, kinds = np.unique(grams >> 8, return_inverse=True, return_counts=True)
            sums = np.bincount(owner, counts, len(contexts))
            level = {
                "grams": grams,
                "n": np.log10(counts),
                "contexts": contexts,
                "kinds": kinds,
                "sums": sums,
                # As the longest context: cost of its own total, and of an escape from it.
                "total": np.log10(sums + kinds),
                "escape": np.log10(kinds) - np.log10(sums + kinds),
            }
            if k and len(grams):
                above = levels[-1]
                mask = (1 << 8 * k) - 1
                parent = np.searchsorted(above["contexts"], contexts & (mask >> 8))
                ruled_out = np.bincount(
                    owner, np.round(10 ** above["n"][np.searchsorted(above["grams"], grams & mask)]), len(contexts)
                )
                sums_left = np.maximum(above["sums"][parent] - ruled_out, 0)
                kinds_left = above["kinds"][parent] - kinds
                left = np.maximum(sums_left + kinds_left, 1)
                # In the next shorter context, without what this one rules out.
                level["total_above"] = np.log10(left)
                level["escape_above"] = np.where(kinds_left > 0, np.log10(np.maximum(kinds_left, 1)) - np.log10(left), 0)
            levels.append(level)
        return levels

    def log10(self, words: pa.Array) -> np.ndarray:
        """log10 probability of each word with its final space."""
        return words_log10([self], words)[:, 0]

    def log10_bytes(self, depth: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """log10 probability of each byte in its context."""
        out = np.zeros(len(gram))
        left, below = np.arange(len(gram)), np.full(len(gram), -1)
        for k in range(DEPTH, -1, -1):
            level = self.levels[k]
            now = depth[left] >= k
            waiting, waiting_below = left[~now], below[~now]
            left, below = left[now], below[now]
            if len(level["grams"]) and len(left):
                grams = gram[left] & ((1 << 8 * (k + 1)) - 1)
                at = np.minimum(np.searchsorted(level["grams"], grams), len(level["grams"]) - 1)
                found = level["grams"][at] == grams
                context = np.minimum(np.searchsorted(level["contexts"], grams >> 8), len(level["contexts"]) - 1)
                known = level["contexts"][context] == grams >> 8
                first = below < 0
                if k < DEPTH and "total_above" in self.levels[k + 1]:
                    longer = self.levels[k + 1]
                    total = np.where(first, level["total"][context], longer["total_above"][below])
                    escape = np.where(first, level["escape"][context], longer["escape_above"][below])
                else:
                    total, escape = level["total"][context], level["escape"][context]
                out[left] += np.where(found, level["n"][at] - total, np.where(known, escape, 0))
                left, below = left[~found], np.where(known, context, -1)[~found]
            else:
                below = np.full(len(left), -1)
            left, below = np.concatenate([left, waiting]), np.concatenate([below, waiting_below])
        out[left] -= np.log10(max(1, 256 - len(self.levels[0]["grams"])))
        return out


def words_log10(trees: list[ContextTree], words: pa.Array) -> np.ndarray:
    """log10 probability of each word (rows) under each tree (columns); a byte's context is looked up once for all words."""
    word, depth, gram = byte_contexts(words)
    coded = pa.array(gram << 3 | depth).dictionary_encode()
    kinds, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    return np.stack([np.bincount(word, tree.log10_bytes(kinds & 7, kinds >> 3)[which], len(words)) for tree in trees], 1)


def gathered(contexts: DataFrame) -> ContextTree:
    """The tree of a bounded table from ``all_contexts``."""
    rows = contexts.select("depth", "gram", "n").toPandas()
    return ContextTree(*(rows[c].to_numpy() for c in ("depth", "gram", "n")))


def packed(keys: np.ndarray, arrays: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row ``(bucket, grams, values)`` for each bucket that the keys fall into."""
    bucket = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(ends))
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32))]
        + [pa.array([x[ends[b] : ends[b + 1]].tobytes() for b in used], pa.binary()) for x in (y[order] for y in arrays)],
        ["bucket", "grams", "values"],
    )


def _by_ending(depth: np.ndarray, gram: np.ndarray, values: np.ndarray, buckets: int) -> pa.RecordBatch:
    return packed(gram >> 8 & (1 << 8 * (SHALLOW + 1)) - 1, [gram << 3 | depth, values], buckets)


PACKED = "bucket int, grams binary, values binary"


def _met(asked: DataFrame, contexts: DataFrame, buckets: int, result: Callable) -> DataFrame:
    """Code the bytes of ``asked``, packed by their endings, under all ``contexts``, a stored table of one tree.

    ``result`` packs the values and log10 probabilities of the bytes of one bucket.
    """
    rows = contexts.where(F.col("depth") <= SHALLOW).select("depth", "gram", "n").toArrow()
    shallow = [rows.column(c).to_numpy() for c in ("depth", "gram", "n")]
    shared = asked.sparkSession.sparkContext.broadcast(shallow)

    def deep_contexts(batches):
        for batch in batches:
            yield _by_ending(*(batch.column(c).to_numpy().astype(np.int64) for c in ("depth", "gram", "n")), buckets)

    def code(coded: pa.Table, known: pa.Table) -> pa.Table:
        grams, values = joined(coded, "grams", np.int64), joined(coded, "values", np.int64)
        deep, n = joined(known, "grams", np.int64), joined(known, "values", np.int64)
        own = (deep & 7, deep >> 3, n)
        tree = ContextTree(*(np.concatenate(x) for x in zip(shared.value, own, strict=True)))
        kinds, which = np.unique(grams, return_inverse=True)
        return pa.Table.from_batches([result(values, tree.log10_bytes(kinds & 7, kinds >> 3)[which])])

    known = contexts.where(F.col("depth") > SHALLOW).select("depth", "gram", "n").mapInArrow(deep_contexts, PACKED)
    return asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(code, PACKED)


def coded(asked: DataFrame, contexts: DataFrame, buckets: int) -> DataFrame:
    """The log10 probability of each byte of ``asked``, distinct rows ``(depth, gram)``, under all ``contexts``.

    Rows are ``packed`` by the number ``gram << 3 | depth``; their values are floats.
    """

    def numbered(batches):
        for batch in batches:
            depth, gram = (batch.column(c).to_numpy().astype(np.int64) for c in ("depth", "gram"))
            yield _by_ending(depth, gram, gram << 3 | depth, buckets)

    def result(numbers: np.ndarray, costs: np.ndarray) -> pa.RecordBatch:
        return packed(numbers, [numbers, costs.astype(np.float32)], buckets)

    return _met(asked.select("depth", "gram").mapInArrow(numbered, PACKED), contexts, buckets, result)


def spelled(words: DataFrame, contexts: DataFrame, buckets: int) -> DataFrame:
    """``(id, log10)`` of distinct words ``(id, word)`` under all ``contexts``, a stored table of one tree."""

    def bytes_of_words(batches):
        for batch in batches:
            word, depth, gram = byte_contexts(batch.column("word"))
            yield _by_ending(depth, gram, batch.column("id").to_numpy()[word], buckets)

    def result(ids: np.ndarray, costs: np.ndarray) -> pa.RecordBatch:
        found, at = np.unique(ids, return_inverse=True)
        return packed(found, [found, np.bincount(at, costs, len(found))], buckets)

    def add_up(table: pa.Table) -> pa.Table:
        found, at = np.unique(joined(table, "grams", np.int64), return_inverse=True)
        return pa.table({"id": found, "log10": np.bincount(at, joined(table, "values", np.float64), len(found))})

    sums = _met(words.select("id", "word").mapInArrow(bytes_of_words, PACKED), contexts, buckets, result)
    return sums.groupBy("bucket").applyInArrow(add_up, "id long, log10 double")
