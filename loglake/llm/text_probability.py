"""How probable each text is under statistics of a training part of the corpus.

Two scores of the same tokens (lower-cased words and one end for each text):
a word-frequency baseline, and prediction by partial matching (PPM).  The latter codes every
byte of a text in the longest context of bytes before it, across words, that the training texts
hold, and escapes to shorter ones (``context_trees``).  These statistics are frozen after
training; the text so far adapts them to its own words: a word's probability
from its bytes counts as ``CORPUS_WEIGHT`` words said before the text.

All training texts and all their contexts count.  Texts don't meet the context tree itself.  They are
gathered in parts of about ``PART_BYTES``; each part asks once for every context with its byte, gets
their probabilities back, and then codes its texts.

For the baseline, a word that makes up at least one in ``COMMON`` tokens is looked up in a table
sent to every task, which has at most ``COMMON`` rows whatever the corpus; the other words meet
their counts in a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.arrow_text import Remembered, slices, words
from loglake.llm.context_trees import PACKED, all_contexts, coded, packed, running_contexts
from loglake.llm.hash_exchange import joined
from loglake.llm.scratch import stored

COMMON = 2_000_000
CORPUS_WEIGHT = 1_500
SMOOTHING = 0.1
# What one worker holds at a time: words to count, and bytes with their contexts.
SLICE_BYTES = 4 << 20
CODED_BYTES = 1 << 19
PART_BYTES = 16 << 20
WORDS_REMEMBERED = 200_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over all texts; the empty word counts the texts' ends."""

    def count(batches):
        for batch in slices(batches, text, most=SLICE_BYTES):
            found = pc.value_counts(words(batch.column(text), lower=True)[0])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([found.field("values"), pa.array([""])]),
                    pa.concat_arrays([found.field("counts"), pa.array([batch.num_rows])]),
                ],
                ["word", "n"],
            )

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def text_probabilities(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text; learn from the rows where ``held_out`` is not true.

    Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``, both log10
    probabilities.  Null texts count as empty: one token, the end.  Rows with
    equal or null keys are scored separately.  Without training texts all
    probabilities are the smoothed ones of an empty table.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(word_counts(rows.where("not held_out")), "word-counts")
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = float(tokens + SMOOTHING * (kinds + 1))
    is_common = F.col("n") * COMMON >= tokens
    buckets = max(64, 2 * docs.rdd.getNumPartitions())
    parts = stored(_measured(rows, counts.where(is_common), scale, buckets), "measured-texts")
    texts = parts.where("row is not null")
    n = F.coalesce("n", F.lit(0))
    rare = (
        texts.select("row", F.inline("rare"))
        .join(counts.where(~is_common), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10((n + SMOOTHING) / scale)).alias("rare_base"),
        )
    )
    # Stored first, so that its shuffles are gone before the texts move.
    rare = stored(rare, "rare-words")
    return _coded_texts(parts, buckets).join(rare, "row", "left").select(
        F.col("key").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def _measured(rows: DataFrame, common: DataFrame, scale: float, buckets: int) -> DataFrame:
    """Two kinds of rows for each part of the texts.

    Texts have a ``row`` number, their baseline from ``common`` words and a list of all other words.
    Contexts have a ``bucket``, all different contexts of the part with their byte that fall into it (``grams``), and
    how often training texts hold each (``values``).
    """
    common = common.toPandas()
    shared = rows.sparkSession.sparkContext.broadcast((pa.array(common["word"], pa.string()), common["n"].to_numpy()))
    kind = rows.schema["key"].dataType.simpleString()
    schema = (
        f"part long, row long, key {kind}, held_out boolean, text string, n_tokens long, n_known long, "
        f"base_score double, rare array<struct<word: string, times: long>>, {PACKED}"
    )

    def measure(batches):
        known, known_n = shared.value

        def values(pieces: pa.Array) -> np.ndarray:
            return np.append(known_n, 0)[pc.fill_null(pc.index_in(pieces, known), -1).to_numpy(zero_copy_only=False)]

        remembered = Remembered(values, most=WORDS_REMEMBERED)
        part = row = TaskContext.get().partitionId() << 40
        types, size, seen = None, 0, []

        def batch_of(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            n_rows = len(next(iter(columns.values())))
            whole = {"part": pa.array(np.full(n_rows, part))} | columns
            return pa.RecordBatch.from_arrays([whole.get(c, pa.nulls(n_rows, t)) for c, t in types.items()], list(types))

        def contexts() -> pa.RecordBatch:
            found, at = np.unique(np.concatenate([number for number, _ in seen]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in seen]), len(found)).astype(np.int32)
            asked = packed(found, [found, n], buckets)
            return batch_of(dict(zip(asked.schema.names, asked.columns, strict=True)))

        for batch in slices(batches, most=SLICE_BYTES):
            n_rows = batch.num_rows
            types = types or _types(batch.schema.field("key").type)
            tokens, which, owner = _tokens(batch.column("text"))
            n = remembered(tokens)
            base = np.where(n > 0, np.log10((n + SMOOTHING) / scale), 0)
            # Words outside the shared table meet their counts later, once for each text.
            others, times = np.unique((owner * len(tokens) + which)[n[which] == 0], return_counts=True)
            lists = np.searchsorted(others, np.arange(n_rows + 1) * len(tokens)).astype(np.int32)
            items = pa.StructArray.from_arrays([tokens.take(pa.array(others % len(tokens))), pa.array(times)], ["word", "times"])
            yield batch_of(
                {
                    "row": pa.array(row + np.arange(n_rows)),
                    "key": batch.column("key"),
                    "held_out": batch.column("held_out"),
                    "text": batch.column("text"),
                    "n_tokens": pa.array(np.bincount(owner, minlength=n_rows)),
                    "n_known": pa.array(np.bincount(owner, n[which] > 0, n_rows).astype(np.int64)),
                    "base_score": pa.array(np.bincount(owner, base[which], n_rows)),
                    "rare": pa.ListArray.from_arrays(lists, items),
                }
            )
            learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)[owner]
            last = np.cumsum([piece.num_rows for piece in slices([batch], most=CODED_BYTES)])
            for own in np.split(np.arange(len(which)), np.searchsorted(owner, last[:-1])):
                word, depth, gram = running_contexts(tokens, which[own])
                found = pc.value_counts(pa.array((gram << 3 | depth) << 1 | learnt[own][word]))
                number = found.field("values").to_numpy()
                seen.append((number >> 1, found.field("counts").to_numpy() * (number & 1)))
            row, size = row + n_rows, size + batch.column("text").nbytes
            if size >= PART_BYTES:
                yield contexts()
                part, size, seen = row, 0, []
        if seen:
            yield contexts()

    def _types(key: pa.DataType) -> dict[str, pa.DataType]:
        rare = pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))
        return {
            "part": pa.int64(),
            "row": pa.int64(),
            "key": key,
            "held_out": pa.bool_(),
            "text": pa.string(),
            "n_tokens": pa.int64(),
            "n_known": pa.int64(),
            "base_score": pa.float64(),
            "rare": rare,
            "bucket": pa.int32(),
            "grams": pa.binary(),
            "values": pa.binary(),
        }

    return rows.mapInArrow(measure, schema)


def _coded_texts(parts: DataFrame, buckets: int) -> DataFrame:
    """The texts of ``_measured`` parts with their ``score`` under the contexts of all parts."""

    def add_up(table: pa.Table) -> pa.Table:
        found, at = np.unique(joined(table, "grams", np.int64), return_inverse=True)
        n = np.bincount(at, joined(table, "values", np.int32), len(found)).astype(np.int64)
        return pa.table({"depth": (found & 7).astype(np.int32), "gram": found >> 3, "n": n})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        gram, costs = joined(known, "grams", np.int64), joined(known, "values", np.float32)
        order = np.argsort(gram)
        gram, costs = gram[order], costs[order]
        found = [costs[np.searchsorted(gram, np.frombuffer(x.as_py(), np.int64))].tobytes() for x in asked.column("grams")]
        return pa.table({"part": asked.column("part"), "grams": asked.column("grams"), "values": pa.array(found, pa.binary())})

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        gram, costs = joined(known, "grams", np.int64), joined(known, "values", np.float32)
        order = np.argsort(gram)
        gram, costs = gram[order], costs[order]
        scores = []
        for batch in slices(texts.to_batches(), most=CODED_BYTES):
            tokens, which, owner = _tokens(batch.column("text"))
            word, depth, own = running_contexts(tokens, which)
            own = pa.array(own << 3 | depth).dictionary_encode()
            byte = costs[np.searchsorted(gram, own.dictionary.to_numpy())][own.indices.to_numpy()]
            spelt = np.bincount(word, byte, len(which))
            earlier, position = _so_far(owner, which)
            said = np.log10(CORPUS_WEIGHT) + spelt
            again = earlier > 0
            said[again] = np.log10(earlier[again] + 10 ** said[again])
            scores.append(np.bincount(owner, said - np.log10(position + CORPUS_WEIGHT), batch.num_rows))
        return texts.drop_columns(["part", "text"]).append_column("score", pa.array(np.concatenate(scores)))

    asked = parts.where("bucket is not null").select("part", "bucket", "grams", "values")
    grams = stored(asked.groupBy("bucket").applyInArrow(add_up, "depth int, gram long, n long"), "text-contexts")
    tree = stored(all_contexts(grams.where("n > 0")), "byte-contexts")
    known = coded(grams, tree, buckets).groupBy("bucket")
    answers = asked.drop("values").groupBy("bucket").cogroup(known).applyInArrow(answer, "part long, grams binary, values binary")
    texts = parts.where("row is not null").select("part", "row", "key", "held_out", "n_tokens", "n_known", "base_score", "text")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.drop("part", "text").schema)
    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, f"{fields}, score double")


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different tokens of some texts, and for each token in order its number there and its text's row."""
    flat, owner = words(texts, lower=True)
    # The empty word ends each text.
    ends = np.bincount(owner, minlength=len(texts)).cumsum()
    kinds = pa.concat_arrays([flat, pa.array([""])]).dictionary_encode()
    which = np.insert(kinds.indices.to_numpy()[:-1], ends, kinds.indices[-1].as_py())
    return kinds.dictionary, which, np.insert(owner, ends, np.arange(len(texts))).astype(np.int64)


def _so_far(owner: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of each text: how often it came earlier in the text, and how many words came before."""
    order = np.argsort(owner * (int(which.max(initial=0)) + 1) + which, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (owner[order[1:]] != owner[order[:-1]]) | (which[order[1:]] != which[order[:-1]])
    starts = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    earlier = np.zeros(len(order), np.int64)
    earlier[order] = np.arange(len(order)) - starts
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return earlier, np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
