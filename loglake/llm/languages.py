"""Language identification by code length.

One context tree for each language (``context_trees``) is learnt from labelled
texts and then frozen.  It keeps every context of at most about ``MOST_TEXTS`` texts
of its language, which are chosen by hash.  A text belongs to the language whose tree codes all of
its words in the fewest digits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.arrow_text import Remembered, slices, words
from loglake.llm.context_trees import ContextTree, all_contexts, count_contexts, words_log10

UNDETERMINED = "und"
MOST_TEXTS = 2_000
# What one worker holds at a time.
SLICE_BYTES = 4 << 20
WORDS_REMEMBERED = 200_000


def learn_languages(
    texts: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id", most_texts: int = MOST_TEXTS
) -> dict[str, ContextTree]:
    """A frozen tree for each language, from rows whose text and language aren't null.

    A language with more than ``most_texts`` of them is learnt from about that many, chosen
    by a hash of key and text; repeated rows are chosen together.  An empty table gives no tree.
    """

    def contexts(batches):
        for batch in slices(batches, most=SLICE_BYTES):
            for value in pc.unique(batch.column("lang")).to_pylist():
                own = batch.column("text").filter(pc.equal(batch.column("lang"), value))
                found = pc.value_counts(words(pc.utf8_lower(own))[0])
                depth, gram, n = count_contexts(found.field("values"), found.field("counts").to_numpy())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value] * len(gram), pa.string()), pa.array(depth), pa.array(gram), pa.array(n)],
                    ["lang", "depth", "gram", "n"],
                )

    labelled = texts.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(key, text).alias("hash"))
    labelled = labelled.dropna(subset=["lang", "text"])
    sizes = labelled.groupBy("lang").agg((most_texts / F.count("*")).alias("share"))  # one row for each language
    chosen = F.pmod("hash", F.lit(1_000_000)) < F.col("share") * 1_000_000
    labelled = labelled.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text")
    counted = labelled.mapInArrow(contexts, "lang string, depth int, gram long, n long")
    rows = all_contexts(counted, "lang").select("lang", "depth", "gram", "n").toArrow()
    trees = {}
    for value in pc.unique(rows["lang"]).to_pylist():
        own = rows.filter(pc.equal(rows["lang"], value))
        trees[value] = ContextTree(*(own[c].to_numpy() for c in ("depth", "gram", "n")))
    return trees


def identify_languages(
    docs: DataFrame, trees: dict[str, ContextTree], carried: dict[str, Column], text: str = "text"
) -> DataFrame:
    """The language of every whole text, from the text alone.

    ``carried`` names the columns that the result takes over from ``docs``.
    ``lang_pred`` is ``und`` where the text is null or has no letter, or where
    ``trees`` is empty; of languages that fit equally well the first by name is
    taken.  ``score`` is the share of the chosen language when all are equally
    likely beforehand (0 for ``und``).
    """
    names, taken = sorted(trees), list(carried)
    shared = docs.sparkSession.sparkContext.broadcast([trees[x] for x in names])

    def identify(batches):
        remembered = Remembered(lambda pieces: words_log10(shared.value, pieces), most=WORDS_REMEMBERED)
        for batch in slices(batches, most=SLICE_BYTES):
            n, texts = batch.num_rows, pc.utf8_lower(batch.column("text"))
            real = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & bool(names)
            best, share = np.zeros(n, np.int64), np.zeros(n)
            if real.any():
                flat, owner = words(texts)
                coded = flat.dictionary_encode()
                of_word, which = remembered(coded.dictionary), coded.indices.to_numpy()
                sums = np.stack([np.bincount(owner, of_word[which, i], n) for i in range(len(names))], 1)
                best = sums.argmax(1)
                share = 1 / (10 ** np.maximum(sums - sums.max(1, keepdims=True), -300)).sum(1)
            labels = pa.array([*names, UNDETERMINED]).take(pa.array(np.where(real, best, len(names))))
            own = [batch.column(f"own_{i}") for i in range(len(taken))]
            yield pa.RecordBatch.from_arrays(
                [*own, labels, pa.array(np.where(real, share, 0))], [*taken, "lang_pred", "score"]
            )

    rows = docs.select(*[c.alias(f"own_{i}") for i, c in enumerate(carried.values())], F.col(text).alias("text"))
    kept = ", ".join(f"`{k}` {rows.schema[i].dataType.simpleString()}" for i, k in enumerate(carried))
    return rows.mapInArrow(identify, f"{kept}, lang_pred string, score double")
