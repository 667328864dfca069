"""Toxic passages as maximum-scoring segments of word log-odds.

Learning compares how many toxic and how many clean labelled texts hold a term:
a word, or the first letters of one, which inflected forms share.  A word scores
its log-odds against those of all texts, positive or negative.  Each term starts
with ``PRIOR`` texts of average toxicity, so evidence from few texts counts little.
Words that no labelled text holds score as their longest known beginning does.

Words of one language or subject lean the same way by chance, so their small
scores would add up over a long text; each word therefore costs ``DRIFT``.  A
linear-time scan finds all maximal segments of a text with a positive sum.

The best of many segments is large by chance in long texts.  The best sums of clean
texts follow an extreme-value (Gumbel) distribution, whose location grows with the
logarithm of the text's length.  It is fitted to the clean labelled texts and says how
surprising a segment would be in a clean text of the same length.  A text's score is the
chance that it is toxic, given the surprise of its best segment; logistic regression
learns this last step.  All labelled texts are scored without their own share in the
counts.  The passages listed are those that alone make a text more likely toxic than not.

The model holds 16 bytes for each distinct term of the labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.arrow_text import Remembered, slices, words

PRIOR = 100.0
DRIFT = 0.2
STEMS = (6, 5, 4)
# What one worker holds at a time.
SLICE_BYTES = 4 << 20
WORDS_REMEMBERED = 200_000


@dataclass
class ToxicityModel:
    """Term hashes, ascending, with the clean and toxic texts that hold each.

    In a clean text of ``n`` words the best sum stays below ``s`` with probability
    ``exp(-rate * n * exp(-decay * s))``; ``slope`` and ``offset`` turn surprise into a chance.
    """

    terms: np.ndarray
    counts: np.ndarray
    toxic_share: float = 0.0
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    offset: float = -np.inf

    def word_scores(self, pieces: pa.Array, without: int | None = None) -> np.ndarray:
        """Scores of distinct words, as if one text with the label ``without`` that holds them had not been counted."""
        scores, unknown = np.zeros(len(pieces)), np.ones(len(pieces), bool)
        if not len(self.terms):
            return scores
        prior = PRIOR * np.array([1 - self.toxic_share, self.toxic_share])
        for terms in word_terms(pieces):
            hashes = term_hashes(terms)
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            held = np.where(self.terms[at] == hashes, self.counts[:, at], 0)
            if without is not None:
                held[without] = np.maximum(held[without] - 1, 0)
            known = np.flatnonzero(unknown & (held.sum(0) > 0))
            clean, toxic = np.log1p(held[:, known] / prior[:, None])
            scores[known] = toxic - clean
            unknown[known] = False
        return scores

    def surprise(self, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Minus the logarithm of the chance that a clean text of that many words has such a best sum."""
        excess = np.log(self.rate * np.maximum(sizes, 1)) - self.decay * sums
        # Far out the chance is exp(excess) itself.
        return np.where(excess < -30, -excess, -np.log(-np.expm1(-np.exp(np.clip(excess, -30, 6)))))

    def chance(self, sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How likely texts of that many words with these best sums are toxic."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.surprise(sums, sizes) + self.offset, -500, 500)))


def word_terms(pieces: pa.Array) -> list[pa.Array]:
    """The words themselves, and their first letters with a star for each length of ``STEMS`` (null if too short)."""
    sizes = pc.utf8_length(pieces)
    starts = [pc.binary_join_element_wise(pc.utf8_slice_codeunits(pieces, 0, n), "*", "") for n in STEMS]
    return [pieces, *[pc.if_else(pc.greater_equal(sizes, n), x, None) for n, x in zip(STEMS, starts, strict=True)]]


def term_hashes(terms: pa.Array) -> np.ndarray:
    """64-bit hashes of terms; null counts as the empty term."""
    texts = pc.fill_null(terms, "").to_numpy(zero_copy_only=False).astype(object)
    return pd.util.hash_array(texts, categorize=False).view(np.int64)


def plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-case words of letters only, and each one's row."""
    return words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\s]+", " "))


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from all rows with a text and a label (1 toxic, 0 not).

    Without texts of both kinds the model knows no term, and every text scores 0.
    """

    def count(batches):
        for batch in slices(batches, most=SLICE_BYTES):
            flat, rows = plain_words(batch.column("text"))
            coded = flat.dictionary_encode()
            # Terms of the distinct words; each counts once for a text, so that one text cannot speak for many.
            terms = pa.concat_arrays(word_terms(coded.dictionary)).dictionary_encode()
            numbers = pc.fill_null(terms.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = numbers.reshape(len(STEMS) + 1, -1)[:, coded.indices.to_numpy()]
            size = max(1, len(terms.dictionary))
            pairs = np.unique((rows * size + numbers)[numbers >= 0])
            labels = batch.column("toxic").to_numpy(zero_copy_only=False)
            which, is_toxic = pairs % size, labels[pairs // size]
            sums = [np.bincount(which[is_toxic == i], minlength=len(terms.dictionary)) for i in (0, 1)]
            total = [int((labels == i).sum()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(term_hashes(pa.concat_arrays([terms.dictionary, pa.array([""])]))),
                    *[pa.array(np.append(s, t).astype(np.int64)) for s, t in zip(sums, total, strict=True)],
                ],
                ["term", "clean", "toxic"],
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).dropna()
    counted = rows.mapInArrow(count, "term long, clean long, toxic long").groupBy("term")
    found = counted.agg(*[F.sum(c).cast("int").alias(c) for c in ("clean", "toxic")]).toArrow()
    terms = found.column("term").to_numpy()
    order = np.argsort(terms)
    terms, counts = terms[order], np.stack([found.column(c).to_numpy()[order] for c in ("clean", "toxic")])
    # The empty term counts the texts.
    is_total = terms == term_hashes(pa.array([""]))[0]
    clean_texts, toxic_texts = counts[:, is_total].sum(1).tolist()
    if not clean_texts or not toxic_texts:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros((2, 0), np.int32))
    share = toxic_texts / (clean_texts + toxic_texts)
    return calibrated(ToxicityModel(terms[~is_total], counts[:, ~is_total], share), rows)


def calibrated(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Fit the extreme-value distribution to the clean texts, and the chance of being toxic to all labelled ones.

    Best sums are gathered in hundredths and lengths in eighths of a doubling; texts without a word don't count.
    """
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def sums(batches):
        remembered = Remembered(lambda x: np.stack([shared.value.word_scores(x, without=i) for i in (0, 1)], 1), most=WORDS_REMEMBERED)
        for batch in slices(batches, most=SLICE_BYTES):
            flat, owner = plain_words(batch.column("text"))
            coded, labels = flat.dictionary_encode(), batch.column("toxic").to_numpy()
            scores = remembered(coded.dictionary)[coded.indices.to_numpy(), labels[owner]] - DRIFT
            sizes = np.bincount(owner, minlength=batch.num_rows)
            best, spoken = best_sums(scores, sizes), sizes > 0
            columns = (np.round(best * 100)[spoken], np.round(8 * np.log2(sizes[spoken])), labels[spoken])
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in columns], ["best", "size", "toxic"])

    found = labelled.mapInArrow(sums, "best int, size int, toxic int").groupBy("best", "size", "toxic").count().toArrow()
    best, size, toxic, n = (found.column(c).to_numpy() for c in ("best", "size", "toxic", "count"))
    best, size, clean = best / 100, 2 ** (size / 8), toxic == 0
    if not clean.any() or clean.all():
        return model
    decay, rate = extreme_values(best[clean], size[clean], n[clean])
    model = replace(model, decay=decay, rate=rate)
    slope, offset = logistic(model.surprise(best, size), toxic, n)
    if slope <= 0:  # the words tell nothing
        slope, offset = 0.0, float(np.log(model.toxic_share / (1 - model.toxic_share)))
    return replace(model, slope=slope, offset=offset)


def extreme_values(best: np.ndarray, size: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Decay and rate under which best sums that occur ``n`` times in texts of ``size`` words are likeliest."""
    mean = float((n * best).sum() / n.sum())

    def weights(decay: float) -> np.ndarray:
        return n * size * np.exp(-decay * (best - best.min()))

    # The derivative of the likelihood falls with the decay, so halving finds its only root.
    low, high = 1e-3, 1e3
    for _ in range(60):
        decay = float(np.sqrt(low * high))
        w = weights(decay)
        rising = 1 / decay - mean + float((w * best).sum() / w.sum()) > 0
        low, high = (decay, high) if rising else (low, decay)
    return decay, float(n.sum() / weights(decay).sum() * np.exp(decay * best.min()))


def logistic(x: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression of labels that occur ``n`` times, by Newton's method.

    One more text of each kind is assumed for either label (Platt), so the slope stays finite.
    """
    ones = float(n[label == 1].sum())
    zeros = float(n.sum()) - ones
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    columns = np.stack([x, np.ones(len(x))], 1)

    def loss(w: np.ndarray) -> float:
        return float((n * (np.logaddexp(0, columns @ w) - target * (columns @ w))).sum())

    weights = np.array([0.0, np.log((ones + 1) / (zeros + 1))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(columns @ weights, -500, 500)))
        curve = (columns * (n * p * (1 - p))[:, None]).T @ columns + 1e-9 * np.eye(2)
        step = np.linalg.solve(curve, columns.T @ (n * (p - target)))
        before = loss(weights)
        while loss(weights - step) > before and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def best_sums(scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The greatest sum of neighbouring scores in each text, or 0."""
    best, end = np.zeros(len(sizes)), 0
    for row in np.flatnonzero(sizes).tolist():
        sums = np.concatenate([[0], np.cumsum(scores[end : end + sizes[row]])])
        best[row] = (sums - np.minimum.accumulate(sums)).max()
        end += sizes[row]
    return best


def maximal_segments(
    positions: list[int], scores: list[float], between: list[float] | None = None
) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive sum, as (first, last, sum), in linear time.

    ``positions`` are the words with a positive score, ascending.  ``between`` is
    what the other words before each of them add, by default ``-DRIFT`` each.
    """
    if between is None:
        between = [-DRIFT * (at - before - 1) for at, before in zip(positions, [-1, *positions], strict=False)]
    # First, last, sum before it, sum at its end, and the last earlier segment that starts from a lower sum.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for at, score, others in zip(positions, scores, between, strict=True):
        total += others
        first, before = at, total
        total += score
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((first, at, before, total, j))
                break
            first, before = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, end - start) for first, last, start, end, _ in found]


def significant_passages(scores: np.ndarray, model: ToxicityModel) -> list[dict]:
    """The maximal segments of one text that alone make it more likely toxic than not."""
    hits, sums = np.flatnonzero(scores > 0), np.cumsum(scores)
    between = sums[hits] - scores[hits] - np.concatenate([[0], sums[hits][:-1]])
    segments = maximal_segments(hits.tolist(), scores[hits].tolist(), between.tolist())
    chances = model.chance(np.array([s for _, _, s in segments]), np.full(len(segments), len(scores)))
    return [{"first": a, "last": b, "sum": s} for (a, b, s), chance in zip(segments, chances, strict=True) if chance >= 0.5]


def score_toxicity(docs: DataFrame, model: ToxicityModel, carried: dict[str, Column], text: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1 and list its significant passages.

    ``carried`` names the columns taken over from ``docs``.  ``passages`` holds
    first and last word (counting words of letters from 0) and sum of each.
    Null and empty texts score 0.
    """
    taken = list(carried)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        remembered = Remembered(model.word_scores, most=WORDS_REMEMBERED)
        for batch in slices(batches, most=SLICE_BYTES):
            flat, owner = plain_words(batch.column("text"))
            coded = flat.dictionary_encode()
            scores = remembered(coded.dictionary)[coded.indices.to_numpy()] - DRIFT
            sizes = np.bincount(owner, minlength=batch.num_rows)
            starts = np.cumsum(sizes) - sizes
            chances = np.where(sizes > 0, model.chance(best_sums(scores, sizes), sizes), 0)
            passages = [[] for _ in range(batch.num_rows)]
            for row in np.flatnonzero(chances >= 0.5).tolist():
                passages[row] = significant_passages(scores[starts[row] : starts[row] + sizes[row]], model)
            own = [batch.column(f"own_{i}") for i in range(len(taken))]
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("sum", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(chances), pa.array(passages, kind)], [*taken, "score", "passages"]
            )

    rows = docs.select(*[c.alias(f"own_{i}") for i, c in enumerate(carried.values())], F.col(text).alias("text"))
    kept = ", ".join(f"`{k}` {rows.schema[i].dataType.simpleString()}" for i, k in enumerate(carried))
    schema = f"{kept}, score double, passages array<struct<first: long, last: long, sum: double>>"
    return rows.mapInArrow(score, schema)
