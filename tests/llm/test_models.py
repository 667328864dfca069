"""What language, probability and toxicity models learn, on texts that are made up for the tests."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm import languages, text_probability, toxic_passages


def test_frequent_and_repeated_words_are_likelier(spark):
    draw = random.Random(3)
    known = [(i, " ".join(draw.choices(["often", "seldom"], [9, 1], k=20)), False) for i in range(100)]
    asked = [(1000, "often", True), (1001, "seldom", True), (1002, "zzyzx", True), (1003, "zzyzx zzyzx", True), (1004, None, True)]
    docs = spark.createDataFrame(known + asked, "doc_id long, text string, held boolean")
    score = {r.doc_id: r.score for r in text_probability.text_probabilities(docs, F.col("held")).collect()}
    assert score[1004] > score[1000] > score[1001] > score[1002]
    # The second time the text itself has taught the word.
    assert score[1003] - score[1002] > score[1002] - score[1004]


def test_base_scores_equal_their_formula(spark):
    rows = [(1, "A b b", False), (2, "b c", False), (3, "a b new", True), (None, "", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in text_probability.text_probabilities(docs, F.col("held")).collect()}
    counts, tokens = {"a": 1, "b": 3, "c": 1, "": 3}, 8
    for key, text, held in rows:
        own = [*(text or "").lower().split(), ""]
        base = sum(log10((counts.get(w, 0) + 0.1) / (tokens + 0.1 * 5)) for w in own)
        assert (found[key].held_out, found[key].train_tokens) == (held, tokens)
        assert found[key].base_score == pytest.approx(base)


def test_words_are_likelier_after_words_they_followed(spark):
    known = [(i, "red apple" if i % 2 else "blue stone", False) for i in range(20)]
    asked = [(100, "red apple", True), (101, "red stone", True), (102, "blue stone", True), (103, "blue apple", True)]
    docs = spark.createDataFrame(known + asked, "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in text_probability.text_probabilities(docs, F.col("held")).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].score > found[101].score + 1 and found[102].score > found[103].score + 1


def test_every_byte_of_a_text_is_coded_by_partial_matching(spark, monkeypatch):
    # Made-up texts; small parts, so that several meet the same contexts.
    monkeypatch.setattr(text_probability, "PART_BYTES", 100)
    monkeypatch.setattr(text_probability, "CODED_BYTES", 50)
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["ab", "abc", "Bca", "é", "cab", "x" * 9], k=draw.randrange(12))) for _ in range(40)] + ["new é qab ab", None]
    held = [i % 4 == 0 or i >= 40 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(zip(texts, held))], "doc_id long, text string, held boolean")
    found = {r.doc_id: r.score for r in text_probability.text_probabilities(docs.repartition(3), F.col("held")).collect()}

    def contexts(text):
        """Each byte with all contexts before it, the longest first; a text starts after a space and ends with two."""
        data = b" " + b"".join(w.encode() + b" " for w in (text or "").lower().split()) + b" "
        return [(data[i], [data[i - k : i] for k in range(min(i, 5), -1, -1)]) for i in range(1, len(data))]

    followed = {}
    for text, out in zip(texts, held):
        for byte, before in [] if out else contexts(text):
            for context in before:
                followed.setdefault(context, Counter())[byte] += 1

    def byte_log10(byte, before):
        total, ruled_out = 0.0, set()
        for context in before:
            left = {b: n for b, n in followed.get(context, {}).items() if b not in ruled_out}
            if byte in left:
                return total + log10(left[byte] / (sum(left.values()) + len(left)))
            if left:
                total += log10(len(left) / (sum(left.values()) + len(left)))
            ruled_out |= set(left)
        return total - log10(256 - len(ruled_out))

    for i, text in enumerate(texts):
        costs, expected, said = iter(contexts(text)), 0.0, Counter()
        for word in [*(text or "").lower().split(), ""]:
            spelt = sum(byte_log10(*next(costs)) for _ in range(len(word.encode()) + 1))
            weight = text_probability.CORPUS_WEIGHT
            expected += log10((said[word] + weight * 10**spelt) / (said.total() + weight))
            said[word] += 1
        assert found[i] == pytest.approx(expected), text


def test_a_language_learns_from_a_bounded_number_of_texts(spark):
    rows = [(i, f"word{i}", "x") for i in range(2000)] + [(i, "ab", "y") for i in range(5)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = languages.learn_languages(texts, most_texts=100)
    # Each text of x gives one "w"; all five texts of y count.
    learnt = {k: tree.levels[0]["n"][np.searchsorted(tree.levels[0]["grams"], ord(b))] for (k, tree), b in zip(sorted(trees.items()), "wa")}
    assert 50 < 10 ** learnt["x"] < 200 and round(10 ** learnt["y"]) == 5
    assert languages.learn_languages(texts.limit(0)) == {}


def test_extreme_values_are_recovered():
    draw = np.random.default_rng(4)
    size = 2.0 ** draw.integers(3, 12, 20_000)
    best = (np.log(0.3 * size) - np.log(-np.log(draw.random(len(size))))) / 1.7
    assert toxic_passages.extreme_values(best, size, np.ones(len(size))) == pytest.approx((1.7, 0.3), rel=0.05)


def test_a_best_sum_surprises_less_in_a_longer_text():
    model = toxic_passages.ToxicityModel(np.zeros(0, np.int64), np.zeros((2, 0), np.int32), decay=1.5, rate=0.2, slope=1.0, offset=-3.0)
    sums, sizes = np.array([0.0, 1.0, 5.0, 5.0, 500.0]), np.array([10, 10, 10, 10_000, 10])
    expected = [-np.log(1 - np.exp(-0.2 * n * np.exp(-1.5 * s))) for s, n in zip(sums[:4], sizes[:4])]
    surprise = model.surprise(sums, sizes)
    assert surprise[:4] == pytest.approx(expected, rel=1e-6)
    assert surprise[4] == pytest.approx(750 - np.log(2))
    chances = model.chance(sums, sizes)
    assert chances[2] > chances[3] and (np.diff(chances[:3]) > 0).all()
