"""Operators against brute force on small rows that are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loglake.llm import context_trees, hamming_search, piece_bpe, quality_rules, repeated_text, shingle_join, source_mixing
from loglake.llm import text_probability, token_blocks, toxic_passages

LONG = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    (1, LONG),
    (2, LONG),
    (3, LONG + " end"),
    (4, None),
    (5, ""),
    (6, "  two\n words "),
    (7, "é" * 60 + " " + LONG[:200]),
    (None, "no key at all"),
    (8, "a b c a b c\na b c\na b c"),
    (8, "a b c a b c\na b c\na b c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_library(docs):
    model = tokenizer("piece_bpe_32k.model")
    assert piece_bpe.library_differences(docs, model).count() == 0
    assert piece_bpe.round_trip_digests(docs, model).count() == len(TEXTS)


def test_token_blocks_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_blocks.write_token_blocks(docs, f"{scratch}/blocks", tokenizer("byte_bpe_50k.json"), 2)
    rows = token_blocks.read_token_blocks(spark, f"{scratch}/blocks").orderBy("start").collect()
    start = 0
    for row, (key, text) in zip(rows, sorted(TEXTS, key=lambda x: (x[0] is not None, x[0] or 0)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, list(np.frombuffer(row.ids, "<i4"))) == (key, start, ids)
        start += len(ids)


def test_any_range_of_a_grammar_decodes():
    ids = np.tile(np.arange(7), 100)
    symbols, rules = token_blocks.compress(ids)
    grammar = token_blocks.Grammar(symbols, rules)
    assert len(symbols) < len(ids) / 2
    assert (grammar.decode(123, 456) == ids[123:456]).all()


def test_repeated_strings_equal_brute_force(docs):
    first = {}
    for key, text in sorted(((k or -1, (t or "").encode()) for k, t in TEXTS)):
        for i in range(len(text) - 49):
            first.setdefault(text[i : i + 50], key)
    expected = []
    for key, text in ((k or -1, (t or "").encode()) for k, t in TEXTS):
        gone = {j for i in range(len(text) - 49) if first[text[i : i + 50]] < key for j in range(i, i + 50)}
        expected.append((key, len(text), len(gone)))
    rows = repeated_text.remove_repeated_strings(docs).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_removed) for r in rows) == sorted(expected)


def test_similar_texts_form_components(docs):
    found = {r.doc_id: r.component_id for r in shingle_join.link_documents(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, None: None, 8: 8}


def test_quality_measurements_and_ablations(docs):
    ledger = quality_rules.measure(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    assert (rows[8].n_words, rows[8].n_dup_lines, rows[8].n_repeat_words) == (12, 1, 12)
    assert (rows[6].n_words, rows[6].word_chars, rows[4].n_words) == (2, 8, 0)
    fail = {r.rule: r.fail for r in quality_rules.ablations(ledger, "base").collect()}
    assert fail["few_words"] == sum(len((t or "").split()) < 50 for _, t in TEXTS)


def test_symbols_between_words_fail(spark):
    # Made-up texts: one with a bar after every word, and the same words with two symbols in all.
    plain = [f"longword{i}" for i in range(60)]
    rows = [(1, " | ".join(plain)), (2, " ".join([*plain, "5%", "&"]))]
    ledger = quality_rules.measure(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in ledger.where(quality_rules.passes("3")).collect()] == [2]
    assert ledger.where(quality_rules.passes("2")).count() == 2


def test_nearest_codes_equal_brute_force(spark):
    codes = [(i, zlib.crc32(str(i // 2).encode()) << 20) for i in range(60)]
    table = spark.createDataFrame([*codes, (None, 1), (99, None)], "id long, code long")
    got = {}
    for r in hamming_search.nearest_codes(table, table.where("id % 20 = 0"), 3).collect():
        got.setdefault(r.query_id, []).append((r.distance, r.id))
    for i, code in codes[::20]:
        assert sorted(got[i]) == sorted(((code ^ c).bit_count(), j) for j, c in codes if j != i)[:3]


def test_shortage_goes_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100)], "top string, leaf string, capacity long")
    budgets = source_mixing.leaf_budgets(supply, ["top", "leaf"], {}, F.lit(100))
    assert {r.leaf: r.budget for r in budgets.collect()} == {"x": 10, "y": 40, "z": 50}


def test_word_scores_equal_brute_force(docs):
    rows = text_probability.text_probabilities(docs, F.col("doc_id") == 3).collect()
    tokens = [(k, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""]) for k, t in TEXTS]
    known = {w for k, own in tokens if k != 3 for w in own}
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known) for r in rows) == sorted(
        (k or -1, len(own), sum(w in known for w in own)) for k, own in tokens
    )
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)


def test_words_are_spelled_under_all_contexts(spark):
    # Made-up words; one tree of every context, in one place, must give the same.
    texts = [f"{a}{b}{c}x{a}" for a in "abcdé" for b in "fgh" for c in ("ij", "k", "")]
    depth, gram, n = context_trees.count_contexts(pa.array(texts), np.ones(len(texts)))
    counted = spark.createDataFrame(list(zip(depth.tolist(), gram.tolist(), n.tolist())), "depth int, gram long, n long")
    contexts = context_trees.all_contexts(counted)
    asked = ["", "afijxa", "cgkxb", "unseen", "é"]
    words = spark.createDataFrame(list(enumerate(asked)), "id long, word string")
    got = {r.id: r.log10 for r in context_trees.spelled(words, contexts, 7).collect()}
    assert [got[i] for i in range(len(asked))] == pytest.approx(context_trees.gathered(contexts).log10(pa.array(asked)).tolist())


def test_maximal_segments():
    assert toxic_passages.maximal_segments([2, 3, 90], [1.0, 1.0, 1.0]) == [(2, 3, pytest.approx(2.0)), (90, 90, pytest.approx(1.0))]


def test_toxic_words_of_clean_texts_and_mild_ones_count(spark):
    # Made-up labelled texts: clean ones hold the toxic word too, and four mild words are only more frequent in toxic ones.
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        mild = [w for k, w in enumerate(("dull", "lazy", "rude", "vain")) if (i // 4 + k * 7) % 10 < (5 if toxic else 1)]
        insult = ["trash"] if (i % 8 == 0 if toxic else i % 40 == 1) else []
        rows.append((" ".join([f"plain{i % 9}", "sunny" if not toxic and i % 3 == 0 else "day", *mild, *insult, f"more{i % 7}"]), int(toxic)))
    model = toxic_passages.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [(1, "what trash trash this is"), (2, "so dull lazy rude vain today"), (3, "plain1 sunny more2"), (4, None)]
    docs = spark.createDataFrame(texts, "id long, text string")
    found = {r.id: r for r in toxic_passages.score_toxicity(docs, model, {"id": F.col("id")}).collect()}
    assert [found[i].score >= 0.5 for i in (1, 2, 3, 4)] == [True, True, False, False]
    assert [(p.first, p.last) for p in found[2].passages] == [(1, 4)]
    sunny, trashy = model.word_scores(pa.array(["sunny", "trashy"]))
    assert sunny < 0 < trashy
