"""Mixing, languages, Hamming search from outside, and the whole pipeline."""

import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from loglake.llm import hamming_search, languages, source_mixing
from tests.conftest import tables_dir


def test_queries_from_outside_find_all_rows(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, -1)], "id long, code long")
    queries = spark.createDataFrame([(9, 0), (1, 0)], "id long, code long")
    found = hamming_search.nearest_codes(rows, queries, 3).collect()
    assert sorted((r.query_id, r.rank, r.id, r.distance) for r in found) == [
        (1, 1, 2, 1), (1, 2, 3, 64), (9, 1, 1, 0), (9, 2, 2, 1), (9, 3, 3, 64)
    ]
    assert hamming_search.nearest_codes(rows.limit(0), queries, 3).count() == 0


def test_mixing_meets_its_budgets_with_whole_documents(spark):
    draw = random.Random(1)
    # Made-up documents: their sources hold a tenth, three tenths and six tenths of all.
    rows = [(i, draw.choices(["a", "b", "c"], [1, 3, 6])[0], draw.randrange(0, 40), "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, epoch string")
    mixed = source_mixing.mix_sources(docs, {"source": F.col("source")}, {"source": {"a": 1, "b": 1, "c": 2}}, F.col("n"), share=0.5)
    assert mixed.columns == ["doc_id", "source", "n", "epoch"]
    used = mixed.collect()
    supply, taken = Counter(), Counter()
    for _, source, n, _ in rows:
        supply[source] += n
    for r in used:
        taken[r.source] += r.n
    total = sum(supply.values()) / 2
    # Source a has too little for a quarter even when used twice; the others share what it lacks.
    expected = {"a": min(total / 4, 2 * supply["a"])}
    expected |= {"b": (total - expected["a"]) / 3, "c": 2 * (total - expected["a"]) / 3}
    assert all(expected[s] - 1e-6 <= taken[s] < expected[s] + 40 for s in expected)
    assert len({(r.doc_id, r.epoch) for r in used}) == len(used)


def test_languages_of_unseen_texts(spark):
    draw = random.Random(2)
    # Made-up languages that differ in their letters' neighbours.
    syllables = {"x": ["ka", "lo", "mi"], "y": ["ak", "ol", "im"]}

    def text(lang):
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(20))

    known = [(i, text(lang), lang) for i, lang in enumerate("xy" * 50)] + [(100, None, "x"), (101, "none", None)]
    trees = languages.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    unseen = [(i, text(lang), lang) for i, lang in enumerate("xy" * 50)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 !", "und"), (103, text("x") * 2000, "x"), (103, text("y"), "y")]
    docs = spark.createDataFrame(unseen + odd, "doc_id long, text string, lang string")
    found = languages.identify_languages(docs, trees, {"lang": F.col("lang")}).collect()
    assert len(found) == 105 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in languages.identify_languages(docs, {}, {"lang": F.col("lang")}).collect()} == {"und"}


def test_pipeline_ends_with_token_ids_of_clean_documents(spark):
    result = corpus_pipeline.run(spark, tables_dir("sf0.001")).collect()
    documents = {r.doc_id: r for r in spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert 0 < len({r.doc_id for r in result}) < len(documents)
    for r in result:
        assert list(r.piece_ids) == model.encode(r.text)
        # Stages only cut from texts.
        assert len(r.text.encode()) <= len(documents[r.doc_id].text.encode())
