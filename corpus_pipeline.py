"""Preparing a corpus for training: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go
on to the next one, in the columns of the ``documents`` table.  ``run`` writes
every stage's result before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm import piece_bpe, quality_rules, repeated_text, shingle_join
from loglake.llm.queries import mixed
from loglake.llm.scratch import emptied, new_table_path, noted

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_inner_tables: list[str] = []


def stage(function: Stage) -> Stage:
    """Free what the stage before has stored for itself; its result is a table of its own by now."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        emptied(spark, _inner_tables)
        with noted(_inner_tables):
            return function(spark, docs, tables_dir)

    return run_stage


@stage
def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy; null texts fail as empty ones do."""
    return quality_rules.measure(docs).where(quality_rules.passes("3")).select(*COLUMNS)


@stage
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id.

    Repeated rows count once.  Documents whose whole group has no id all stay.
    """
    linked = shingle_join.link_documents(docs, percent=80, size=5)
    first = linked.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


@stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut all strings of 50 bytes that an earlier document holds; documents of which nothing is left go."""
    cut = repeated_text.remove_repeated_strings(docs)
    cut = cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")})
    return cut.where("text != ''").select(*COLUMNS)


@stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents by length class, language and source; those used twice appear twice."""
    return mixed(docs).select(*COLUMNS)


@stage
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return piece_bpe.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, function in STAGES:
        path = new_table_path(spark, name.replace(" ", "-"))
        function(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    emptied(spark, _inner_tables)
    return docs
