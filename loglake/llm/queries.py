"""The operators applied to a folder of corpus tables (``<name>.parquet``).

Each function takes ``(spark, tables_dir)`` and returns one result for all
rows of its table.  Vocabulary files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm import (
    hamming_search,
    languages,
    lexical_search,
    periodic_runs,
    piece_bpe,
    quality_rules,
    repeated_text,
    shingle_join,
    source_mixing,
    text_probability,
    token_blocks,
    toxic_passages,
    warc,
)
from loglake.llm.scratch import new_table_path

END_OF_TEXT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(parts: int) -> Column:
    """A row's part of ``parts``, by the checksum of its document id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every document as grammar-compressed token ids and digest what the files give back.

    ``start`` is the number of ids before the document, ``n_tokens`` counts
    its ids with the end id, and ``ids_crc32`` is their checksum as
    little-endian 32-bit integers.
    """
    path = new_table_path(spark, "token-blocks")
    documents = _table(spark, tables_dir, "documents")
    token_blocks.write_token_blocks(documents, path, _tokenizer("byte_bpe_50k.json"), END_OF_TEXT)
    return token_blocks.read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, decoded again: counts and digests of both."""
    return piece_bpe.round_trip_digests(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-frequency and context-tree log probabilities of every document; a tenth is held out of training."""
    return text_probability.text_probabilities(_table(spark, tables_dir, "documents"), _remainder(10) == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by code length; a fifth is held out of training."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    trees = languages.learn_languages(documents.where(~held_out))
    return languages.identify_languages(documents, trees, {"doc_id": F.col("doc_id"), "held_out": held_out})


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest embeddings, by Hamming distance of their sign codes, of every 50th embedding."""
    embeddings = _table(spark, tables_dir, "embeddings")
    codes = embeddings.select(F.col("vec_id").alias("id"), hamming_search.sign_code("embedding").alias("code"))
    return hamming_search.nearest_codes(codes, codes.where("id % 50 = 0"), 10)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality_rules.measure(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    return ledger.withColumns({"base_failed": ~quality_rules.passes("base"), "kept": quality_rules.passes("3")})


#: Weights of the mixed corpus; whatever isn't named weighs 1.
MIX_WEIGHTS = {"domain": {"long": 2.0, "short": 1.0}, "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def mixed(documents: DataFrame) -> DataFrame:
    """Documents mixed by length class, language and source to as many words as they hold."""
    words = F.size(F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), quality_rules.WHITE_SPACE))
    domain = F.when(F.length("text") >= 4000, "long").otherwise("short")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return source_mixing.mix_sources(documents, levels, MIX_WEIGHTS, words)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a mix to the target weights takes, once for each epoch."""
    return mixed(_table(spark, tables_dir, "documents")).select("doc_id", "lang", "source", "n_chars", "epoch")


#: About how many labelled texts toxicity is learnt from.
MOST_LABELS = 500_000


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth is held out of learning."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    labels = labels.select("doc_id", "toxic").where(~held_out).dropna()
    # A share of the labels by hash of the id, all if there are few: they go to the texts, which stay where they are.
    share = MOST_LABELS / max(labels.count(), MOST_LABELS)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000
    labelled = documents.select("doc_id", "text").join(F.broadcast(labels.where(chosen)), "doc_id")
    model = toxic_passages.learn_toxicity(labelled)
    carried = {"doc_id": F.col("doc_id"), "held_out": held_out}
    scored = toxic_passages.score_toxicity(documents, model, carried)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeated_strings(documents).drop("text", "kept_text")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return shingle_join.link_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that fit the words of each benchmark item best."""
    index = lexical_search.build_index(_table(spark, tables_dir, "documents"))
    found = lexical_search.search(index, _table(spark, tables_dir, "benchmark"), 20)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report the records that the archives give back."""
    path = new_table_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)

    def page(name: str) -> Column:
        number = F.regexp_extract(name, r"^urn:page:(-?\d+):", 1)
        return F.when(number != "", number.cast("long"))

    return warc.read_archives(spark, path).select(
        page("id").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("digest", "^sha256:", "").alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        "intact",
    )


def collapsed_runs(documents: DataFrame) -> DataFrame:
    """Digests of all periodic runs of every text, its longest run, and a digest of the text without repeats."""
    found = periodic_runs.periodic_runs(documents, {"doc_id": F.col("doc_id")})
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.s").alias("start"),
        (-F.col("longest.l")).alias("length"),
        F.col("longest.p").alias("period"),
        F.expr("1000 * -longest.l div longest.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
