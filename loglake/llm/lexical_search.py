"""Ranked search by words: the documents that fit a query best, with exact scores.

``build_index`` cuts the documents into shards and stores for each the grid of
its terms and documents as a K2-treap (:mod:`loglake.llm.treap`), whose cells
hold how much a term adds to a document's score before the term's own weight.
``search`` descends the shards best first for each query, so it opens only
document ranges that may still hold one of the best.

Terms are runs of letters, digits and characters beyond ASCII; only A-Z is
lower-cased.  With N documents that have terms, L terms in all, n terms in a
document and df documents with a term, the term weighs
``w = floor(1000 ln((2N + 2) / (2df + 1)))``, and ``tf`` occurrences add
``w * (10^9 tf div (1000 tf + 12 m))`` where ``m = 75 + 25nN div L``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.llm.arrow_text import slices, text_bytes, words
from loglake.llm.scratch import stored
from loglake.llm.treap import Treap, build

SHARD_BYTES = 4 << 20
# A shard takes about as much memory as its texts; a task may read hundreds of them.
SHARDS_TOGETHER = 2
QUERIES_PER_BLOCK = 1000

TREE = ("height", "blocks", "largest", "masks", "drops")
SHARD_COLUMNS = "terms array<string>, found_in array<int>, height int, blocks binary, largest binary, masks binary, drops binary"


@dataclass
class Index:
    """Shards of documents, and the number of documents that have terms."""

    shards: DataFrame
    documents: int


def _letters() -> np.ndarray:
    """What each byte becomes in a text whose terms are parted by spaces."""
    table = np.arange(256, dtype=np.uint8)
    ascii_bytes = np.arange(128)
    table[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else ord(" ") for c in ascii_bytes]
    return table


LETTERS = _letters()


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a column without nulls, and the row each comes from."""
    data, offsets = text_bytes(texts)
    offsets = pa.py_buffer(offsets.astype(np.int32))
    return words(pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(LETTERS[data])))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SHARD_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        letter = np.append(LETTERS[data] != ord(" "), False)
        starts = letter.copy()
        starts[1:] &= ~letter[:-1]
        starts[offsets] = letter[offsets]
        before = np.append(0, np.cumsum(starts))
        lengths = np.diff(before[offsets])
        yield pa.RecordBatch.from_pydict({"documents": [int((lengths > 0).sum())], "terms": [int(lengths.sum())]})


def _shards(n_documents: int, n_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SHARD_BYTES):
            # Texts of like length side by side, because a term adds about as much to each.
            batch = batch.take(pc.sort_indices(pc.binary_length(batch.column("text"))))
            flat, document = terms(batch.column("text"))
            if not len(flat):
                continue
            coded = flat.dictionary_encode()
            size, term = batch.num_rows, coded.indices.to_numpy().astype(np.int64)
            cells, tf = np.unique(term * size + document, return_counts=True)
            term, column = cells // size, cells % size
            found_in = np.bincount(term)
            # Frequent terms side by side, so that one cell's terms promise about the same.
            order = np.argsort(-found_in, kind="stable")
            row = np.empty_like(order)
            row[order] = np.arange(len(order))
            m = 75 + 25 * np.bincount(document, minlength=size) * n_documents // n_terms
            impact = 10**9 * tf // (1000 * tf + 12 * m[column])
            tree = build(row[term], column, impact, len(order), size)
            lists = [batch.column("id"), coded.dictionary.take(pa.array(order)), pa.array(found_in[order].astype(np.int32))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists]
            numbers = [pa.array([tree[name]], pa.int32() if name == "height" else pa.binary()) for name in TREE]
            yield pa.RecordBatch.from_arrays(lists + numbers, ["ids", "terms", "found_in", *TREE])

    return run


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> Index:
    """Index every whole text.  Null and empty texts have no terms and are never found.

    Repeated rows and keys are documents of their own; an empty table gives an
    empty index.
    """
    texts = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sizes = texts.select("text").mapInArrow(_count_terms, "documents long, terms long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("terms"), F.lit(0)).alias("terms")
    ).first()
    schema = T.StructType([T.StructField("ids", T.ArrayType(texts.schema["id"].dataType))])
    schema = T.StructType(schema.fields + T.StructType.fromDDL(SHARD_COLUMNS).fields)
    return Index(stored(texts.mapInArrow(_shards(sizes.documents, sizes.terms), schema), "word-index", SHARDS_TOGETHER), sizes.documents)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=SHARD_BYTES):
        flat, rows = terms(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(rows)), flat], ["query", "term"])


def _best_of_shards(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict = {}
        for batch in batches:
            for at in range(batch.num_rows):
                shard = {name: batch.column(name)[at] for name in batch.schema.names}
                tree = Treap.load({name: shard[name].as_py() for name in TREE})
                queries, ids = shard["queries"].values, shard["ids"].values
                places = np.argsort(pc.sort_indices(ids, null_placement="at_end").to_numpy())
                words_of = queries.field("terms")
                rows = pc.index_in(words_of.flatten(), shard["terms"].values)
                rows = pc.fill_null(rows, -1).to_numpy(zero_copy_only=False).astype(np.int64)
                weights = pc.list_flatten(queries.field("weights")).to_numpy(zero_copy_only=False)
                ends = np.append(0, np.cumsum(pc.list_value_length(words_of).to_numpy(zero_copy_only=False)))
                for i, query in enumerate(queries.field("query").to_pylist()):
                    row, weight = rows[ends[i] : ends[i + 1]], weights[ends[i] : ends[i + 1]]
                    known = row >= 0
                    if not known.any():
                        continue
                    column, score = tree.best_columns(row[known], weight[known], places, k, least.get(query, 1))
                    if len(score) == k:
                        least[query] = int(score[-1])
                    if len(score):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([query] * len(score), queries.field("query").type), ids.take(pa.array(column)), pa.array(score)],
                            ["query", "id", "score"],
                        )

    return run


def search(index: Index, queries: DataFrame, k: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(query, rank, id, score)``: each query's ``k`` best documents with a score above 0.

    Equal scores rank by ascending document key, null keys last.  Terms count
    as often as the query holds them.  Queries with the same key and text are
    answered once, those with the same key and different texts as one text.
    Queries without terms, or whose terms no document holds, have no rows.
    """
    texts = queries.select(F.col(key).alias("query"), F.col(text).alias("text")).distinct()
    schema = T.StructType([texts.schema["query"], T.StructField("term", T.StringType())])
    asked = texts.mapInArrow(_query_terms, schema).groupBy("query", "term").agg(F.count("*").alias("times"))
    asked = stored(asked, "query-terms")
    found = index.shards.select(F.explode(F.arrays_zip("terms", "found_in")).alias("t")).select("t.terms", "t.found_in")
    found = found.join(asked.select(F.col("term").alias("terms")).distinct(), "terms").groupBy("terms").agg(F.sum("found_in").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(index.documents) + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(found, asked["term"] == found["terms"]).groupBy("query").agg(
        F.collect_list("term").alias("terms"), F.collect_list(weight * F.col("times")).alias("weights")
    )
    # Each shard meets all queries, a block of them at a time.
    n_blocks = asked.select("query").distinct().count() // QUERIES_PER_BLOCK + 1
    blocks = weighted.groupBy(F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list(F.struct("query", "terms", "weights")).alias("queries")
    )
    pairs = index.shards.drop("found_in").crossJoin(blocks.select("queries"))
    kinds = [texts.schema["query"], T.StructField("id", index.shards.schema["ids"].dataType.elementType), T.StructField("score", T.LongType())]
    best = pairs.mapInArrow(_best_of_shards(k), T.StructType(kinds))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
