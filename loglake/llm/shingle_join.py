"""Linking documents whose word shingles have a high Jaccard similarity.

Documents with the same set of shingles form one class and are handled once.
Two classes can only be similar enough if they share one of their first shingles
in a fixed order (prefix filter).  Long shingles come first in this order, since
they are rare.  Of twice as many first shingles they must share more than a similar
class can lack, so most documents with a common passage alone are left out at
once.  For the same reason each class can do without that many of its shared
first shingles, and leaves out those that most classes have.  All classes with a
common shingle among the others form a group.

Each group is searched with a signature tree.  Its leaves hold a few classes of
neighbouring sizes; each node holds their range of sizes and a bitmap of all
their shingles.  Pairs of nodes are descended into together, and left out when
the bitmaps and sizes rule out enough overlap, or when everything below them is
linked already.  Pairs that are left are compared exactly.

A first round looks at few shingles of each class and links most copies.  The
second one looks at all groups in which several components still meet, so it
finds every link between different components.  Large groups are cut into blocks,
and every pair of blocks is searched by a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.arrow_text import slices, words
from loglake.llm.graph import components
from loglake.llm.hash_exchange import by_bucket, shared_hashes
from loglake.llm.scratch import stored

LEAF = 16
BITMAP_BITS = 4096
FIRST_ROUND = 2
BLOCK = 4000
#: Members of all groups that are searched in one place.
MOST_PLACED = 100_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The ascending, distinct shingles of each text as numbers.

    A shingle's top byte is smaller the longer it is; the rest is a hash.  Texts
    with fewer words than ``size`` are one shingle, those without words none.
    """
    flat, rows = words(texts, lower=True)
    coded = flat.dictionary_encode()
    spelled = coded.dictionary.to_pylist()
    which = coded.indices.to_numpy()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in spelled), np.uint64, len(spelled))[which]
    lengths = np.array([len(w) for w in spelled], np.int64)[which]
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(texts)))])
    codes, total = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.int64)
    for k in range(size):
        codes[: len(codes) - k] = _mixed(codes[: len(codes) - k] * ODD + hashes[k:])
        total[: len(total) - k] += lengths[k:]
    out = []
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        if end - start >= size:
            own, long = codes[start : end - size + 1], total[start : end - size + 1]
        else:
            own = np.array([xxhash.xxh3_64_intdigest(" ".join(flat[start:end].to_pylist()))][: end - start], np.uint64)
            long = lengths[start:end].sum(keepdims=True)[: end - start]
        rank = (255 - np.minimum(long, 255)).astype(np.uint64)
        out.append(np.unique(rank << np.uint64(56) | own >> np.uint64(8)))
    return out


class SignatureTree:
    """Search for similar sets within one group; ``linked`` holds what is known to belong together."""

    def __init__(self, nodes: list[int], sets: list[np.ndarray], percent: int, linked: dict[int, int]):
        order = np.argsort([len(s) for s in sets], kind="stable").tolist()
        self.nodes, self.sets = [nodes[i] for i in order], [sets[i] for i in order]
        self.percent, self.linked = percent, linked
        self.sizes = np.array([len(s) for s in self.sets])
        bits = np.zeros((len(sets), BITMAP_BITS), bool)
        for row, own in zip(bits, self.sets, strict=True):
            row[(own % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
        self.bits = np.packbits(bits, axis=1).view(np.uint64)
        # How many shingles of a set fell on a bit that was already set.
        self.hidden = self.sizes - np.bitwise_count(self.bits).sum(1)
        #: Levels from the leaves up: first set and one past the last, bitmap, most hidden shingles.
        starts = np.arange(0, len(sets), LEAF)
        self.levels = [self._level(starts, np.append(starts[1:], len(sets)), self.bits, self.hidden, starts)]
        while len(self.levels[-1][0]) > 1:
            low, high, bitmap, hidden = self.levels[-1]
            pairs = np.arange(0, len(low), 2)
            self.levels.append(
                self._level(low[pairs], high[np.minimum(pairs + 1, len(low) - 1)], bitmap, hidden, pairs)
            )

    @staticmethod
    def _level(low, high, bitmap, hidden, starts):
        return low, high, np.bitwise_or.reduceat(bitmap, starts), np.maximum.reduceat(hidden, starts)

    def root(self, node: int) -> int:
        while (above := self.linked.setdefault(node, node)) != node:
            self.linked[node] = self.linked[above] = self.linked[above]
            node = self.linked[node]
        return node

    def _one_component(self, a: slice, b: slice) -> bool:
        first = self.root(self.nodes[a.start])
        return all(self.root(x) == first for s in (a, b) for x in self.nodes[s])

    def links(self) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect all sets linked in this group."""
        found, stack = [], [(len(self.levels) - 1, 0, 0)]
        while stack:
            depth, i, j = stack.pop()
            low, high, bitmap, hidden = self.levels[depth]
            least_a, least_b, most_a = self.sizes[low[i]], self.sizes[low[j]], self.sizes[high[i] - 1]
            # Sizes ascend from i to j.  Similar sets differ in size by the threshold at most.
            if 100 * most_a < self.percent * least_b:
                continue
            if i != j:
                common = int(np.bitwise_count(bitmap[i] & bitmap[j]).sum()) + int(min(hidden[i], hidden[j]))
                if common * (100 + self.percent) < self.percent * int(least_a + least_b):
                    continue
            a, b = slice(low[i], high[i]), slice(low[j], high[j])
            if self._one_component(a, b):
                continue
            if depth:
                most = len(self.levels[depth - 1][0])
                below = [(x, y) for x in (2 * i, 2 * i + 1) for y in (2 * j, 2 * j + 1) if x <= y and y < most]
                stack += [(depth - 1, x, y) for x, y in below]
            else:
                found += self._compare(a, b)
        return found

    def _compare(self, a: slice, b: slice) -> list[tuple[int, int]]:
        found = []
        for i in range(a.start, a.stop):
            others = np.arange(max(i + 1, b.start), b.stop)
            missing = self.sizes[i] - np.bitwise_count(self.bits[i] & ~self.bits[others]).sum(1)
            enough = missing * (100 + self.percent) >= self.percent * (self.sizes[i] + self.sizes[others])
            for j in others[enough].tolist():
                if (x := self.root(self.nodes[i])) == (y := self.root(self.nodes[j])):
                    continue
                both = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                if 100 * both >= self.percent * (len(self.sets[i]) + len(self.sets[j]) - both):
                    self.linked[max(x, y)] = min(x, y)
                    found.append((self.nodes[i], self.nodes[j]))
        return found


def _search(percent: int):
    def search(table: pa.Table) -> pa.Table:
        nodes, known = (table.column(c).to_numpy() for c in ("node", "component"))
        groups, shingles = table.column("groups").combine_chunks(), table.column("shingles")
        rows, groups = pc.list_parent_indices(groups).to_numpy(), groups.flatten().to_numpy()
        order = np.lexsort((nodes[rows], groups))
        rows, groups = rows[order], groups[order]
        linked = {int(x): int(x) for x in known}
        linked |= {int(x): int(y) for x, y in zip(nodes, known, strict=True)}
        starts = np.flatnonzero(np.diff(groups, prepend=groups[:1] + 1))
        found = []
        for own in np.split(rows, starts[1:]):
            if len(own) > 1:
                sets = [np.frombuffer(shingles[i].as_buffer(), np.uint64) for i in own.tolist()]
                found += SignatureTree(nodes[own].tolist(), sets, percent, linked).links()
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return search


def _links(members: DataFrame, sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Links within groups.

    ``members`` has ``(first, node, component)``.  Groups of one component are
    left out, and of groups with the same members one is searched.  Groups with
    the same least member mostly share others too, so they are searched in one
    place, which gets each set once.
    """
    groups = members.groupBy("first").agg(
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
        F.min("node").alias("least"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    )
    groups = groups.where("low != high").groupBy("least", "n", "members").agg(F.min("first").alias("first"))
    places = F.ceil(F.sum("n").over(Window.partitionBy("least")) / MOST_PLACED)
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    together = F.when(blocks == 1, F.xxhash64("least", F.pmod("first", places)))
    groups = groups.select("first", blocks.alias("blocks"), together.alias("together"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(groups, "first").withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("group", F.xxhash64("first", F.least("own", "other"), F.greatest("own", "other")))
    placed = placed.groupBy(F.coalesce("together", "group").alias("place"), "node").agg(
        F.first("component").alias("component"), F.collect_set("group").alias("groups")
    )
    rows = placed.join(sets.select("node", "shingles"), "node").withColumn("bucket", F.pmod("place", F.lit(buckets)))
    return rows.groupBy("bucket").applyInArrow(_search(percent), "a long, b long")


def _most_missing(n, percent: int):
    """How many of a set's ``n`` shingles a similar set can lack."""
    return n * (100 - percent) // 100


def link_documents(
    docs: DataFrame, percent: int = 90, size: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents by shingle similarity of at least ``percent`` per cent.

    Returns the columns of ``docs`` with ``n_shingles`` and ``component_id``, the
    smallest key of all documents reachable over links; columns of these names
    are replaced.  Texts without words, and null ones, are linked with nothing.
    Rows with equal keys are separate documents.  A component without any key
    has a null id.
    """
    added = ["n_shingles", "component_id"]
    docs = docs.drop(*(c for c in added if c not in (key, text)))
    buckets = max(64, 2 * docs.rdd.getNumPartitions())
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))

    def measure(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            first = [s[: 2 * _most_missing(len(s), percent) + 1].tobytes() for s in sets]
            nodes = [int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("version"),
                    batch.column("doc"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(first, pa.binary()),
                ],
                ["version", "doc", "n_shingles", "node", "first"],
            )

    kind = texts.schema["doc"].dataType.simpleString()
    schema = f"version long, doc {kind}, n_shingles long, node long, first binary"
    measured = stored(texts.select("doc", "version", "text").mapInArrow(measure, schema), "shingle-counts")
    classes = measured.where("node is not null").groupBy("node").agg(
        F.min("doc").alias("least"),
        F.max(F.struct("doc", "version")).alias("at"),
        F.first("n_shingles").alias("n"),
        F.first("first").alias("first"),
    )
    classes = stored(classes, "shingle-classes")

    def spread(batches):
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("first")]
            if sets:
                owners = np.repeat(batch.column("node").to_numpy(), [len(s) for s in sets])
                yield from by_bucket(np.concatenate(sets), owners, buckets)

    packed = classes.select("node", "first").mapInArrow(spread, "bucket int, hashes binary, owners binary")
    shared = shared_hashes(packed).withColumnRenamed("owner", "node")
    n_common = F.aggregate("hashes", F.lit(0), lambda n, x: n + F.octet_length(x)) / 8
    # Similar classes share more first shingles than the smallest similar class can lack.
    spare = F.floor(F.ceil(F.col("n") * percent / 100) * (100 - percent) / 100)
    chosen = (
        shared.join(classes.select("node", "n", "at.*"), "node")
        .withColumn("spare", spare)
        .where(n_common > F.col("spare"))
        .withColumnRenamed("doc", "chosen")
    )

    def gather(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            least, rarest = [], []
            for hashes, spread, spare in zip(*(batch.column(c).to_pylist() for c in ("hashes", "spread", "spare")), strict=True):
                shared_first = np.frombuffer(b"".join(hashes), np.int64)
                least.append(np.sort(shared_first.view(np.uint64))[:FIRST_ROUND].view(np.int64))
                order = np.lexsort((shared_first, np.frombuffer(b"".join(spread), np.uint8)))
                rarest.append(shared_first[order[: len(order) - spare]])
            keys = [pa.array(x, pa.list_(pa.int64())) for x in (least, rarest)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary()), *keys],
                ["node", "shingles", "least", "rarest"],
            )

    once = texts.join(chosen, "version").where(F.col("doc").eqNullSafe(F.col("chosen")))
    sets = stored(
        once.select("node", "text", "hashes", "spread", "spare").mapInArrow(
            gather, "node long, shingles binary, least array<long>, rarest array<long>"
        ),
        "shingle-sets",
    )
    few = sets.select(F.explode("least").alias("first"), "node", F.col("node").alias("component"))
    links = stored(_links(few, sets, percent, buckets), "links")
    found = components(links)
    every = sets.select(F.explode("rarest").alias("first"), "node").join(found, "node", "left")
    every = every.withColumn("component", F.coalesce("component", "node"))
    more = stored(_links(every, sets, percent, buckets), "links")
    found = stored(components(links.union(more)), "components")
    named = found.join(classes.select("node", "least"), "node").groupBy("component").agg(F.min("least").alias("reached"))
    named = found.join(named, "component").select("node", "reached")
    of_class = classes.select("node", "least").join(named, "node", "left")
    of_class = of_class.select("node", F.coalesce("reached", "least").alias("component_id"))
    result = measured.select("version", "doc", "n_shingles", "node").join(of_class, "node", "left")
    result = result.select("doc", "version", "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))
    if set(docs.columns) == {key, text}:
        return result.select(F.col("doc").alias(key), *added)
    result = result.dropDuplicates(["doc", "version"]).withColumnsRenamed({"doc": "_doc", "version": "_version"})
    same = docs[key].eqNullSafe(result["_doc"]) & F.xxhash64(docs[text]).eqNullSafe(result["_version"])
    return docs.join(result, same).select(*[docs[c] for c in docs.columns], *added)
