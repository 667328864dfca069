"""Removing byte strings that already occur in earlier documents.

Every string of ``LENGTH`` bytes that also starts in a document with a smaller
key is removed; overlaps count.  Suffixes are found, sorted and merged in three
steps:

1. Anchors.  A suffix can only share ``LENGTH`` bytes with another one if they
   hold the same anchor: of the ``GRAM``-byte strings within, the one with the
   smallest hash.  Tasks exchange only hashes of anchors, and those that occur in
   one document alone are dropped.
2. Runs.  Each task sorts the suffixes that start at the anchors left, and
   sends them front-coded: the length of the prefix shared with the suffix
   before, and the remaining bytes.
3. Merge.  A loser tree merges the runs.  It knows how many bytes each candidate
   shares with the last suffix put out, so it compares only bytes beyond that.
   The merged order and its common-prefix lengths tell which suffixes share a
   string; the bytes before the anchors extend the strings to the left.

Hashes only select candidates on the right of an anchor; on its left, strings
are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.arrow_text import slices, text_bytes
from loglake.llm.hash_exchange import by_bucket, shared_hashes
from loglake.llm.scratch import stored

LENGTH = 50
GRAM = 20
#: Bytes before an anchor that a string holding it can start with.
LEFT = LENGTH - GRAM
SLICE_BYTES = 4 << 20
FIRST_KEY = -(1 << 63)
ODD = np.uint64(0x9E3779B97F4A7C15)


def _rolling(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over each ``width`` neighbouring values, by doubling; the last positions reach over less."""
    out, size = values.copy(), 1
    while size < width:
        step = min(size, width - size)
        out[:-step] = join(out[:-step], out[step:])
        size += step
    return out


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(ODD), n, 1 << 64))


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of several texts in one array of bytes."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = data.astype(np.uint64) + np.uint64(1)
    parts, size = {}, 1
    while size < 16:
        grown = hashes.copy()
        grown[:-size] = hashes[:-size] * _power(size) + hashes[size:]
        hashes, size = grown, size * 2
        parts[size] = hashes
    grams = parts[16].copy()
    grams[:-16] = grams[:-16] * _power(4) + parts[4][16:]
    grams = (grams ^ grams >> np.uint64(29)) * ODD
    grams ^= grams >> np.uint64(32)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    least = _rolling(np.where(room >= GRAM, grams, np.uint64(2**64 - 1)), LEFT + 1, np.minimum)
    least[room < LENGTH] = 0
    # A position is an anchor if it is the least of some string that holds it.
    padded = np.concatenate([np.zeros(LEFT, np.uint64), least])
    at = np.flatnonzero((_rolling(padded, LEFT + 1, np.maximum)[:n] == grams) & (room >= GRAM))
    return at, grams[at]


def merge_runs(runs: list[tuple[list[int], list[int]]]) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of suffixes with a loser tree.

    A run holds suffixes as big-endian numbers of ``LENGTH`` bytes, and the bytes
    each shares with the one before.  Returns the run of each suffix in merged
    order, its place there, and the bytes it shares with the suffix before.
    """
    k = 1
    while k < len(runs):
        k *= 2
    end = 1 << 8 * LENGTH + 1
    heads = [iter([*zip(values, shared, strict=True), (end, -1)]) for values, shared in runs] + [
        iter([(end, -1)]) for _ in range(k - len(runs))
    ]
    value, known, place = [0] * k, [0] * k, [0] * k
    for i, head in enumerate(heads):
        value[i], known[i] = next(head)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser.  Both know what they share with the last suffix put out."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if not (differs := value[a] ^ value[b]):
            known[b] = LENGTH
            return a, b
        winner, loser = (a, b) if value[a] < value[b] else (b, a)
        if known[a] >= 0:
            known[loser] = LENGTH - (differs.bit_length() + 7 >> 3)
        return winner, loser

    losers, level = [0] * k, list(range(k))
    for i in range(len(runs)):
        known[i] = min(known[i], 0)
    while len(level) > 1:
        first = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(first)]
        losers[first : 2 * first] = [x[1] for x in played]
        level = [x[0] for x in played]
    winner = level[0]
    run_of, place_of, shared_with = [], [], []
    while known[winner] >= 0:
        run_of.append(winner)
        place_of.append(place[winner])
        shared_with.append(known[winner])
        place[winner] += 1
        value[winner], known[winner] = next(heads[winner])
        node = (winner + k) >> 1
        while node:
            other = losers[node]
            if known[other] > known[winner]:
                losers[node], winner = winner, other
            elif known[other] == known[winner] and known[other] >= 0:
                winner, losers[node] = play(winner, other)
            node >>= 1
    return run_of, place_of, shared_with


def _sorted_run(right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of suffixes, given as rows of bytes, and the bytes each shares with the one before."""
    order = np.argsort(np.ascontiguousarray(right).view(f"S{LENGTH}").ravel(), kind="stable")
    right = right[order]
    same = right[1:] == right[:-1]
    return order, np.concatenate([[0], np.where(same.all(1), LENGTH, same.argmin(1))]).astype(np.uint8)


def _repeated_spans(left: np.ndarray, lefts: np.ndarray, rights: np.ndarray, shared: np.ndarray, docs: np.ndarray):
    """For merged suffixes, the first and last offset before the anchor at which a string repeats one of an
    earlier document (-1: none)."""
    n = len(docs)
    low, high = np.full(n, -1), np.full(n, -1)
    before = np.zeros(n, np.uint64)
    for offset in range(LEFT + 1):
        if offset:
            before = (before + left[:, LEFT - offset].astype(np.uint64) + np.uint64(1)) * ODD
            before ^= before >> np.uint64(31)
        whole = np.flatnonzero((lefts >= offset) & (rights >= LENGTH - offset))
        # Suffixes that share the first LENGTH - offset bytes have the same number here.
        same = np.cumsum(shared < LENGTH - offset).astype(np.uint64)
        key = before[whole] ^ same[whole] * np.uint64(0xD6E8FEB86659FD93)
        order = np.lexsort((docs[whole], key))
        key, own = key[order], docs[whole][order]
        starts = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
        first = np.repeat(own[starts], np.diff(np.append(starts, len(key))))
        found = whole[order[own > first]]
        low[found] = np.where(low[found] < 0, offset, low[found])
        high[found] = offset
    return low, high


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find and remove all repeated strings of ``LENGTH`` bytes.

    ``key`` is an integer.  Null keys come before all others; rows with equal
    keys don't affect each other.  Null texts count as empty.  Returns the
    columns of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` (of the remaining bytes) and ``kept_text`` (these
    bytes without characters that were cut in two); columns of the same names are
    replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    docs = docs.drop(*(c for c in added if c not in (key, text)))
    buckets = max(64, 2 * docs.rdd.getNumPartitions())
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row"),
        F.coalesce(F.col(key), F.lit(FIRST_KEY)).cast("long").alias("doc"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    candidates = rows.select("doc", "text").mapInArrow(_hash_runs(buckets), "bucket int, hashes binary, owners binary")
    shared = shared_hashes(candidates).select(F.col("owner").alias("doc"), "hashes")
    # Texts without a shared anchor are done; only the others go on.
    state = stored(
        rows.join(shared, "doc", "left").withColumn("version", F.when(F.col("hashes").isNotNull(), F.xxhash64("text"))),
        "shared-anchors",
    )
    runs = state.where("hashes is not null").select("doc", "version", "text", "hashes")
    schema = "bucket int, n int, shared binary, rest binary, lefts binary, docs binary, versions binary, places binary, room binary"
    merged = runs.mapInArrow(_suffix_runs(buckets), schema).groupBy("bucket")
    spans = merged.applyInArrow(_merged_spans, "doc long, version long, spans binary")
    spans = stored(spans.groupBy("doc", "version").agg(F.collect_list("spans").alias("spans")), "repeated-spans")
    joined_spans = state.where("hashes is not null").join(spans, ["doc", "version"], "left").select("row", "text", "spans")
    alone = state.where("hashes is null").select("row", "text", F.lit(None).cast("array<binary>").alias("spans"))
    whole = joined_spans.union(alone)
    struct = whole.schema["row"].dataType.simpleString()
    out = whole.mapInArrow(
        _without_spans, f"row {struct}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )
    return out.select(*[F.col("text").alias(text) if c == text else F.col("row")[c].alias(c) for c in docs.columns], *added)


def _hash_runs(buckets: int):
    def run(batches):
        for batch in slices(batches, most=SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            at, hashes = anchors(data, offsets)
            docs = batch.column("doc").to_numpy()[np.searchsorted(offsets, at, side="right") - 1]
            yield from by_bucket(hashes, docs, buckets)

    return run


def _suffix_runs(buckets: int):
    def run(batches):
        for batch in slices(batches, most=SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            at, hashes = anchors(data, offsets)
            row = np.searchsorted(offsets, at, side="right") - 1
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = batch.column("hashes").to_pylist()
            chosen = [
                np.isin(hashes[ends[i] : ends[i + 1]], np.frombuffer(b"".join(own), np.uint64)) for i, own in enumerate(lists)
            ]
            picked = np.flatnonzero(np.concatenate([*chosen, np.zeros(0, bool)]))
            at, hashes, row = at[picked], hashes[picked], row[picked]
            padded = np.concatenate([np.zeros(LEFT, np.uint8), data, np.zeros(LENGTH, np.uint8)])
            lefts = np.minimum(at - offsets[row], LEFT)
            rights = np.minimum(offsets[row + 1] - at, LENGTH)
            docs, versions = (batch.column(c).to_numpy()[row] for c in ("doc", "version"))
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[b] : ends[b + 1]]
                right = padded[(at[own] + LEFT)[:, None] + np.arange(LENGTH)]
                right[np.arange(LENGTH) >= rights[own][:, None]] = 0
                by, shared = _sorted_run(right)
                own, right = own[by], right[by]
                rest = right[np.arange(LENGTH) >= shared[:, None]]
                left = padded[at[own][:, None] + np.arange(LEFT)]
                room = np.concatenate([lefts[own], rights[own]]).astype(np.uint8)
                places = (at[own] - offsets[row[own]]).astype(np.int32)
                binary = (shared, rest, left, docs[own], versions[own], places, room)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([len(own)], pa.int32())]
                    + [pa.array([pa.compress(x.tobytes(), "zstd", asbytes=True)], pa.binary()) for x in binary],
                    ["bucket", "n", "shared", "rest", "lefts", "docs", "versions", "places", "room"],
                )

    return run


def _merged_spans(table: pa.Table) -> pa.Table:
    """Merge one bucket's runs, and list each document's repeated spans."""
    sizes = np.array(table.column("n").to_pylist())

    def unpacked(column: str, dtype, values_each: int = 1) -> list[np.ndarray]:
        """Each run's values of a column."""
        width = np.dtype(dtype).itemsize * values_each
        return [
            np.frombuffer(pa.decompress(x.as_buffer(), n * width, "zstd"), dtype)
            for x, n in zip(table.column(column), sizes.tolist(), strict=True)
        ]

    runs = []
    for same_bytes, packed in zip(unpacked("shared", np.uint8), table.column("rest"), strict=True):
        shared = same_bytes.tolist()
        rest = pa.decompress(packed.as_buffer(), LENGTH * len(shared) - sum(shared), "zstd", asbytes=True)
        values, last, at = [], b"", 0
        for same in shared:
            last = last[:same] + rest[at : at + LENGTH - same]
            at += LENGTH - same
            values.append(int.from_bytes(last, "big"))
        runs.append((values, shared))
    run_of, place_of, shared = (np.array(x, np.int64) for x in merge_runs(runs))
    order = (np.cumsum(sizes) - sizes)[run_of] + place_of
    left = np.concatenate(unpacked("lefts", np.uint8, LEFT)).reshape(-1, LEFT)[order]
    docs, versions = (np.concatenate(unpacked(c, np.int64))[order] for c in ("docs", "versions"))
    at = np.concatenate(unpacked("places", np.int32))[order].astype(np.int64)
    room = [x.reshape(2, -1) for x in unpacked("room", np.uint8, 2)]
    lefts, rights = np.concatenate(room, 1)[:, order].astype(np.int64)
    low, high = _repeated_spans(left, lefts, rights, shared, docs)
    # Strings that hold the same anchor overlap, so together they are one span.
    found = np.flatnonzero(low >= 0)
    found = found[np.lexsort((versions[found], docs[found]))]
    spans = np.stack([at[found] - high[found], at[found] - low[found] + LENGTH], 1).astype(np.int64)
    new = np.ones(len(found), bool)
    new[1:] = (np.diff(docs[found]) != 0) | (np.diff(versions[found]) != 0)
    first = np.flatnonzero(new)
    parts = [x.tobytes() for x in np.split(spans, first[1:])] if len(first) else []
    return pa.table(
        {"doc": docs[found][first], "version": versions[found][first], "spans": pa.array(parts, pa.binary())}
    )


def _without_spans(batches):
    for batch in batches:
        done = 0
        for part in slices(iter([batch])):
            original = batch.slice(done, part.num_rows)
            done += part.num_rows
            out = []
            for text, spans in zip(part.column("text"), part.column("spans").to_pylist(), strict=True):
                whole, pieces, n_spans = bytes(text.as_buffer()), [], 0
                removed = np.frombuffer(b"".join(spans or []), np.int64).reshape(-1, 2)
                end = 0
                for start, stop in removed[np.argsort(removed[:, 0])].tolist():
                    if start > end or not n_spans:
                        pieces.append(whole[end:start])
                        n_spans += 1
                    end = max(end, stop)
                pieces.append(whole[end:])
                kept = b"".join(pieces)
                out.append((len(whole), len(whole) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [original.column("row"), original.column("text"), *columns],
                ["row", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
            )
