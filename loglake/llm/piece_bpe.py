"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is a row of symbols; the agenda holds every adjacent pair that forms a
piece, ordered by the piece's score and then by position, and the best pair is
merged until none is left.  No piece holds a space after another character,
so the runs between spaces are independent and each distinct run of a batch
is merged once.  Runs of the same number of symbols are merged together, one
agenda step at a time; long runs use a heap.

Only models without a normalisation table, with the space put before the text
and byte fallback are supported; others raise ``ValueError``.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loglake.llm.arrow_text import cut, ragged, slices

SPACE = "▁"
NEVER = np.int32(2**31 - 1)
LONG_RUN = 128


class PieceMerger:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as model_pb2

        model = model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules, kinds = model.normalizer_spec, model_pb2.ModelProto.SentencePiece
        if (
            model.trainer_spec.model_type != model_pb2.TrainerSpec.BPE
            or rules.precompiled_charsmap
            or not (rules.add_dummy_prefix and rules.escape_whitespaces and model.trainer_spec.byte_fallback)
            or rules.remove_extra_whitespaces
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
            or any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        ):
            raise ValueError(f"{model_file} isn't a plain merge-type vocabulary with byte fallback")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        self.surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.surfaces[i] = bytes([int(p.piece[3:5], 16)])
        # Equal scores share a rank, so that the leftmost of them goes first.
        scores = np.array([-p.score for p in model.pieces])
        ranks = np.unique(scores, return_inverse=True)[1]
        pairs = [
            (self.ids[p[:k]] << 32 | self.ids[p[k:]], ranks[i], i)
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        ]
        codes, rank, merged = (np.array(x, np.int64) for x in zip(*sorted(pairs), strict=True))
        self.codes, self.rank, self.merged = codes, rank.astype(np.int32), merged.astype(np.int32)
        self.pair = {c: (r, m) for c, r, m in zip(codes.tolist(), rank.tolist(), merged.tolist(), strict=True)}

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NEVER; symbols outside the vocabulary are negative and form no pair."""
        code = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (left >= 0) & (right >= 0), self.rank[at], NEVER)

    def _merge_together(self, runs: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge runs grouped by their number of symbols, ``{n: (run numbers, (runs, n) symbols)}``.

        A merge makes a run one symbol shorter, so it joins the next group.
        """
        done, carried = [], None
        for n in range(max(runs, default=0), 0, -1):
            parts = [x for x in (runs.get(n), carried) if x is not None and len(x[0])]
            carried = None
            if not parts:
                continue
            which, symbols = np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])
            if n == 1:
                done.append((which, symbols))
                break
            ranks = self._ranked(symbols[:, :-1], symbols[:, 1:])
            at = ranks.argmin(1)
            rows = np.arange(len(at))
            live = ranks[rows, at] != NEVER
            done.append((which[~live], symbols[~live]))
            which, symbols, at = which[live], symbols[live], at[live]
            rows = rows[: len(at)]
            code = symbols[rows, at].astype(np.int64) << 32 | symbols[rows, at + 1]
            symbols[rows, at] = self.merged[np.searchsorted(self.codes, code)]
            keep = np.ones(symbols.shape, bool)
            keep[rows, at + 1] = False
            carried = which, symbols[keep].reshape(len(at), n - 1)
        return done

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one long run with a heap as the agenda."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and symbols[i] >= 0 and symbols[j] >= 0:
                if found := self.pair.get(symbols[i] << 32 | symbols[j]):
                    heapq.heappush(agenda, (found[0], i, symbols[i], symbols[j], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        gone = -(1 << 30)
        while agenda:
            _, i, left, right, merged = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, gone
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s != gone]

    def encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all runs one after another, and the number of ids of each run."""
        joined = "".join(runs.to_pylist()).replace(" ", SPACE)
        chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds, symbols = np.unique(chars, return_inverse=True)
        # A character outside the vocabulary stays as -1 - code point and never merges.
        symbols = np.array([self.ids.get(chr(c), -1 - int(c)) for c in kinds], np.int32)[symbols]
        sizes = pc.utf8_length(runs).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        grouped = {}
        for n in np.unique(sizes[sizes <= LONG_RUN]).tolist():
            which = np.flatnonzero(sizes == n)
            grouped[n] = which, symbols[first[which][:, None] + np.arange(n)]
        done = self._merge_together(grouped)
        done += [
            (np.array([i]), np.array([self._merge_long(symbols[first[i] : first[i] + sizes[i]].tolist())], np.int32))
            for i in np.flatnonzero(sizes > LONG_RUN).tolist()
        ]
        counts = np.zeros(len(runs), np.int64)
        for which, s in done:
            counts[which] = s.shape[1]
        start = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int32)
        for which, s in done:
            out[start[which][:, None] + np.arange(s.shape[1])] = s
        if len(out) and out.min() < 0:
            out, counts = self._as_bytes(out, counts)
        return out, counts

    def _as_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the characters outside the vocabulary by their UTF-8 bytes' ids."""
        unknown = np.flatnonzero(ids < 0)
        spelled = {c: self.byte_ids[list(chr(-1 - c).encode())] for c in np.unique(ids[unknown]).tolist()}
        widths = np.ones(len(ids), np.int64)
        widths[unknown] = [len(spelled[c]) for c in ids[unknown].tolist()]
        out = np.repeat(ids, widths)
        out[out < 0] = np.concatenate([spelled[c] for c in ids[unknown].tolist()])
        owner = np.repeat(np.arange(len(counts)), counts)
        return out, np.bincount(owner, widths, len(counts)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts without nulls.

        Returns the distinct runs' number for each run in order, each text's
        first run, and the distinct runs' ids with their counts.
        """
        texts = pc.replace_substring(texts, SPACE, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        segments, rows = cut(texts, _run_starts)
        coded = segments.dictionary_encode()
        ids, counts = self.encode_runs(coded.dictionary)
        return coded.indices, rows, ids, counts

    def decode_runs(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The bytes that each run's ids stand for."""
        surfaces = pa.array(self.surfaces, pa.binary()).take(pa.array(ids))
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, surfaces), b"")


def _run_starts(data: np.ndarray) -> np.ndarray:
    """A run starts at the first of some spaces, at a line feed and after it."""
    space, line = data == 0x20, data == 0x0A
    mark = space | line
    mark[1:] &= ~(space[1:] & space[:-1])
    mark[1:] |= line[:-1]
    return mark


@lru_cache(maxsize=2)
def merger(model_file: str) -> PieceMerger:
    """One vocabulary per Python worker."""
    return PieceMerger(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", out: str = "piece_ids") -> DataFrame:
    """Add ``out``, the ids of each whole text (null and empty texts: no ids).

    All other columns stay; one named ``out`` is replaced.  The vocabulary
    file must be at the same path on every machine.
    """
    kept = docs.drop(out)

    def encode(batches):
        model = merger(model_file)
        for batch, original in _with_original(batches, text):
            which, rows, ids, counts = model.encode(batch.column(text))
            which = which.to_numpy()
            sizes = counts[which]
            flat = ids[ragged((np.cumsum(counts) - counts)[which], sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)])[rows].astype(np.int32)
            yield original.append_column(out, pa.ListArray.from_arrays(ends, pa.array(flat)))

    columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(encode, f"{columns}, `{out}` array<int>")


def _with_original(batches, text):
    """Slices with null texts made empty, each with the same rows as they came."""
    for batch in batches:
        at = 0
        for part in slices(iter([batch]), text):
            yield part, batch.slice(at, part.num_rows)
            at += part.num_rows


def round_trip_digests(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``n_tokens`` counts the ids, ``ids_sha256`` is the digest of the decimal
    ids joined by commas and ``decoded_sha256`` that of the decoded UTF-8
    text.  Null and empty texts have no ids and decode to an empty text; rows
    with equal or null keys each get their own row.
    """

    def digests(batches):
        model = merger(model_file)
        for batch in slices(batches, text):
            which, rows, ids, counts = model.encode(batch.column(text))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            decimal = pc.binary_join(pa.ListArray.from_arrays(ends, pa.array(ids).cast(pa.string())), ",")
            lists = pa.array(rows.astype(np.int32))
            spelled = pc.binary_join(pa.ListArray.from_arrays(lists, decimal.take(which)), ",")
            decoded = pc.binary_join(pa.ListArray.from_arrays(lists, model.decode_runs(ids, counts).take(which)), b"")
            sizes = np.concatenate([[0], np.cumsum(counts[which.to_numpy()])])[rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    pa.array(np.diff(sizes)),
                    pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in spelled]),
                    # Decoding drops the space that encoding puts before a text.
                    pa.array([hashlib.sha256(memoryview(x.as_buffer())[1:]).hexdigest() for x in decoded]),
                ],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(key, text).mapInArrow(
        digests, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return rows.withColumnRenamed("key", key)


def library_differences(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows whose ids or decoded text differ from the sentencepiece library's, to validate a vocabulary file."""

    def differ(batches):
        import sentencepiece

        library, model = sentencepiece.SentencePieceProcessor(model_file=model_file), merger(model_file)
        for batch in slices(batches, text):
            which, rows, ids, counts = model.encode(batch.column(text))
            first, which = np.cumsum(counts) - counts, which.to_numpy()
            wrong = []
            for i, expected in enumerate(library.encode(batch.column(text).to_pylist(), num_threads=1)):
                runs = which[rows[i] : rows[i + 1]]
                own = ids[ragged(first[runs], counts[runs])]
                surface = b"".join(model.surfaces[x] for x in own.tolist())[1:].decode(errors="replace")
                wrong.append(own.tolist() != expected or surface != library.decode(expected))
            yield pa.RecordBatch.from_arrays([batch.column(key).filter(pa.array(wrong, pa.bool_()))], ["key"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(differ, f"key {kind}").withColumnRenamed("key", key)
