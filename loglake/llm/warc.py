"""Web archives (WARC 1.1): pages written as records, and archives read back whole.

Responses are stored as a server sends them, in chunked transfer framing.  A
response longer than a segment goes on in continuation records, which may lie
anywhere in the archives; the reader brings them together by the record they
continue, puts them in order, checks their total length and takes the framing
off.  A payload that an earlier page has already is stored once: the later
pages are revisit records that name it.
"""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.arrow_text import slices

ARCHIVE_BYTES = 32 << 20
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
#: Shorter payloads are always stored.
LEAST_REVISITED = 100
#: Parts into which pages with one payload are dealt to find its first page.
PARTS = 16

END = b"\r\n\r\n"
RECORD = (
    "id string, number int, total long, type string, uri string, refers_to string, digest string, cut boolean, block binary"
)
RECORD_COLUMNS = [field.split()[0] for field in RECORD.split(", ")]


def _header(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + END


def _chunked(payload: bytes, size: int) -> bytes:
    chunks = [payload[at : at + size] for at in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def _records(page: dict, date: str, segment: int, chunk: int) -> Iterator[bytes]:
    """The records of one page, without the line breaks that end each."""
    payload = page["payload"].encode()
    fields = {
        "WARC-Record-ID": f"<{page['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="!#$%&'()*+,/:;=?@[]~") if page["url"] is not None else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is not None:
        block = answer + b"Content-Length: %d" % len(payload) + END
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Refers-To": f"<{page['refers_to']}>", "WARC-Profile": profile, "Content-Length": len(block)}
        yield _header({"WARC-Type": "revisit"} | fields) + block
        return
    block = answer + b"Transfer-Encoding: chunked" + END + _chunked(payload, chunk)
    if len(block) <= segment:
        yield _header({"WARC-Type": "response"} | fields | {"Content-Length": len(block)}) + block
        return
    for number, at in enumerate(range(0, len(block), segment), 1):
        part = block[at : at + segment]
        if number == 1:
            header = {"WARC-Type": "response"} | fields
        else:
            header = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{page['id']}:{number}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{page['id']}>",
                "WARC-Segment-Total-Length": len(block) if at + segment >= len(block) else None,
            }
        yield _header(header | {"WARC-Segment-Number": number, "Content-Length": len(part)}) + part


def _written(segment: int, chunk: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = {"id": None, "digest": None}
        for batch in slices(batches, text="payload", most=4 << 20):
            records = []
            for page in batch.to_pylist():
                if page["is_page"]:
                    later = page["digest"] == stored["digest"] and page["id"] != stored["id"]
                    records += _records(page | {"refers_to": stored["id"] if later else None}, date, segment, chunk)
                else:
                    stored = page
            yield pa.RecordBatch.from_pydict({"record": pa.array(records, pa.binary())})

    return run


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write a record for every page to new gzip archives below ``path``, each of about ``ARCHIVE_BYTES``.

    Of pages with equal payloads of ``LEAST_REVISITED`` bytes or more that
    with the least key is stored, and the others revisit it.  Null payloads
    are empty ones.  Records are named ``urn:page:<key>:<payload digest>``, so
    rows that repeat a key and payload have equal names and are all stored;
    the key of a null is empty.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "part": F.pmod(F.xxhash64("key"), F.lit(PARTS)), "is_page": F.lit(True)}
    )
    long = rows.where(F.octet_length("payload") >= LEAST_REVISITED)
    firsts = long.groupBy("digest").agg(F.min("key").alias("key"), F.count("*").alias("n")).where("n > 1").drop("n")
    firsts = firsts.withColumns({"part": F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")), "is_page": F.lit(False)})
    size = rows.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    # Each page meets the first one with its payload as the row before it, in one shuffle of the payloads.
    dealt = rows.unionByName(firsts, allowMissingColumns=True).repartition(size // ARCHIVE_BYTES + 1, "digest", "part")
    name = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("key").cast("string"), F.lit("")), "digest")
    named = dealt.sortWithinPartitions("digest", "part", "is_page").select(name.alias("id"), "url", "digest", "is_page", "payload")
    records = named.mapInArrow(_written(segment_bytes, chunk_bytes), "record binary")
    # The text sink ends each row with what ends a record.
    records.select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzip, as they are stored; each is found by its length alone."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        start = data.find(END, at) + len(END)
        if start < len(END):
            return
        lines = data[at : start - len(END)].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = int(fields.get("content-length", 0))
        number, total = (fields.get(f"warc-segment-{name}") for name in ("number", "total-length"))
        yield {
            "id": fields.get("warc-segment-origin-id", fields.get("warc-record-id", "")).strip("<>"),
            "number": int(number) if number else None,
            "total": int(total) if total else None,
            "type": fields.get("warc-type"),
            "uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "digest": fields.get("warc-payload-digest"),
            "cut": start + size > len(data),
            "block": data[start : start + size],
        }
        at = start + size


def _parsed(segmented: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema(
        [("id", pa.string()), ("number", pa.int32()), ("total", pa.int64())]
        + [(name, pa.string()) for name in ("type", "uri", "refers_to", "digest")]
        + [("cut", pa.bool_()), ("block", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                found, size = [], 0
                for record in parse_archive(content.as_py()):
                    if (record["number"] is not None) == segmented:
                        found.append(record)
                        size += len(record["block"])
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    return run


def without_chunks(body: bytes) -> bytes:
    """A body without its chunked transfer framing; one that isn't framed stays as it is."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return body
        start = end + 2
        if end < 0 or size < 0 or start + size > len(body):
            return body
        if size == 0:
            return b"".join(parts)
        parts.append(body[start : start + size])
        at = start + size + 2


def _restored(pieces: list[dict]) -> dict:
    """One record from its segments; without a payload if one is missing, cut or not as long as stated."""
    blocks = {piece["number"] or 1: piece["block"] for piece in pieces}
    first = next((piece for piece in pieces if (piece["number"] or 1) == 1), pieces[0])
    block = b"".join(blocks[number] for number in sorted(blocks))
    totals = {piece["total"] for piece in pieces if piece["total"] is not None}
    whole = sorted(blocks) == list(range(1, len(blocks) + 1)) and not any(piece["cut"] for piece in pieces)
    whole = whole and (first["number"] is None or totals == {len(block)})
    head, _, body = block.partition(END)
    http = {name.strip().lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n"))}
    record = {name: first[name] for name in ("id", "type", "uri", "refers_to", "digest")}
    record |= {"payload": None, "payload_bytes": None, "intact": whole}
    if first["type"] == "revisit":
        length = http.get(b"content-length", b"")
        return record | {"payload_bytes": int(length) if length.isdigit() else None}
    if not head.startswith(b"HTTP/"):
        body = block
    elif http.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = without_chunks(body)
    kind, _, digest = (first["digest"] or "").partition(":")
    if whole and (kind != "sha256" or digest == hashlib.sha256(body).hexdigest()):
        return record | {"payload": body, "payload_bytes": len(body)}
    return record | {"intact": False}


RESTORED = "id string, type string, uri string, refers_to string, digest string, payload binary, payload_bytes long, intact boolean"


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    strings = [(name, pa.string()) for name in ("id", "type", "uri", "refers_to", "digest")]
    schema = pa.schema([*strings, ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("intact", pa.bool_())])
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = []
            for pieces in batch.column("pieces").slice(at, 500).to_pylist():
                # Records of one name are copies, each with all segments.
                copies = Counter(piece["number"] or 1 for piece in pieces)[1]
                rows += [_restored(pieces)] * max(copies, 1)
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, whole: its payload without HTTP header and framing.

    ``intact`` is false, and the payload null, if a segment is missing or cut,
    the segments aren't as long as stated together, or the payload isn't what
    its SHA-256 digest says.  Revisits have no payload; ``refers_to`` names
    the record that holds it, and ``payload_bytes`` is its length.  One task
    reads an archive at once, so keep archives small.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    piece = F.struct(*RECORD_COLUMNS)
    whole = archives.mapInArrow(_parsed(False), RECORD).select(F.array(piece).alias("pieces"))
    segments = archives.mapInArrow(_parsed(True), RECORD).groupBy("id").agg(F.collect_list(piece).alias("pieces"))
    return whole.union(segments.select("pieces")).mapInArrow(_restore, RESTORED)
