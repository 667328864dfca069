"""Word search, periodic runs and web archives against brute force, on small made-up rows."""

import gzip
import hashlib
import math
import random
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglake.llm import lexical_search, periodic_runs, warc
from loglake.llm.queries import collapsed_runs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(documents, items, k):
    """Every item's best documents, by the stated formula."""
    counts = [(key, Counter(terms_of(text))) for key, text in documents]
    n_docs = sum(1 for _, count in counts if count)
    total = sum(sum(count.values()) for _, count in counts)
    df = Counter(term for _, count in counts for term in count)
    rows = set()
    for item, text in items:
        scores = []
        for key, count in counts:
            m = 75 + 25 * sum(count.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                for t in terms_of(text)
                if t in count
            )
            if score > 0:
                scores.append((-score, key is None, key))
        rows |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    vocabulary = ["Apfel", "ÄPFEL", "äpfel", "x1", "don't", "a-b", "the", "The", "naïve", *(f"w{i}" for i in range(40))]
    rows = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([0, 1, 5, 80])))) for i in range(300)]
    return [*rows, (300, None), (301, "the " * 30_000), (302, rows[5][1]), (302, rows[5][1]), (None, "w1 w2 w3")]


def test_search_equals_brute_force(spark, texts, monkeypatch):
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(5)
    items = [(1, "THE w1, w2 w2"), (2, "apfel äpfel Äpfel w3"), (3, None), (4, "unheard"), (5, "the"), (6, "w1 w2 w3 w4 w5")]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 2)
    found = lexical_search.search(lexical_search.build_index(documents), queries, 20)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(texts, items, 20)))


def test_few_shards_are_read_together(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 1)
    documents = spark.createDataFrame([(i, f"word {i}") for i in range(7)], "doc_id long, text string").coalesce(1)
    shards = lexical_search.build_index(documents).shards
    files = [pq.ParquetFile(urlparse(path).path).metadata for path in shards.inputFiles()]
    assert sum(f.num_rows for f in files) == 7
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) == lexical_search.SHARDS_TOGETHER


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    some = spark.createDataFrame([(1, "the")], "doc_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), items, 5).count() == 0
    assert lexical_search.search(lexical_search.build_index(some), items.limit(0), 5).count() == 0


def runs_of(x):
    """All runs (start, length, period) by comparing the sequence with itself at every lag."""
    found = {}
    for period in range(1, len(x) // 2 + 1):
        at = 0
        while at < len(x) - period:
            end = at
            while end < len(x) - period and x[end] == x[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw):
    """Sequences full of repeats: few symbols, repeated units, and units that almost repeat themselves."""
    kind = draw.randrange(4)
    unit = [draw.randrange(draw.choice([1, 2, 5, 50])) for _ in range(draw.randrange(1, 90))]
    if kind == 0:
        return unit * draw.randrange(1, 6)
    if kind == 1:
        return ([0, 1] * draw.randrange(1, 60) + [0]) * draw.randrange(1, 4)
    if kind == 2:
        return [x for _ in range(4) for x in [draw.randrange(3) for _ in range(draw.randrange(1, 8))] * draw.randrange(1, 30)]
    return ([0] * draw.randrange(1, 60) + [1]) * draw.randrange(1, 6) + [0] * draw.randrange(60)


def test_all_runs_are_found():
    draw = random.Random(1)
    for _ in range(300):
        x = repetitive(draw)
        found = periodic_runs.find_runs(np.array([10**6, *x, 10**6 + 1]), len(x))
        assert [(s - 1, n, p) for s, n, p in found.T.tolist()] == sorted(runs_of(x), key=lambda r: (r[0], r[2]))


def test_runs_of_texts(spark):
    draw = random.Random(2)
    texts = [" ".join(f"w{i}" for i in repetitive(draw)) for _ in range(40)]
    texts += [None, "", " \n\t ", "one", "na na\n" * 5 + "na na hey", "la " * 50_000, texts[0], texts[0]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    expected = set()
    for key, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words) if len(words) < 10_000 else [(0, len(words), 1)]
        runs.sort(key=lambda r: (r[0], r[2]))
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        digests = ["".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(w for i, w in enumerate(words) if i not in dropped)]
        digests = [hashlib.sha256(d.encode()).hexdigest() for d in digests]
        expected.add((key, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *digests))
    assert set(map(tuple, collapsed_runs(documents).collect())) == expected
    assert collapsed_runs(documents.limit(0)).count() == 0


PAGES = [
    (1, "http://a.example/ä b\r\nX: 1", "short"),
    (2, None, "short"),
    (3, "http://a.example/", "WARC/1.1\r\n\r\n" * 50),
    (4, "http://a.example/4", "é" * 5000),
    (9, "http://a.example/9", "é" * 5000),
    (7, "http://a.example/7", "é" * 5000),
    (7, "http://a.example/7", "é" * 5000),
    (5, "http://a.example/5", None),
    (None, "http://a.example/", "0\r\n\r\n" * 40),
    (8, "http://a.example/8", "x" * 3000),
    (8, "http://a.example/8", "x" * 3000),
    (8, "http://a.example/8", "y" * 3000),
]


def test_archives_give_pages_back(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(0)).repartition(4)
    warc.write_archives(pages, f"{scratch}/archives", segment_bytes=700, chunk_bytes=99)
    names = {}
    for key, _, html in PAGES:
        if key is not None:
            names[html] = min(key, names.get(html, key))
    expected = []
    for key, _, html in PAGES:
        payload = (html or "").encode()
        later = len(payload) >= 100 and key is not None and key != names[html]
        digest = hashlib.sha256(payload).hexdigest()
        refers_to = f"urn:page:{names[html]}:{digest}" if later else None
        name = f"urn:page:{'' if key is None else key}:{digest}"
        expected.append((name, "revisit" if later else "response", refers_to, None if later else payload, len(payload), True))
    records = warc.read_archives(spark, f"{scratch}/archives")
    found = records.select("id", "type", "refers_to", "payload", "payload_bytes", "intact").collect()
    assert sorted(map(str, ((*r[:3], r[3] and bytes(r[3]), *r[4:]) for r in found))) == sorted(
        map(str, ((*r[:3], r[3] or r[3], *r[4:]) for r in expected))
    )
    assert records.where("uri like '%\n%'").count() == 0


def test_damaged_archives(spark, scratch):
    """A lost segment, a wrong total and a record cut short leave their records without a payload."""

    def record(kind, number, block, **more):
        fields = {"WARC-Type": kind, "WARC-Segment-Number": number, "Content-Length": len(block), **more}
        return "WARC/1.0\r\n" + "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items()) + f"\r\n{block}\r\n\r\n"

    def pair(name, last, total):
        return record("resource", 1, "ab", WARC_Record_ID=f"<{name}>") + record(
            "continuation", last, "cd", WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Total_Length=total
        )

    data = pair("good", 2, 4) + pair("lost", 3, 6) + pair("long", 2, 5)
    data += "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <cut>\r\nContent-Length: 9\r\n\r\nabc"
    with open(f"{scratch}/one.warc.gz", "wb") as out:
        out.write(gzip.compress(data[:300].encode()) + gzip.compress(data[300:].encode()))
    found = {r.id: (r.intact, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, f"{scratch}/one.warc.gz").collect()}
    assert found == {"good": (True, b"abcd"), "lost": (False, None), "long": (False, None), "cut": (False, None)}


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
