"""Operators checked against brute-force Python versions on made-up rows."""

import datetime as dt
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglake.operators.counts import count_by_each, top_n, top_n_per_group
from loglake.operators.files import compaction_bin_plan
from loglake.operators.lake import copy_count_differences, rows_missing_from
from loglake.operators.offsets import consumer_lag, count_below, offset_findings, uncommitted_batches
from loglake.operators.ordering import with_position
from loglake.operators.records import clean, drop_duplicates, drop_incomplete
from loglake.operators.traffic import ip_sessions, peak_rates

REC = "timestamp string, ip string, agent string"


def _brute_sessions(rows, gap_s):
    by_ip = {}
    for ts, ip in rows:
        by_ip.setdefault(ip, []).append(ts)
    out = set()
    for ip, times in by_ip.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap_s:
                out.add((ip, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((ip, start, prev, n))
    return out


def test_sessions_match_brute_force(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rnd = random.Random(7)
    base = dt.datetime(2026, 2, 1)
    rows = []
    for ip in ["10.0.0.1", "10.0.0.2", "", "hot"]:
        t = base
        for _ in range(rnd.randint(5, 60 if ip != "hot" else 400)):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 60, 1799, 1800, 1801, 3600, 7200]))
            rows.append((t, ip))
    df = spark.createDataFrame(
        [(t.strftime("%Y-%m-%d %H:%M:%S"), ip, "a") for t, ip in rows] + [("bad", "x", "a"), ("2026-02-01", None, "a")],
        REC,
    )
    got = {(r.ip, r.session_start, r.session_end, r.hits) for r in ip_sessions(df, 1800).collect()}
    assert got == _brute_sessions(rows, 1800)


def test_with_position_is_consecutive(spark):
    values = [(random.Random(i).randint(0, 50), f"f{i}") for i in range(500)]
    df = spark.createDataFrame(values, "k int, name string").repartition(7)
    got = [(r.position, r.k, r.name) for r in with_position(df, [F.col("k"), F.col("name")]).orderBy("position").collect()]
    want = [(i + 1, k, n) for i, (k, n) in enumerate(sorted(values))]
    assert got == want


def test_count_below_matches_brute_force(spark):
    rnd = random.Random(3)
    msgs = [(p, o) for p in range(3) for o in rnd.sample(range(1000, 5000), 300)]
    ths = [(p, t) for p in range(4) for t in (0, 1000, 2500, 4999, 5000, 9000)] + [(0, None)]
    m = spark.createDataFrame(msgs, "partition int, offset bigint")
    t = spark.createDataFrame(ths, "partition int, threshold bigint")
    got = {(r.partition, r.threshold, r.below) for r in count_below(m, t, bucket=256).collect()}
    want = {(p, x, None if x is None else sum(1 for q, o in msgs if q == p and o < x)) for p, x in ths}
    assert got == want


def _log_rows():
    ts = dt.datetime(2026, 3, 1)
    return [
        ("q", 0, "logs", 0, 90, 100, True, ts),
        ("q", 1, "logs", 0, 100, 110, True, ts),
        ("q", 1, "logs", 0, 100, 110, True, ts),
        ("q", 2, "logs", 0, 115, 120, True, ts),
        ("q", 3, "logs", 0, 118, 130, False, ts),
        ("q", 0, "logs", 1, 5, 5, False, ts),
    ]


def test_offset_audits(spark):
    schema = (
        "query_name string, batch_id bigint, topic string, partition int, start_offset bigint, "
        "end_offset bigint, committed boolean, written_at timestamp"
    )
    log = spark.createDataFrame(_log_rows(), schema)
    msgs = spark.createDataFrame([(0, o) for o in range(95, 140)] + [(1, o) for o in range(0, 10)], "partition int, offset bigint")
    findings = {tuple(r) for r in offset_findings(log, msgs).collect()}
    assert findings == {
        ("q", 0, 2, "gap", 110, 115),
        ("q", 0, 3, "overlap", 118, 120),
        ("q", 0, 0, "expired", 90, 95),
    }
    lag = {tuple(r) for r in consumer_lag(log, msgs, bucket=8).collect()}
    assert lag == {("q", 0, 120, 140, 20), ("q", 1, None, 10, 10)}
    unc = {tuple(r) for r in uncommitted_batches(log, msgs, bucket=8).collect()}
    assert unc == {("q", 3, 0, 118, 130, 12), ("q", 0, 1, 5, 5, 0)}


def test_bin_plan_covers_committed_files_in_order(spark):
    ts = dt.datetime(2026, 2, 1)
    files = [(f"f{i:02d}", i // 4, ts + dt.timedelta(hours=7 * i), 10 + i, i % 5 != 4) for i in range(30)]
    df = spark.createDataFrame(files, "file_name string, batch_id bigint, modified_at timestamp, size_bytes bigint, committed boolean")
    plan = compaction_bin_plan(df, target_bytes=100).orderBy("modified_at", "file_name").collect()
    assert [r.file_name for r in plan] == [f[0] for f in files if f[4]]
    bins = [r.bin for r in plan]
    assert bins == sorted(bins)
    sizes = Counter()
    for r in plan:
        sizes[r.bin] += r.size_bytes
    assert sorted(sizes) == list(range(len(sizes)))
    assert all(sizes[b] >= 100 for b in sizes if b != max(sizes))
    assert all(r.bin_bytes == sizes[r.bin] for r in plan)


def test_count_by_each_keeps_null_keys(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, None)], "ip string, agent string")
    got = {tuple(r) for r in count_by_each(df, {"ip": F.col("ip"), "agent": F.col("agent")}).collect()}
    assert got == {("ip", "a", 2), ("ip", None, 1), ("agent", None, 2), ("agent", "x", 1)}


def test_top_n_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "ip string, count bigint")
    assert [(r.rank, r.ip) for r in top_n(df, 3, "ip").orderBy("rank").collect()] == [(1, "c"), (2, "a"), (3, "b")]
    g = spark.createDataFrame([("d1", "x", 2), ("d1", "y", 2), ("d2", "z", 1)], "day string, agent string, count bigint")
    got = {(r.day, r.rank, r.agent) for r in top_n_per_group(g, "day", 1, "agent").collect()}
    assert got == {("d1", 1, "x"), ("d2", 1, "z")}


def test_cleaning_keeps_empty_text_and_is_idempotent(spark):
    rows = [("t", "", "a"), ("t", "", "a"), ("t", None, "a"), (" t", "", "a"), ("T", "", "a"), (None, None, None)]
    df = spark.createDataFrame(rows, REC)
    once = clean(df)
    assert Counter(map(tuple, once.collect())) == Counter([("t", "", "a"), (" t", "", "a"), ("T", "", "a")])
    assert Counter(map(tuple, clean(once).collect())) == Counter(map(tuple, once.collect()))
    assert drop_incomplete(df).count() == 4
    assert Counter(map(tuple, drop_duplicates(df).collect()))[(None, None, None)] == 1


def test_row_comparisons_treat_nulls_as_equal(spark):
    landing = spark.createDataFrame([("t", None, "a"), ("t", None, "a"), ("u", "1", None)], REC)
    lake = spark.createDataFrame([("t", None, "a"), ("v", "2", "b")], REC)
    diffs = {tuple(r) for r in copy_count_differences(landing, lake).collect()}
    assert diffs == {("t", None, "a", 2, 1), ("u", "1", None, 1, 0), ("v", "2", "b", 0, 1)}
    assert {tuple(r) for r in rows_missing_from(landing, lake).collect()} == {("u", "1", None)}


_text = st.one_of(st.none(), st.sampled_from(["", " a", "a", "A", "10.0.0.1", "2026-02-02 00:00:00", "x,y"]))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_text, _text, _text), min_size=0, max_size=30))
def test_each_metric_sums_to_the_row_count(spark, rows):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    from loglake.jobs.batch import metric_counts

    df = spark.createDataFrame(rows, REC)
    sums = Counter()
    for r in metric_counts(df).collect():
        sums[r.metric] += r["count"]
    assert all(sums[m] == len(rows) for m in ("ip", "agent", "day")) or not rows


def test_join_small_broadcasts_only_under_the_limit(spark):
    import contextlib
    import io

    from loglake.operators.joins import join_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(0, 1000, 7).withColumnRenamed("id", "k")

    def plan(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        under = join_small(big, small, on="k", how="left_semi", max_bytes=10_000)
        over = join_small(big, small, on="k", how="left_semi", max_bytes=1000)
        assert "BroadcastHashJoin" in plan(under) and "BroadcastHashJoin" not in plan(over)
        assert under.count() == over.count() == len(range(0, 1000, 7))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_peak_rates_slide_with_the_hits(spark):
    draw = random.Random(4)
    start = dt.datetime(2026, 2, 1)
    # Made-up hits in bursts; many fall on borders of the one-minute slices, and some exactly a span apart.
    hits = [(draw.choice(["a", "b", ""]), start + dt.timedelta(seconds=draw.choice([0, 59, 60, 61, 300]) + draw.randrange(0, 130) / 2)) for _ in range(400)]
    rows = [*hits, (None, start), ("never", None), ("once", start)]
    got = peak_rates(spark.createDataFrame(rows, "ip string, event_time timestamp"), 60, 60).collect()
    expected = set()
    for ip in ("a", "b", "", "once"):
        times = [t for who, t in rows if who == ip]
        rates = {t: sum(t - dt.timedelta(seconds=60) < u <= t for u in times) for t in times}
        peak = max(rates.values())
        expected.add((ip, len(times), peak, min(t for t in rates if rates[t] == peak)))
    assert set(map(tuple, got)) == expected
