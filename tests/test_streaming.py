"""Streaming jobs on small made-up topics written as Kafka-layout Parquet files."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from loglake.config import TopicSource
from loglake.schemas import TOPIC_SCHEMA, windowed_metric_schema
from loglake.sources.landing import read_landing
from loglake.streaming import windowed as W
from loglake.streaming.landing import parsed_topic_stream, start_landing
from loglake.streaming.runner import LateRows, await_all, drain, guard_checkpoint

T0 = dt.datetime(2024, 1, 1)


def _write_batch(spark, folder, lines, index, topic="logs"):
    rows = [
        (None, None if line is None else line.encode(), topic, 0, index * 100 + i, T0, 0)
        for i, line in enumerate(lines)
    ]
    path = os.path.join(folder, f"batch={index:03d}")
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(path)
    for f in glob.glob(os.path.join(path, "*.parquet")):
        os.utime(f, (1_000_000 + index, 1_000_000 + index))


def _line(hhmm):
    return None if hhmm is None else f"2024-01-01 {hhmm}:00,10.0.0.1,A/1"


def test_late_rows_are_judged_by_window_end_and_previous_watermark(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        batches = [["00:01", "00:09", "00:10", "bad"], ["00:25"], ["00:02"], ["00:03", "00:11"], ["00:40"]]
        for i, b in enumerate(batches):
            _write_batch(spark, f"{scratch}/topic", [_line(x) if x != "bad" else "bad,1,a" for x in b], i)
        source = TopicSource(fmt="parquet", path=f"{scratch}/topic", max_files_per_trigger=1)
        counts = W.windowed_count(parsed_topic_stream(spark, source), "ip")
        # The query itself remembers one micro-batch only.
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
        with LateRows(spark) as late:
            q = drain(W.start_window_query(counts, f"{scratch}/out", f"{scratch}/ckpt", available_now=True))
            assert late.of(q) == 1
        got = spark.read.schema(windowed_metric_schema("ip")).json(f"{scratch}/out")
        rows = sorted((r.window_start.strftime("%H:%M"), r["count"]) for r in got.collect())
        assert rows == [("00:00", 3), ("00:10", 2), ("00:20", 1)]
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_landing_restart_adds_nothing_then_only_new_messages(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Made-up log lines, including a NULL payload, an empty line and a short line.
    _write_batch(spark, f"{scratch}/topic", ["t1,1.1.1.1,a", None, "", "t2,2.2.2.2"], 0)
    _write_batch(spark, f"{scratch}/topic", ["x,9.9.9.9,z"], 1, topic="other")
    source = TopicSource(fmt="parquet", path=f"{scratch}/topic")
    landing, ckpt = f"{scratch}/logs", f"{scratch}/_checkpoints/land_logs"
    for _ in range(2):
        drain(start_landing(parsed_topic_stream(spark, source), landing, ckpt, available_now=True))
    first = sorted(map(tuple, read_landing(spark, landing).collect()), key=str)
    assert first == sorted([("t1", "1.1.1.1", "a"), (None, None, None), ("", None, None), ("t2", "2.2.2.2", None)], key=str)
    _write_batch(spark, f"{scratch}/topic", ["t3,3.3.3.3,c"], 2)
    drain(start_landing(parsed_topic_stream(spark, source), landing, ckpt, available_now=True))
    assert read_landing(spark, landing).count() == 5


def test_new_checkpoint_over_existing_output_is_refused(spark, scratch):
    _write_batch(spark, f"{scratch}/topic", ["t1,1.1.1.1,a"], 0)
    source = TopicSource(fmt="parquet", path=f"{scratch}/topic")
    drain(start_landing(parsed_topic_stream(spark, source), f"{scratch}/logs", f"{scratch}/c1", available_now=True))
    with pytest.raises(RuntimeError, match="already holds streaming output"):
        guard_checkpoint(spark, f"{scratch}/logs", f"{scratch}/c2")


def test_fan_out_fails_when_one_query_fails(spark, scratch):
    _write_batch(spark, f"{scratch}/topic", ["2024-01-01 00:00:00,1.1.1.1,a"], 0)
    source = TopicSource(fmt="parquet", path=f"{scratch}/topic")
    parsed = parsed_topic_stream(spark, source)
    good = W.start_window_query(W.windowed_count(parsed, "ip"), f"{scratch}/ip", f"{scratch}/c_ip", available_now=True)

    def explode(batch, batch_id):
        raise ValueError("made-up sink failure")

    bad = parsed.writeStream.option("checkpointLocation", f"{scratch}/c_bad").foreachBatch(explode).trigger(
        availableNow=True
    ).start()
    with pytest.raises(RuntimeError, match="failed"):
        await_all(spark, [good, bad])


def test_failures_of_other_streams_do_not_end_a_job(spark, scratch):
    _write_batch(spark, f"{scratch}/topic", ["2024-01-01 00:00:00,1.1.1.1,a"], 0)
    parsed = parsed_topic_stream(spark, TopicSource(fmt="parquet", path=f"{scratch}/topic"))

    def explode(batch, batch_id):
        raise ValueError("made-up sink failure")

    other = parsed.writeStream.foreachBatch(explode).trigger(availableNow=True).start()
    with pytest.raises(Exception, match="made-up"):
        other.awaitTermination()
    await_all(spark, [start_landing(parsed, f"{scratch}/logs", f"{scratch}/ckpt", available_now=True)])
    assert read_landing(spark, f"{scratch}/logs").count() == 1


def test_source_format_is_explicit():
    with pytest.raises(ValueError):
        TopicSource(fmt="csv", path="/x")
    with pytest.raises(ValueError):
        TopicSource(fmt="kafka")


def test_windowed_count_on_a_table_keeps_all_windows(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame(
        [("2024-01-01 00:10:00", "a", "x"), ("2024-01-01 00:09:59", "a", "x"), ("nope", "a", "x")],
        "timestamp string, ip string, agent string",
    )
    got = sorted((r.window_start.strftime("%H:%M"), r["count"]) for r in W.windowed_count(df, "ip").collect())
    assert got == [("00:00", 1), ("00:10", 1)]
    assert W.windowed_count(df, None, size="1 day").select(F.sum("count")).first()[0] == 2


def test_kafka_options_subscribe_one_topic_from_earliest():
    from loglake.sources.topic import _kafka_options

    src = TopicSource(fmt="kafka", topic="logs", bootstrap_servers="b:9092", max_offsets_per_trigger=500, min_partitions=64)
    stream = _kafka_options(src, streaming=True)
    assert stream == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "logs",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
        "minPartitions": "64",
    }
    batch = _kafka_options(src, streaming=False)
    assert batch["endingOffsets"] == "latest" and "maxOffsetsPerTrigger" not in batch


def test_resume_offsets_json():
    from loglake.streaming.landing import kafka_starting_offsets

    assert kafka_starting_offsets([(0, 10), (3, 7)], "logs") == '{"logs": {"0": 10, "3": 7}}'


def test_dedupe_keeps_first_payload_across_batches(spark, scratch):
    from loglake.streaming.dedupe import start_dedupe
    from loglake.sources.topic import read_topic_stream

    # Made-up messages: a retried line within one batch, the same line again in
    # a later batch, and NULL payloads in both batches.
    def batch(index, rows):
        data = [(None, v, "logs", p, o, T0 + dt.timedelta(seconds=s), 0) for v, p, o, s in rows]
        path = os.path.join(f"{scratch}/topic", f"batch={index:03d}")
        spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.parquet(path)
        for f in glob.glob(os.path.join(path, "*.parquet")):
            os.utime(f, (1_000_000 + index, 1_000_000 + index))

    batch(0, [(b"a,1,x", 1, 10, 5), (b"a,1,x", 0, 20, 5), (b"a,1,x", 0, 3, 9), (None, 0, 4, 1)])
    batch(1, [(b"a,1,x", 2, 1, 0), (b"b,2,y", 0, 30, 20), (None, 1, 7, 0)])
    source = TopicSource(fmt="parquet", path=f"{scratch}/topic", max_files_per_trigger=1)
    drain(start_dedupe(read_topic_stream(spark, source), f"{scratch}/out", f"{scratch}/ck", available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").drop("batch").collect())
    assert got == [(0, 4, None, None, None), (0, 20, "a", "1", "x"), (0, 30, "b", "2", "y")]


def test_console_preview_prints_at_most_ten_rows(spark, scratch, capsys):
    from loglake.streaming.landing import read_preview_report, start_console_preview

    # Made-up log lines with one overly long agent that must not be cut.
    lines = [f"2024-01-01 00:00:{i:02d},10.0.0.{i},A/{i}" for i in range(25)] + ["t,1.1.1.1," + "x" * 300]
    _write_batch(spark, f"{scratch}/topic", lines, 0)
    source = TopicSource(fmt="parquet", path=f"{scratch}/topic")
    drain(start_console_preview(parsed_topic_stream(spark, source), available_now=True, report_path=f"{scratch}/report"))
    assert [tuple(r) for r in read_preview_report(spark, f"{scratch}/report").collect()] == [(0, 26, 10)]
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed
    assert len([line for line in printed.splitlines() if line.startswith("|")]) == 1 + 10


def test_each_client_is_announced_once_over_batches_and_a_restart(spark, scratch):
    from loglake.sources.topic import read_topic_stream
    from loglake.streaming.dedupe import start_client_alerts

    # Made-up messages; the broker time is the second number.
    def deliver(index, rows):
        data = [(None, v.encode(), "logs", p, o, T0 + dt.timedelta(seconds=s), 0) for v, s, p, o in rows]
        spark.createDataFrame(data, TOPIC_SCHEMA).repartition(2).write.parquet(f"{scratch}/topic/load={index}")
        stream = read_topic_stream(spark, TopicSource(fmt="parquet", path=f"{scratch}/topic"))
        known = spark.createDataFrame([("known",), (None,)], "ip string")
        drain(start_client_alerts(stream, lambda: known, f"{scratch}/out", f"{scratch}/ck", available_now=True))
        alerts = spark.read.parquet(f"{scratch}/out").collect()
        return sorted((r.ip, (r.arrived_at - T0).seconds, r.partition, r.offset) for r in alerts)

    first = [("", 1, 0, 5), ("a", 3, 1, 9)]
    assert deliver(0, [("t,a,x", 3, 1, 9), ("t,a,x", 4, 0, 1), ("t,known,x", 1, 0, 2), ("t,,x", 1, 0, 5), ("t", 0, 0, 6)]) == first
    assert deliver(1, [("t,a,x", 1, 0, 7), ("t,,x", 1, 0, 8), ("t,A,x", 2, 0, 9)]) == [first[0], ("A", 2, 0, 9), first[1]]
    assert len(deliver(2, [("t,a,x", 9, 0, 10), ("t,A,x", 9, 0, 11)])) == 3


def test_stream_sessions_merge_hits_exactly_one_gap_apart(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    times = ["00:00", "00:30", "01:10", "03:00"]
    _write_batch(spark, f"{scratch}/topic", [f"2024-01-01 {t}:00,10.0.0.1,A/1" for t in times], 0)
    source = TopicSource(fmt="parquet", path=f"{scratch}/topic")
    sessions = W.session_counts(parsed_topic_stream(spark, source), "ip")
    drain(W.start_window_query(sessions, f"{scratch}/out", f"{scratch}/ck", available_now=True))
    got = spark.read.schema("ip string, session_start timestamp, session_end timestamp, hits bigint").json(f"{scratch}/out")
    rows = sorted((r.session_start.strftime("%H:%M"), r.session_end.strftime("%H:%M"), r.hits) for r in got.collect())
    assert rows == [("00:00", "00:30", 2), ("01:10", "01:10", 1)]


def _topic_table(spark, folder, *files):
    """A topic table stored as a folder of files; each file has ``(payload, offset)`` rows, one second apart."""
    os.makedirs(f"{folder}/topic_records.parquet")
    for rows in files:
        messages = [(None, v, "logs", 0, o, T0 + dt.timedelta(seconds=o), 0) for v, o in rows]
        spark.createDataFrame(messages, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")


def test_clients_of_a_topic_in_several_files_are_announced(spark, scratch):
    from loglake.plans.streams import alert_unknown_clients

    # Made-up messages; 1.1.1.1 is known.
    _topic_table(spark, scratch, [(b"t,1.1.1.1,x", 0), (b"t,2.2.2.2,x", 1)], [(b"t,2.2.2.2,x", 2), (b"t,3.3.3.3,x", 3)])
    spark.createDataFrame([("t", "1.1.1.1", "x")], "timestamp string, ip string, agent string").write.parquet(f"{scratch}/lake_logs.parquet")
    got = alert_unknown_clients(spark, scratch).select("ip", "offset").collect()
    assert sorted(map(tuple, got)) == [("2.2.2.2", 1), ("3.3.3.3", 3)]


def test_retries_are_dropped_from_a_topic_in_several_files_or_none(spark, scratch):
    from loglake.plans.streams import dedupe_retried_messages_stream

    # Made-up messages; the second file repeats a payload of the first.
    _topic_table(spark, f"{scratch}/two", [(b"t,1,x", 0), (b"t,2,x", 1)], [(b"t,1,x", 2), (b"t,3,x", 3)])
    got = dedupe_retried_messages_stream(spark, f"{scratch}/two").select("offset", "ip").collect()
    assert sorted(map(tuple, got)) == [(0, "1"), (1, "2"), (3, "3")]
    _topic_table(spark, f"{scratch}/none")
    assert dedupe_retried_messages_stream(spark, f"{scratch}/none").collect() == []
