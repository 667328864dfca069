"""Command-line entry points of the lake's jobs, for spark-submit or a scheduler.

    python -m loglake.jobs.cli land --lake /lake --servers broker:9092
    python -m loglake.jobs.cli stream-metrics --lake /lake --servers broker:9092
    python -m loglake.jobs.cli batch-metrics --lake /lake
    python -m loglake.jobs.cli compact --lake /lake
    python -m loglake.jobs.cli lake-append --lake /lake --table-format delta
    python -m loglake.jobs.cli clean-append --staged /drops --table /lake/delta
    python -m loglake.jobs.cli land-backlog --lake /lake --topic-path /export --max-offsets 1000000
    python -m loglake.jobs.cli client-alerts --lake /lake --servers broker:9092
    python -m loglake.jobs.cli backfill --table /lake/by_day --from-day 2026-02-23 --to-day 2026-02-25 --servers broker:9092
    python -m loglake.jobs.cli archive --table /lake/by_day --archive /archive --before 2026-02-09
    python -m loglake.jobs.cli anonymise --table /lake/delta --before 2026-02-09

Streaming jobs run until stopped, or drain what is available with ``--once``.
The batch jobs are meant to run every minute; each takes only what it has
not taken before.
"""

from __future__ import annotations

import argparse

from loglake.config import DEFAULT_TOPIC, LakeLayout, TopicSource
from loglake.jobs.batch import write_batch_metrics
from loglake.jobs.filelog import FileLog
from loglake.jobs.maintenance import DEFAULT_TARGET_BYTES, append_new_files, clean_and_append, compact_new_files
from loglake.jobs.retention import LogArchive, anonymise_old_rows, backfill_days
from loglake.session import DELTA_SETTINGS, build_session, work_root
from loglake.sources.landing import landing_catalog, read_landing
from loglake.sources.tables import read_lake_table, read_staged
from loglake.sources.topic import read_topic, read_topic_stream
from loglake.streaming import windowed as W
from loglake.streaming.backlog import start_backlog_landing
from loglake.streaming.dedupe import start_client_alerts
from loglake.streaming.landing import parsed_topic_stream, start_console_preview, start_landing
from loglake.streaming.runner import await_all

STREAM_METRICS = (("ip", "ip"), ("agent", "agent"), ("day", "daily"))


def _source(args) -> TopicSource:
    if args.topic_path:
        return TopicSource(fmt="parquet", topic=args.topic, path=args.topic_path)
    return TopicSource(fmt="kafka", topic=args.topic, bootstrap_servers=args.servers, max_offsets_per_trigger=args.max_offsets)


def land(spark, args) -> None:
    """Run the landing stream (and optionally its console preview)."""
    layout = LakeLayout(args.lake, topic=args.topic)
    parsed = parsed_topic_stream(spark, _source(args))
    queries = [start_landing(parsed, layout.landing, layout.checkpoint("land_logs"), available_now=args.once)]
    if args.preview:
        queries.append(start_console_preview(parsed, available_now=args.once))
    await_all(spark, queries)


def land_backlog(spark, args) -> None:
    """Land all that the topic holds, a limited number of messages at a time."""
    layout = LakeLayout(args.lake, topic=args.topic)
    landed, checkpoint = f"{layout.landing}-backlog", layout.checkpoint("land_backlog")
    await_all(spark, [start_backlog_landing(spark, _source(args), landed, checkpoint, args.max_offsets)])


def client_alerts(spark, args) -> None:
    """Announce client addresses that the log table has never held."""
    layout = LakeLayout(args.lake, topic=args.topic, table_format=args.table_format)
    messages = read_topic_stream(spark, _source(args))

    def known():
        return read_lake_table(spark, layout.lake_table, args.table_format)

    await_all(spark, [start_client_alerts(messages, known, layout.client_alerts, layout.checkpoint("client_alerts"), args.once)])


def stream_metrics(spark, args) -> None:
    """Run the three windowed counts as concurrent streaming queries."""
    layout = LakeLayout(args.lake, topic=args.topic)
    parsed = parsed_topic_stream(spark, _source(args))
    queries = [
        W.start_window_query(
            W.windowed_count(parsed, key, size=args.window, lateness=args.lateness),
            layout.stream_metric(folder),
            layout.checkpoint(f"stream_{folder}"),
            name=f"count_{key}",
            available_now=args.once,
        )
        for key, folder in STREAM_METRICS
    ]
    await_all(spark, queries)


def batch_metrics(spark, args) -> None:
    """Recount the three batch metric tables from the landing table."""
    layout = LakeLayout(args.lake, topic=args.topic)
    write_batch_metrics(read_landing(spark, layout.landing), layout)


def compact(spark, args) -> None:
    """Compact the landing files not compacted before."""
    layout = LakeLayout(args.lake, topic=args.topic)
    rows, files = landing_catalog(spark, layout.landing)
    log = FileLog(spark, layout.checkpoint("consumed_files"))
    summary = compact_new_files(rows, files, log, layout.compacted, "compact", args.target_bytes)
    print(f"compact: batch {summary.batch_id}, {summary.files_taken} files, {summary.rows_written} rows")


def lake_append(spark, args) -> None:
    """Append the landing files not appended before to the log table."""
    layout = LakeLayout(args.lake, topic=args.topic, table_format=args.table_format)
    rows, files = landing_catalog(spark, layout.landing)
    log = FileLog(spark, layout.checkpoint("consumed_files"))
    summary, _ = append_new_files(rows, files, log, layout.lake_table, args.table_format, "lake_append")
    print(f"lake_append: batch {summary.batch_id}, {summary.files_taken} files, {summary.rows_written} rows")


def clean_append(spark, args) -> None:
    """Clean the staged drops and append them to the log table."""
    cleaned = clean_and_append(read_staged(spark, args.staged), args.table, args.table_format)
    print(f"clean_append: {cleaned.count()} rows appended")


def backfill(spark, args) -> None:
    """Replace a range of days in a day-partitioned log table with the topic's messages."""
    backfill_days(read_topic(spark, _source(args)), args.table, args.from_day, args.to_day, args.table_format)


def archive(spark, args) -> None:
    """Move days before a limit from a day-partitioned log table to the archive."""
    files = LogArchive(spark, args.table, args.archive).move_before(args.before)
    print(f"archive: {files} files moved")


def anonymise(spark, args) -> None:
    """Cut the client addresses of old rows to their networks."""
    anonymise_old_rows(spark, args.table, args.before, args.table_format)


JOBS = {
    "land": land,
    "stream-metrics": stream_metrics,
    "batch-metrics": batch_metrics,
    "compact": compact,
    "lake-append": lake_append,
    "clean-append": clean_append,
    "land-backlog": land_backlog,
    "client-alerts": client_alerts,
    "backfill": backfill,
    "archive": archive,
    "anonymise": anonymise,
}


def parser() -> argparse.ArgumentParser:
    """Command-line options shared by the jobs."""
    p = argparse.ArgumentParser(prog="loglake", description="Web access-log lake jobs")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--lake", help="lake root folder")
    p.add_argument("--topic", default=DEFAULT_TOPIC)
    p.add_argument("--servers", help="Kafka bootstrap servers")
    p.add_argument("--topic-path", help="folder of messages in the Kafka column layout (instead of Kafka)")
    p.add_argument("--max-offsets", type=int, help="most messages in one micro-batch (default: all there are)")
    p.add_argument("--once", action="store_true", help="drain available input, then stop")
    p.add_argument("--preview", action="store_true", help="also print each landed batch (10 rows)")
    p.add_argument("--window", default="10 minutes")
    p.add_argument("--lateness", default="10 minutes")
    p.add_argument("--table-format", default="delta", choices=["delta", "parquet"])
    p.add_argument("--target-bytes", type=int, default=DEFAULT_TARGET_BYTES)
    p.add_argument("--staged", help="folder of staged Parquet drops")
    p.add_argument("--table", help="log table path")
    p.add_argument("--from-day", help="first day to replace, yyyy-MM-dd")
    p.add_argument("--to-day", help="last day to replace")
    p.add_argument("--archive", help="archive folder")
    p.add_argument("--before", help="the first day that counts as recent")
    p.add_argument("--master", help="Spark master (spark-submit sets it otherwise)")
    return p


def main(argv: list[str] | None = None) -> None:
    """Run one job in a session configured for the lake."""
    args = parser().parse_args(argv)
    delta = getattr(args, "table_format", None) == "delta"
    spark = build_session(f"loglake-{args.job}", args.master, DELTA_SETTINGS if delta else None)
    work_root(spark)
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()
