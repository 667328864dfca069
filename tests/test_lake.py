"""Table sinks and file-consuming jobs on small made-up landing tables."""

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglake.config import LakeLayout
from loglake.jobs.batch import metric_counts, read_batch_metrics, read_incremental_metrics
from loglake.jobs.batch import update_metrics_incrementally, write_batch_metrics
from loglake.jobs.filelog import FileLog
from loglake.jobs.maintenance import append_missing_rows, append_new_files, clean_and_append, compact_new_files
from loglake.jobs.retention import LogArchive, anonymise_old_rows
from loglake.operators.lake import distinct_rows
from loglake.schemas import DATED_SCHEMA, RECORD_SCHEMA
from loglake.sinks.lake import SchemaMismatch, append_to_table, replace_days, replace_table_contents
from loglake.sinks.lines import publish_lines
from loglake.sources.landing import read_landing, read_landing_inferred
from loglake.sources.tables import read_lake_table

REC = "timestamp string, ip string, agent string"
FILES = "file_name string, batch_id bigint, modified_at timestamp, size_bytes bigint, committed boolean"
T0 = dt.datetime(2026, 2, 2)


def _landing(spark, n_batches=4, files_per_batch=3, rows_per_file=5):
    files, rows = [], []
    for b in range(n_batches):
        for f in range(files_per_batch):
            name = f"part-{b}-{f}.json"
            committed = not (b == 1 and f == 2)
            files.append((name, b, T0 + dt.timedelta(minutes=10 * b + f), 100 + f, committed))
            for i in range(rows_per_file):
                rows.append((f"2026-02-0{2 + b} 0{i}:00:00", f"10.0.{b}.{i % 2}", None if i == 3 else "A/1", name))
    return (
        spark.createDataFrame(files, FILES),
        spark.createDataFrame(rows, REC + ", file_name string"),
    )


def _rows(df):
    return Counter(tuple(r) for r in df.select("timestamp", "ip", "agent").collect())


def test_append_creates_table_and_refuses_other_schema(spark, scratch):
    path = f"{scratch}/delta"
    first = spark.createDataFrame([("t", "", None)], REC)
    append_to_table(first, path, "parquet")
    append_to_table(first, path, "parquet")
    assert read_lake_table(spark, path, "parquet").count() == 2
    wrong = spark.createDataFrame([("t", "x", 1)], "timestamp string, ip string, agent int")
    with pytest.raises(SchemaMismatch):
        append_to_table(wrong, path, "parquet")
    assert read_lake_table(spark, path, "parquet").count() == 2


def test_table_format_is_explicit_and_missing_table_names_path(spark, scratch):
    with pytest.raises(ValueError):
        read_lake_table(spark, scratch, "csv")
    with pytest.raises(FileNotFoundError, match="nothing-here"):
        read_lake_table(spark, f"{scratch}/nothing-here", "parquet")


def test_replace_table_contents_dedupes_in_place(spark, scratch):
    path = f"{scratch}/delta"
    rows = [("t", None, "a"), ("t", None, "a"), ("T", None, "a")]
    append_to_table(spark.createDataFrame(rows, REC), path, "parquet")
    for _ in range(2):
        replace_table_contents(distinct_rows(read_lake_table(spark, path, "parquet")), path, "parquet")
    assert _rows(read_lake_table(spark, path, "parquet")) == Counter([("t", None, "a"), ("T", None, "a")])


def test_compaction_runs_take_only_new_files(spark, scratch):
    files, rows = _landing(spark)
    log = FileLog(spark, f"{scratch}/log")
    early = files.where(F.col("batch_id") < 2)
    s1 = compact_new_files(rows, early, log, f"{scratch}/merged", target_bytes=10_000)
    s2 = compact_new_files(rows, early, log, f"{scratch}/merged", target_bytes=10_000)
    s3 = compact_new_files(rows, files, log, f"{scratch}/merged", target_bytes=10_000)
    assert (s1.files_taken, s2.files_taken, s3.files_taken) == (5, 0, 6)
    assert (s1.rows_written, s2.rows_written, s3.rows_written) == (25, 0, 30)
    merged = spark.read.schema(RECORD_SCHEMA).json(f"{scratch}/merged")
    committed = rows.join(files.where("committed").select("file_name"), "file_name", "left_semi")
    assert _rows(merged) == _rows(committed)
    assert len(glob.glob(f"{scratch}/merged/batch=0/part-*")) == 1


def test_lake_append_uses_the_log_and_appends_once(spark, scratch):
    files, rows = _landing(spark)
    ts = dt.datetime(2026, 2, 3)
    base = spark.createDataFrame(
        [("lake_append", 0, "part-0-0.json", ts, ts)],
        "query_name string, batch_id bigint, file_name string, file_modified timestamp, consumed_at timestamp",
    )
    log = FileLog(spark, f"{scratch}/log", base=base)
    first, appended = append_new_files(rows, files, log, f"{scratch}/delta", "parquet")
    again, _ = append_new_files(rows, files, log, f"{scratch}/delta", "parquet")
    assert (first.files_taken, first.rows_written, again.files_taken) == (10, 50, 0)
    assert read_lake_table(spark, f"{scratch}/delta", "parquet").count() == 50


def test_insert_only_merge_and_cleaning(spark, scratch):
    path = f"{scratch}/delta"
    append_to_table(spark.createDataFrame([("t", None, "a")], REC), path, "parquet")
    landing = spark.createDataFrame([("t", None, "a"), ("u", "1", "b"), ("u", "1", "b")], REC)
    added = append_missing_rows(landing, read_lake_table(spark, path, "parquet"), path, "parquet")
    assert _rows(added) == Counter([("u", "1", "b")])
    again = append_missing_rows(landing, read_lake_table(spark, path, "parquet"), path, "parquet")
    assert again.count() == 0
    staged = spark.createDataFrame([("x", "", "a"), ("x", "", "a"), (None, "1", "b")], REC)
    assert _rows(clean_and_append(staged, path, "parquet")) == Counter([("x", "", "a")])


def test_incremental_metrics_equal_a_full_recount(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    files, rows = _landing(spark)
    committed = rows.join(files.where("committed").select("file_name"), "file_name", "left_semi")
    want = Counter(tuple(r) for r in metric_counts(committed).collect())
    for split in (0, 2, 4):
        log = FileLog(spark, f"{scratch}/log{split}")
        for visible in (files.where(F.col("batch_id") < split), files):
            update_metrics_incrementally(rows, visible, log, f"{scratch}/counts{split}")
        got = Counter(tuple(r) for r in read_incremental_metrics(spark, log, f"{scratch}/counts{split}").collect())
        assert got == want


def test_batch_metrics_write_three_tables_and_handle_empty_input(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = spark.createDataFrame([("2026-02-02 00:00:00", None, "A"), ("bad", "1", "A")], REC)
    layout = LakeLayout(f"{scratch}/lake")
    write_batch_metrics(rows, layout)
    got = Counter(tuple(r) for r in read_batch_metrics(spark, layout).collect())
    assert got == Counter(
        [("ip", None, 1), ("ip", "1", 1), ("agent", "A", 2), ("day", "2026-02-02", 1), ("day", None, 1)]
    )
    assert os.path.isdir(layout.batch_metric("daily"))
    write_batch_metrics(spark.createDataFrame([], REC), layout)
    assert read_batch_metrics(spark, layout).count() == 0


def test_landing_readers_on_empty_directories(spark, scratch):
    assert read_landing(spark, f"{scratch}/none").count() == 0
    empty = read_landing_inferred(spark, f"{scratch}/none")
    assert empty.columns == ["agent", "ip", "timestamp"] and empty.count() == 0


def test_text_lines_round_trip(spark, scratch):
    rows = spark.createDataFrame([("t", None, "a, b"), (None, None, None), ("u", "1", "a\r")], REC)
    publish_lines(rows, "text", path=f"{scratch}/lines")
    lines = spark.read.text(f"{scratch}/lines", lineSep="\n").collect()
    assert sorted(r.value for r in lines) == [",,", "t,,a, b", "u,1,a\r"]
    with pytest.raises(Exception, match="line feed"):
        publish_lines(spark.createDataFrame([("t", "1", "a\nb")], REC), "text", path=f"{scratch}/broken")
    with pytest.raises(ValueError):
        publish_lines(rows, "socket", path=f"{scratch}/x")


def test_land_text_lines_then_compact_incrementally(spark, scratch):
    from loglake.config import TopicSource
    from loglake.sources.landing import landing_catalog
    from loglake.streaming.landing import parsed_topic_stream, start_landing
    from loglake.streaming.runner import drain

    # Made-up log lines, written as eight line files.
    lines = [f"2024-01-01 00:00:{i % 60:02d},10.0.0.{i % 9},A/{i % 4}" for i in range(800)]
    for k in range(8):
        spark.createDataFrame([(x,) for x in lines[k::8]], "value string").coalesce(1).write.text(f"{scratch}/in/f{k}")
    source = TopicSource(fmt="text", path=f"{scratch}/in/*", max_files_per_trigger=2)
    landing, ckpt = f"{scratch}/logs", f"{scratch}/_checkpoints/land"
    log = FileLog(spark, f"{scratch}/_checkpoints/consumed")

    def run():
        drain(start_landing(parsed_topic_stream(spark, source), landing, ckpt, available_now=True))
        rows, files = landing_catalog(spark, landing)
        return files.count(), compact_new_files(rows, files, log, f"{scratch}/merged", target_bytes=1 << 30)

    files_1, first = run()
    _, again = run()
    spark.createDataFrame([(x,) for x in lines[:100]], "value string").coalesce(1).write.text(f"{scratch}/in/f8")
    files_3, third = run()
    assert first.rows_written == 800 and again.files_taken == 0 and third.rows_written == 100
    assert files_1 > 1 and third.files_taken == files_3 - files_1
    merged = spark.read.schema(RECORD_SCHEMA).json(f"{scratch}/merged")
    assert merged.count() == 900
    assert len(glob.glob(f"{scratch}/merged/batch=*/part-*")) == 2


def test_landing_reader_honours_the_sink_manifest(spark, scratch):
    from loglake.sources.landing import landing_catalog
    from loglake.streaming.runner import drain

    # Made-up landing rows: two committed through a streaming sink, one left
    # behind by a batch writer outside the sink's manifest.
    spark.createDataFrame([("t1", "1", "a"), ("t2", None, "")], REC).write.parquet(f"{scratch}/src")
    stream = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{scratch}/src")
    drain(
        stream.writeStream.format("json").option("path", f"{scratch}/logs")
        .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    )
    spark.createDataFrame([("orphan", "9", "z")], REC).write.mode("append").json(f"{scratch}/logs")
    assert _rows(read_landing(spark, f"{scratch}/logs")) == Counter([("t1", "1", "a"), ("t2", None, "")])
    rows, files = landing_catalog(spark, f"{scratch}/logs")
    assert rows.count() == 2 and files.where(F.col("file_name").contains("part-")).count() == files.count()
    inferred = read_landing_inferred(spark, f"{scratch}/logs")
    assert inferred.columns == ["agent", "ip", "timestamp"] and inferred.count() == 2


def test_a_run_opens_only_new_landing_files(spark, scratch):
    from loglake.sources.landing import landing_catalog, rows_of_files

    for i in range(10):
        os.makedirs(f"{scratch}/landing", exist_ok=True)
        with open(f"{scratch}/landing/part-{i}.json", "w") as f:
            f.write('{"timestamp": "2026-02-02", "ip": "10.0.0.%d", "agent": "A/1"}\n' % i)
        os.utime(f"{scratch}/landing/part-{i}.json", (1_770_000_000 + i, 1_770_000_000 + i))
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # one scan task for each file
    try:
        rows, files = landing_catalog(spark, f"{scratch}/landing")
        assert files.count() == 10 and rows.rdd.getNumPartitions() == 10
        new = rows_of_files(rows, files.where("file_name = 'part-9.json'"))
        assert [r.ip for r in new.collect()] == ["10.0.0.9"]
        assert new.rdd.getNumPartitions() == 1
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)


def test_small_files_fill_bins_to_the_target(spark):
    from loglake.operators.files import compaction_bin_plan

    sizes = [60] * 10 + [250] + [60] * 3
    rows = [(f"f{i:02}", 0, T0 + dt.timedelta(hours=9 * i), n, True) for i, n in enumerate(sizes)]
    bins = {}
    for r in compaction_bin_plan(spark.createDataFrame(rows, FILES), 100).collect():
        bins.setdefault(r.bin, []).append(r.size_bytes)
    assert sum(map(len, bins.values())) == len(sizes) and sorted(bins) == list(range(len(bins)))
    assert all(sum(bins[b]) >= 100 for b in sorted(bins)[:-1]) and [250] in bins.values()


def _dated_table(spark, path, days):
    rows = [(f"{day} 00:00:0{i}" if day else "?", "10.1.2.3", "a", day) for day in days for i in range(3)]
    spark.createDataFrame(rows, DATED_SCHEMA).write.partitionBy("day").parquet(path)


def _dated_rows(df):
    return sorted(map(str, map(tuple, df.select("timestamp", "ip", "agent", "day").collect())))


def test_replacing_days_leaves_other_days_alone(spark, scratch):
    path = f"{scratch}/table"
    _dated_table(spark, path, ["2026-02-01", "2026-02-02", "2026-02-03", "2026-02-04", None])
    new = spark.createDataFrame([("2026-02-02 09:00", "x", None, "2026-02-02")] * 2, DATED_SCHEMA)

    def files():
        return {f for f in glob.glob(f"{path}/*/*.parquet") if "day=2026-02-02" not in f and "day=2026-02-03" not in f}

    before, table = files(), spark.read.schema(DATED_SCHEMA).parquet(path)
    kept = _dated_rows(table.where("day is null or day not between '2026-02-02' and '2026-02-03'"))
    for _ in range(2):
        replace_days(new, path, "2026-02-02", "2026-02-03", "parquet")
        assert files() == before
        assert _dated_rows(spark.read.schema(DATED_SCHEMA).parquet(path)) == sorted(kept + _dated_rows(new))


@pytest.mark.parametrize("stop", ["_record", "empty_moved_days"])
def test_a_stopped_archive_run_is_repeated_without_loss(spark, scratch, monkeypatch, stop):
    path = f"{scratch}/live"
    _dated_table(spark, path, ["2026-02-01", "2026-02-02", "2026-02-03", "2026-02-04", None])
    archive = LogArchive(spark, path, f"{scratch}/archive")
    everything = _dated_rows(archive.live())

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(LogArchive, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            archive.move_before("2026-02-04")
        assert sorted(_dated_rows(archive.live()) + _dated_rows(archive.archived())) == everything
    # A row arrives for a day that is being archived, and the next run has another limit.
    late = spark.createDataFrame([("2026-02-01 23:00", "late", "a", "2026-02-01")], DATED_SCHEMA)
    late.write.mode("append").partitionBy("day").parquet(path)
    everything = sorted(everything + _dated_rows(late))
    archive.move_before("2026-02-03")
    assert sorted(_dated_rows(archive.live()) + _dated_rows(archive.archived())) == everything
    assert archive.live().where("day < '2026-02-03'").count() == 0
    assert spark.read.schema(DATED_SCHEMA).parquet(path).where("day < '2026-02-03'").count() == 0
    archived = _dated_rows(archive.archived())
    assert archive.move_before("2026-02-03") == 0
    assert _dated_rows(archive.archived()) == archived
    assert archive.move_before("2026-02-05") > 0
    assert len(_dated_rows(archive.live())) == 3
    assert sorted(_dated_rows(archive.live()) + _dated_rows(archive.archived())) == everything


def test_old_addresses_are_cut_once(spark, scratch):
    path = f"{scratch}/table"
    rows = [("2026-02-01", "10.1.2.3", "a"), ("2026-02-09", "10.1.2.3", "a"), ("?", "2001:DB8::7", None), (None, "-", "a")]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(path)
    expected = [("2026-02-01", "10.1.2.0", "a"), rows[1], ("?", "2001:db8:0::", None), (None, None, "a")]
    for _ in range(2):
        anonymise_old_rows(spark, path, "2026-02-09", "parquet")
        assert sorted(map(str, map(tuple, spark.read.parquet(path).collect()))) == sorted(map(str, expected))


def test_rows_are_counted_even_if_the_append_is_skipped(spark, scratch, monkeypatch):
    """A transactional table skips an append that it has committed before."""
    files, rows = _landing(spark)
    monkeypatch.setattr("loglake.jobs.maintenance.append_to_table", lambda *_, **__: None)
    summary, appended = append_new_files(rows, files, FileLog(spark, f"{scratch}/log"), f"{scratch}/table", "parquet")
    assert summary.rows_written == appended.count() > 0


def test_only_an_absent_table_is_reported_as_missing(spark, scratch):
    with pytest.raises(FileNotFoundError, match="no parquet table"):
        read_lake_table(spark, f"{scratch}/none", "parquet")
    spark.createDataFrame([(1,)], "other int").write.parquet(f"{scratch}/other")
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        read_lake_table(spark, f"{scratch}/other", "parquet")
