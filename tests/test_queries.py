"""Each query on the lake tables against its reference SQL run in DuckDB.

The tables come from TEST_DATA_DIR: the small scale and a copy with NULLs,
repeated rows and repeated keys.
"""

import pytest

from loglake.plans import audit, audit_sql, landing, landing_sql, maintenance, maintenance_sql
from loglake.plans import streams, streams_sql, topic, topic_sql
from loglake.plans.sql_fragments import PARSED_LOGS
from tests.conftest import tables_dir
from tests.reference import compare, duck

CASES = [
    (landing.count_by_ip, landing_sql.COUNT_BY_IP_SQL),
    (landing.count_by_agent, landing_sql.COUNT_BY_AGENT_SQL),
    (landing.count_by_day, landing_sql.COUNT_BY_DAY_SQL),
    (landing.hits_by_ip_and_day, landing_sql.HITS_BY_IP_AND_DAY_SQL),
    (landing.hits_by_ip_and_agent, landing_sql.HITS_BY_IP_AND_AGENT_SQL),
    (landing.top_ips, landing_sql.TOP_IPS_SQL),
    (landing.top_agents_per_day, landing_sql.TOP_AGENTS_PER_DAY_SQL),
    (landing.distinct_ips_per_day, landing_sql.DISTINCT_IPS_PER_DAY_SQL),
    (landing.new_ips_per_day, landing_sql.NEW_IPS_PER_DAY_SQL),
    (landing.ip_cohort_retention, landing_sql.IP_COHORT_RETENTION_SQL),
    (landing.agent_product_counts, landing_sql.AGENT_PRODUCT_COUNTS_SQL),
    (landing.bot_share_by_day, landing_sql.BOT_SHARE_BY_DAY_SQL),
    (landing.subnet_counts, landing_sql.SUBNET_COUNTS_SQL),
    (landing.agents_per_ip, landing_sql.AGENTS_PER_IP_SQL),
    (landing.ip_validity_report, landing_sql.IP_VALIDITY_REPORT_SQL),
    (landing.ip_sessions, landing_sql.IP_SESSIONS_SQL),
    (landing.tumbling_window, landing_sql.TUMBLING_WINDOW_SQL),
    (landing.landing_file_stats, landing_sql.LANDING_FILE_STATS_SQL),
    (landing.derive_event_time, landing_sql.DERIVE_EVENT_TIME_SQL),
    (landing.derive_day, landing_sql.DERIVE_DAY_SQL),
    (landing.encode_log_lines, landing_sql.ENCODE_LOG_LINES_SQL),
    (topic.decode_payload, topic_sql.DECODE_PAYLOAD_SQL),
    (topic.parse_log_lines, topic_sql.PARSE_LOG_LINES_SQL),
    (topic.line_quality_report, topic_sql.LINE_QUALITY_REPORT_SQL),
    (maintenance.quarantine_bad_lines, topic_sql.QUARANTINE_BAD_LINES_SQL),
    (topic.retried_message_groups, topic_sql.RETRIED_MESSAGE_GROUPS_SQL),
    (topic.late_arrival_share, topic_sql.LATE_ARRIVAL_SHARE_SQL),
    (topic.first_last_seen_per_ip, topic_sql.FIRST_LAST_SEEN_PER_IP_SQL),
    (topic.partition_throughput, topic_sql.PARTITION_THROUGHPUT_SQL),
    (topic.hourly_profile, topic_sql.HOURLY_PROFILE_SQL),
    (topic.peak_minute_per_day, topic_sql.PEAK_MINUTE_PER_DAY_SQL),
    (topic.traffic_spikes, topic_sql.TRAFFIC_SPIKES_SQL),
    (topic.approx_top_agents, topic_sql.APPROX_TOP_AGENTS_SQL),
    (audit.checkpoint_offset_gaps, audit_sql.CHECKPOINT_OFFSET_GAPS_SQL),
    (audit.consumer_lag, audit_sql.CONSUMER_LAG_SQL),
    (audit.uncommitted_batches, audit_sql.UNCOMMITTED_BATCHES_SQL),
    (audit.consume_new_files, audit_sql.CONSUME_NEW_FILES_SQL),
    (maintenance.batch_metrics, maintenance_sql.BATCH_METRICS_SQL),
    (maintenance.compact_files, maintenance_sql.COMPACT_FILES_SQL),
    (maintenance.compact_landing, maintenance_sql.COMPACT_LANDING_SQL),
    (maintenance.day_partitioned_landing, maintenance_sql.DAY_PARTITIONED_LANDING_SQL),
    (maintenance.publish_log_lines, maintenance_sql.PUBLISH_LOG_LINES_SQL),
    (maintenance.sink_json_overwrite, maintenance_sql.SINK_JSON_OVERWRITE_SQL),
    (maintenance.reconcile_landing_lake, maintenance_sql.RECONCILE_LANDING_LAKE_SQL),
    (maintenance.scan_staged_parquet, maintenance_sql.SCAN_STAGED_PARQUET_SQL),
    (maintenance.scan_lake_table, maintenance_sql.SCAN_LAKE_TABLE_SQL),
    (maintenance.drop_incomplete, maintenance_sql.DROP_INCOMPLETE_SQL),
    (maintenance.drop_duplicates, maintenance_sql.DROP_DUPLICATES_SQL),
    (maintenance.preview_rows, maintenance_sql.PREVIEW_ROWS_SQL),
    (streams.source_line_stream, streams_sql.SOURCE_LINE_STREAM_SQL),
    (streams.alert_unknown_clients, streams_sql.ALERT_UNKNOWN_CLIENTS_SQL),
    (topic.peak_request_rate_by_ip, topic_sql.PEAK_REQUEST_RATE_BY_IP_SQL),
    (topic.browser_share_by_day, topic_sql.BROWSER_SHARE_BY_DAY_SQL),
    (maintenance.recover_unreadable_times, topic_sql.RECOVER_UNREADABLE_TIMES_SQL),
    (streams.serve_combined_metrics, streams_sql.SERVE_COMBINED_METRICS_SQL),
    (streams.stream_counts_by_ip, streams_sql.STREAM_COUNTS_BY_IP_SQL),
    (streams.stream_counts_by_agent, streams_sql.STREAM_COUNTS_BY_AGENT_SQL),
    (streams.stream_counts_by_day, streams_sql.STREAM_COUNTS_BY_DAY_SQL),
    (streams.stream_metrics_fan_out, streams_sql.STREAM_METRICS_FAN_OUT_SQL),
    (streams.sliding_window_counts_by_ip, streams_sql.SLIDING_WINDOW_COUNTS_BY_IP_SQL),
    (streams.daily_stream_counts, streams_sql.DAILY_STREAM_COUNTS_SQL),
    (streams.top_ips_per_window_stream, streams_sql.TOP_IPS_PER_WINDOW_STREAM_SQL),
    (streams.land_raw_logs, streams_sql.LAND_RAW_LOGS_SQL),
    (streams.sink_json_stream, streams_sql.SINK_JSON_STREAM_SQL),
    (streams.batch_stream_reconcile, streams_sql.BATCH_STREAM_RECONCILE_SQL),
    (streams.dedupe_retried_messages_stream, streams_sql.DEDUPE_RETRIED_MESSAGES_STREAM_SQL),
    (landing.hot_address_share, landing_sql.HOT_ADDRESS_SHARE_SQL),
    (landing.agent_case_variants, landing_sql.AGENT_CASE_VARIANTS_SQL),
    (landing.landing_freshness, landing_sql.LANDING_FRESHNESS_SQL),
    (streams.ip_session_stream, streams_sql.IP_SESSION_STREAM_SQL),
    (streams.sink_console_preview, streams_sql.SINK_CONSOLE_PREVIEW_SQL),
]

DATASETS = ["sf0.001", "odd"]
_DUCK = {}


def _con(name):
    if name not in _DUCK:
        _DUCK[name] = duck(tables_dir(name))
    return _DUCK[name]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, dataset, query, sql):
    extra, missing = compare(query(spark, tables_dir(dataset)), _con(dataset), sql)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_ip_estimates_within_five_percent(spark, dataset):
    got = {r.day: (r.rows, r.distinct_ips_estimate) for r in landing.approx_distinct_ips_per_day(spark, tables_dir(dataset)).collect()}
    exact = {r.day: (r.rows, r.distinct_ips) for r in landing.distinct_ips_per_day(spark, tables_dir(dataset)).collect()}
    assert set(got) == set(exact)
    for day, (rows, estimate) in got.items():
        assert rows == exact[day][0]
        assert abs(estimate - exact[day][1]) <= 0.05 * exact[day][1]


@pytest.mark.parametrize("dataset", DATASETS)
def test_lag_quantiles_within_rank_error(spark, dataset):
    lags = {}
    sql = (
        f"SELECT strftime(timezone('UTC', bt), '%Y-%m-%d') AS day, "
        f"(epoch_us(timezone('UTC', bt)) - epoch_us(et)) / 1e6 AS lag FROM {PARSED_LOGS} "
        "WHERE et IS NOT NULL"
    )
    for day, lag in _con(dataset).execute(sql).fetchall():
        lags.setdefault(day, []).append(lag)
    rows = topic.arrival_lag_quantiles(spark, tables_dir(dataset)).collect()
    assert {r.day for r in rows} == set(lags)
    for r in rows:
        values = lags[r.day]
        n = len(values)
        assert r.messages == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_bin_plan_covers_each_committed_file_once(spark, dataset):
    plan = maintenance.compaction_bin_plan(spark, tables_dir(dataset), target_bytes=64 * 1024).collect()
    committed = _con(dataset).execute("SELECT file_name FROM landing_files WHERE committed").fetchall()
    assert sorted(r.file_name for r in plan) == sorted(f for (f,) in committed)
    bins = sorted({r.bin for r in plan})
    for b in bins[:-1]:
        total = next(r.bin_bytes for r in plan if r.bin == b)
        assert total >= 64 * 1024


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_backlog_lands_every_message(spark, dataset):
    landed = streams.land_topic_backlog(spark, tables_dir(dataset))
    extra, missing = compare(landed.drop("batch_id"), duck(tables_dir(dataset)), streams_sql.LAND_TOPIC_BACKLOG_SQL)
    assert not extra and not missing
    sizes = [r["count"] for r in landed.groupBy("batch_id").count().collect()]
    n_partitions = landed.select("partition").distinct().count()
    assert len(sizes) >= 10 and max(sizes) <= -(-sum(sizes) // 10) + n_partitions
