"""Reference SQL (DuckDB) for the topic queries, one per query."""

from __future__ import annotations

from loglake.plans.sql_fragments import PARSED_LOGS, decoded, field

_ARRIVAL_DAY = "strftime(timezone('UTC', bt), '%Y-%m-%d')"
_TIMED = f"(SELECT * FROM {PARSED_LOGS} WHERE et IS NOT NULL)"
_LAG_S = "(epoch_us(timezone('UTC', bt)) - epoch_us(et)) / 1e6"

DECODE_PAYLOAD_SQL = f'SELECT topic, "partition", "offset", {decoded("value")} AS value FROM topic_records'

PARSE_LOG_LINES_SQL = (
    f'SELECT topic, "partition", "offset", {field("value", 0)} AS "timestamp", {field("value", 1)} AS ip, '
    f'{field("value", 2)} AS agent FROM topic_records'
)

_COMMAS = "(length(CAST(value AS VARCHAR)) - length(replace(CAST(value AS VARCHAR), ',', '')))"

LINE_QUALITY_REPORT_SQL = (
    f"SELECT {_ARRIVAL_DAY} AS day, count(*) AS messages, "
    f"count(*) FILTER (WHERE value IS NULL) AS null_payload, "
    f"count(*) FILTER (WHERE octet_length(value) = 0) AS empty_line, "
    f"count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS bad_utf8, "
    f"count(*) FILTER (WHERE octet_length(value) > 0 AND {_COMMAS} < 2) AS too_few_fields, "
    f"count(*) FILTER (WHERE {_COMMAS} > 2) AS too_many_fields, "
    f"count(*) FILTER (WHERE value IS NOT NULL AND et IS NULL) AS bad_time "
    f"FROM {PARSED_LOGS} GROUP BY 1"
)

QUARANTINE_BAD_LINES_SQL = (
    f"SELECT \"partition\", \"offset\", CASE WHEN reason IS NULL THEN 'good' ELSE 'quarantined' END AS status, "
    f"reason, ts_text AS \"timestamp\", ip, agent FROM (SELECT *, CASE WHEN value IS NULL THEN 'null_payload' "
    f"WHEN try(decode(value)) IS NULL THEN 'bad_utf8' WHEN {_COMMAS} <> 2 THEN 'field_count' "
    f"WHEN et IS NULL THEN 'bad_time' END AS reason FROM {PARSED_LOGS})"
)

RETRIED_MESSAGE_GROUPS_SQL = (
    f'SELECT "partition", {decoded("value")} AS value, count(*) AS copies, min("offset") AS first_offset, '
    f'max("offset") AS last_offset, CAST(epoch_ms(max("timestamp")) - epoch_ms(min("timestamp")) AS BIGINT) '
    f"AS span_ms FROM topic_records WHERE topic = 'logs' AND value IS NOT NULL AND octet_length(value) > 0 "
    f'GROUP BY "partition", value HAVING count(*) >= 2'
)

LATE_ARRIVAL_SHARE_SQL = (
    f"SELECT {_ARRIVAL_DAY} AS day, count(*) AS timed, count(*) FILTER (WHERE {_LAG_S} > 600) AS late, "
    f"late / timed AS late_share FROM {_TIMED} GROUP BY 1"
)

FIRST_LAST_SEEN_PER_IP_SQL = (
    f"SELECT ip, min(et) AS first_seen, max(et) AS last_seen, count(*) AS hits FROM {_TIMED} "
    f"WHERE ip IS NOT NULL GROUP BY ip"
)

PARTITION_THROUGHPUT_SQL = (
    "SELECT topic, \"partition\", date_trunc('hour', timezone('UTC', \"timestamp\")) AS hour_start, "
    "count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS payload_bytes, "
    "count(\"key\") AS keyed FROM topic_records GROUP BY ALL"
)

HOURLY_PROFILE_SQL = (
    f"SELECT CAST(hour(et) AS INTEGER) AS hour, count(*) AS messages, count(DISTINCT CAST(et AS DATE)) AS days "
    f"FROM {_TIMED} GROUP BY 1"
)

PEAK_MINUTE_PER_DAY_SQL = (
    f"WITH m AS (SELECT strftime(et, '%Y-%m-%d') AS day, date_trunc('minute', et) AS minute_start, "
    f"count(*) AS messages FROM {_TIMED} GROUP BY ALL) "
    f"SELECT day, minute_start, messages, day_messages FROM (SELECT *, "
    f"CAST(sum(messages) OVER (PARTITION BY day) AS BIGINT) AS day_messages, "
    f"row_number() OVER (PARTITION BY day ORDER BY messages DESC, minute_start) AS rn FROM m) WHERE rn = 1"
)

TRAFFIC_SPIKES_SQL = (
    f"WITH w AS (SELECT time_bucket(INTERVAL 10 MINUTE, et) AS window_start, count(*) AS \"count\" "
    f"FROM {_TIMED} GROUP BY 1), d AS (SELECT *, sum(\"count\") OVER (PARTITION BY CAST(window_start AS DATE)) "
    f"/ 144.0 AS day_mean FROM w) SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, "
    f"\"count\", CAST(day_mean AS DOUBLE) AS day_mean FROM d WHERE \"count\" >= 10 AND \"count\" >= 3 * day_mean"
)

APPROX_TOP_AGENTS_SQL = (
    f'SELECT agent, count(*) AS approx_count FROM {PARSED_LOGS} WHERE agent IS NOT NULL '
    f'GROUP BY agent ORDER BY approx_count DESC, agent LIMIT 10'
)


PEAK_REQUEST_RATE_BY_IP_SQL = (
    "WITH r AS (SELECT ip, et, count(*) OVER (PARTITION BY ip ORDER BY et "
    f"RANGE BETWEEN INTERVAL 59999999 MICROSECOND PRECEDING AND CURRENT ROW) AS rate FROM {_TIMED} WHERE ip IS NOT NULL) "
    "SELECT ip, count(*) AS hits, max(rate) AS peak_hits, "
    "make_timestamp(-max({'r': rate, 'e': -epoch_us(et)}).e) AS peak_at FROM r GROUP BY ip"
)

_WHOLE_AGENT = f"regexp_extract({decoded('value')}, '^[^,]*,[^,]*,(.*)$', 1, 's')"

BROWSER_SHARE_BY_DAY_SQL = (
    f"WITH a AS (SELECT strftime(et, '%Y-%m-%d') AS day, lower({_WHOLE_AGENT}) AS agent FROM {_TIMED}), "
    "b AS (SELECT day, CASE WHEN contains(agent, 'edg/') OR contains(agent, 'edge/') THEN 'Edge' "
    "WHEN contains(agent, 'chrome/') THEN 'Chrome' WHEN contains(agent, 'firefox/') THEN 'Firefox' "
    "WHEN contains(agent, 'safari/') THEN 'Safari' ELSE 'other' END AS browser FROM a), "
    "c AS (SELECT day, browser, count(*) AS hits FROM b GROUP BY day, browser) "
    "SELECT day, browser, hits, hits / sum(hits) OVER (PARTITION BY day) AS share FROM c"
)

_BAD_TIMES = (
    f"(SELECT *, trim(ts_text, ' \t\n\r\f\v') AS t FROM ({QUARANTINE_BAD_LINES_SQL.replace('ts_text AS', 'ts_text, ts_text AS')}) "
    "WHERE reason = 'bad_time')"
)

RECOVER_UNREADABLE_TIMES_SQL = (
    "WITH r AS (SELECT \"partition\", \"offset\", ip, agent, CASE "
    "WHEN regexp_full_match(t, '\\d{10}') THEN make_timestamp(CAST(t AS BIGINT) * 1000000) "
    "WHEN regexp_full_match(t, '\\d{2}/[A-Za-z]{3}/\\d{4}:\\d{2}:\\d{2}:\\d{2} [+-](0\\d|1[0-7])[0-5]\\d') "
    "THEN timezone('UTC', try_strptime(t, '%d/%b/%Y:%H:%M:%S %z')::TIMESTAMPTZ) "
    "WHEN regexp_full_match(t, '\\d{2}\\.\\d{2}\\.\\d{4} \\d{2}:\\d{2}:\\d{2}') THEN try_strptime(t, '%d.%m.%Y %H:%M:%S') "
    f"END AS et FROM {_BAD_TIMES}) "
    "SELECT \"partition\", \"offset\", CASE WHEN et IS NULL THEN 'quarantined' ELSE 'recovered' END AS status, "
    "et AS event_time, ip, agent FROM r"
)
