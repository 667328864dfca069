"""Reference SQL (DuckDB) for the streaming queries.

Each states the result for the whole topic arriving as one micro-batch:
windows are written when their end is at or before the greatest event time
minus 10 minutes.
"""

from __future__ import annotations

from loglake.plans.landing_sql import BATCH_COUNTS_SQL
from loglake.plans.sql_fragments import PARSED_LOGS, closed_windows, field

SOURCE_LINE_STREAM_SQL = (
    "SELECT \"key\", value, topic, \"partition\", \"offset\", timezone('UTC', \"timestamp\") AS \"timestamp\", "
    "timestampType FROM topic_records WHERE topic = 'logs'"
)

STREAM_COUNTS_BY_IP_SQL = f'SELECT window_start, window_end, k AS ip, "count" FROM {closed_windows("ip")}'

STREAM_COUNTS_BY_AGENT_SQL = f'SELECT window_start, window_end, k AS agent, "count" FROM {closed_windows("agent")}'

_EVENT_DAY = "strftime(et, '%Y-%m-%d')"

STREAM_COUNTS_BY_DAY_SQL = f'SELECT window_start, window_end, k AS day, "count" FROM {closed_windows(_EVENT_DAY)}'

STREAM_METRICS_FAN_OUT_SQL = (
    f"SELECT 'ip' AS metric, window_start, window_end, ip AS value, \"count\" FROM ({STREAM_COUNTS_BY_IP_SQL}) "
    f"UNION ALL SELECT 'agent', window_start, window_end, agent, \"count\" FROM ({STREAM_COUNTS_BY_AGENT_SQL}) "
    f"UNION ALL SELECT 'day', window_start, window_end, day, \"count\" FROM ({STREAM_COUNTS_BY_DAY_SQL})"
)

SLIDING_WINDOW_COUNTS_BY_IP_SQL = (
    f'SELECT window_start, window_end, k AS ip, "count" FROM {closed_windows("ip", 10, 5)}'
)

DAILY_STREAM_COUNTS_SQL = f'SELECT window_start, window_end, "count" FROM {closed_windows(None, 1440)}'

TOP_IPS_PER_WINDOW_STREAM_SQL = (
    f"SELECT window_start, window_end, rank, ip, \"count\" FROM (SELECT *, CAST(row_number() OVER "
    f"(PARTITION BY window_start ORDER BY \"count\" DESC, ip) AS INTEGER) AS rank FROM "
    f"({STREAM_COUNTS_BY_IP_SQL}) WHERE ip IS NOT NULL) WHERE rank <= 3"
)

LAND_RAW_LOGS_SQL = (
    f'SELECT {field("value", 0)} AS "timestamp", {field("value", 1)} AS ip, {field("value", 2)} AS agent '
    "FROM topic_records WHERE topic = 'logs'"
)

SINK_JSON_STREAM_SQL = 'SELECT "timestamp", ip, agent FROM landing_rows'

BATCH_STREAM_RECONCILE_SQL = (
    f"WITH b AS (SELECT ip, count(*) AS batch_count FROM {PARSED_LOGS} GROUP BY ip), "
    f"s AS (SELECT ip, sum(\"count\") AS sc FROM ({STREAM_COUNTS_BY_IP_SQL}) GROUP BY ip) "
    f"SELECT b.ip, batch_count, CAST(coalesce(sc, 0) AS BIGINT) AS stream_count, "
    f"CAST(batch_count - coalesce(sc, 0) AS BIGINT) AS not_streamed FROM b LEFT JOIN s ON b.ip IS NOT DISTINCT FROM s.ip"
)

DEDUPE_RETRIED_MESSAGES_STREAM_SQL = (
    f"SELECT \"partition\", \"offset\", {field('value', 0)} AS \"timestamp\", {field('value', 1)} AS ip, "
    f"{field('value', 2)} AS agent FROM (SELECT *, row_number() OVER (PARTITION BY value "
    f"ORDER BY \"timestamp\", \"partition\", \"offset\") AS rn FROM topic_records WHERE topic = 'logs') WHERE rn = 1"
)

IP_SESSION_STREAM_SQL = (
    f"WITH t AS (SELECT ip, et FROM {PARSED_LOGS} WHERE et IS NOT NULL), "
    f"g AS (SELECT ip, et, CASE WHEN epoch_us(et) - epoch_us(lag(et) OVER (PARTITION BY ip ORDER BY et)) "
    f"> 1800000000 THEN 1 ELSE 0 END AS nw FROM t), "
    f"s AS (SELECT ip, et, sum(nw) OVER (PARTITION BY ip ORDER BY et ROWS UNBOUNDED PRECEDING) AS sid FROM g), "
    f"x AS (SELECT ip, min(et) AS session_start, max(et) AS session_end, count(*) AS hits FROM s GROUP BY ip, sid) "
    f"SELECT * FROM x WHERE session_end + INTERVAL 30 MINUTE <= (SELECT max(et) FROM t) - INTERVAL 10 MINUTE"
)

SINK_CONSOLE_PREVIEW_SQL = (
    "SELECT CAST(0 AS BIGINT) AS batch_id, count(*) AS rows_read, least(CAST(10 AS BIGINT), count(*)) AS rows_shown "
    "FROM topic_records WHERE topic = 'logs'"
)

# Without batch_id: which messages share a micro-batch is open.
LAND_TOPIC_BACKLOG_SQL = (
    f"SELECT \"partition\", \"offset\", {field('value', 0)} AS \"timestamp\", {field('value', 1)} AS ip, "
    f"{field('value', 2)} AS agent FROM topic_records WHERE topic = 'logs'"
)

ALERT_UNKNOWN_CLIENTS_SQL = (
    "WITH m AS (SELECT ip, {'t': bt, 'p': \"partition\", 'o': \"offset\"} AS place "
    f"FROM {PARSED_LOGS} WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM lake_logs WHERE ip IS NOT NULL)) "
    "SELECT ip, min(place).t AS arrived_at, min(place).p AS \"partition\", min(place).o AS \"offset\" FROM m GROUP BY ip"
)

SERVE_COMBINED_METRICS_SQL = (
    f"WITH u AS (SELECT metric, value, \"count\" AS b, 0 AS s FROM ({BATCH_COUNTS_SQL}) "
    f"UNION ALL SELECT metric, value, 0, \"count\" FROM ({STREAM_METRICS_FAN_OUT_SQL})) "
    "SELECT metric, value, CAST(sum(b) AS BIGINT) AS batch_count, CAST(sum(s) AS BIGINT) AS stream_count, "
    "CAST(sum(b) + sum(s) AS BIGINT) AS total FROM u GROUP BY metric, value"
)
