"""Reference SQL (DuckDB) for the landing-table queries, one per query."""

from __future__ import annotations

from loglake.functions.addresses import IPV4_PATTERN, IPV6_PATTERN
from loglake.plans.sql_fragments import LANDING, day, event_time

_DAY = day('"timestamp"')
_ET = event_time('"timestamp"')
_DATED = f'(SELECT "timestamp", ip, agent, {_DAY} AS day FROM {LANDING})'
_IP_DAYS = f"(SELECT DISTINCT ip, day FROM {_DATED} WHERE ip IS NOT NULL AND day IS NOT NULL)"
_FIRST = f"(SELECT ip, day, min(day) OVER (PARTITION BY ip) AS first_day FROM {_IP_DAYS})"

COUNT_BY_IP_SQL = f'SELECT ip, count(*) AS "count" FROM {LANDING} GROUP BY ip'

COUNT_BY_AGENT_SQL = f'SELECT agent, count(*) AS "count" FROM {LANDING} GROUP BY agent'

COUNT_BY_DAY_SQL = f'SELECT day, count(*) AS "count" FROM {_DATED} GROUP BY day'

HITS_BY_IP_AND_DAY_SQL = f'SELECT ip, day, count(*) AS "count" FROM {_DATED} GROUP BY ip, day'

HITS_BY_IP_AND_AGENT_SQL = f'SELECT ip, agent, count(*) AS "count" FROM {LANDING} GROUP BY ip, agent'

TOP_IPS_SQL = (
    f'SELECT CAST(row_number() OVER (ORDER BY "count" DESC, ip) AS INTEGER) AS rank, ip, "count" '
    f'FROM (SELECT ip, count(*) AS "count" FROM {LANDING} WHERE ip IS NOT NULL GROUP BY ip) '
    f'ORDER BY "count" DESC, ip LIMIT 20'
)

TOP_AGENTS_PER_DAY_SQL = (
    f'SELECT day, rank, agent, "count" FROM (SELECT day, agent, "count", '
    f'CAST(row_number() OVER (PARTITION BY day ORDER BY "count" DESC, agent) AS INTEGER) AS rank '
    f'FROM (SELECT day, agent, count(*) AS "count" FROM {_DATED} '
    f"WHERE day IS NOT NULL AND agent IS NOT NULL GROUP BY day, agent)) WHERE rank <= 5"
)

DISTINCT_IPS_PER_DAY_SQL = (
    f"SELECT day, count(*) AS rows, count(DISTINCT ip) AS distinct_ips FROM {_DATED} "
    f"WHERE day IS NOT NULL GROUP BY day"
)

NEW_IPS_PER_DAY_SQL = (
    f"SELECT day, CAST(sum(CASE WHEN day = first_day THEN 1 ELSE 0 END) AS BIGINT) AS new_ips, "
    f"count(*) AS active_ips FROM {_FIRST} GROUP BY day"
)

IP_COHORT_RETENTION_SQL = (
    f"SELECT first_day AS cohort_day, CAST(date_diff('day', CAST(first_day AS DATE), CAST(day AS DATE)) AS INTEGER) "
    f"AS day_offset, count(*) AS active_ips FROM {_FIRST} GROUP BY ALL"
)

AGENT_PRODUCT_COUNTS_SQL = (
    f"SELECT split_part(agent, '/', 1) AS product, count(*) AS hits, count(DISTINCT agent) AS agents "
    f"FROM {LANDING} GROUP BY 1"
)

BOT_SHARE_BY_DAY_SQL = (
    f"SELECT day, count(*) AS hits, "
    f"CAST(sum(CASE WHEN regexp_matches(agent, '(?i)(bot|spider|crawler|probe)') THEN 1 ELSE 0 END) AS BIGINT) "
    f"AS bot_hits, bot_hits / hits AS bot_share FROM {_DATED} WHERE day IS NOT NULL GROUP BY day"
)

_IPV4_RE = IPV4_PATTERN[1:-1]
_IPV6_RE = IPV6_PATTERN[1:-1]

SUBNET_COUNTS_SQL = (
    f"SELECT array_to_string(string_split(ip, '.')[1:3], '.') AS subnet, count(*) AS hits, "
    f"count(DISTINCT ip) AS distinct_ips FROM {LANDING} WHERE regexp_full_match(ip, '{_IPV4_RE}') GROUP BY 1"
)

AGENTS_PER_IP_SQL = (
    f"SELECT ip, count(*) AS hits, count(DISTINCT agent) AS agents FROM {LANDING} "
    f"WHERE ip IS NOT NULL GROUP BY ip"
)

IP_VALIDITY_REPORT_SQL = (
    f"SELECT ip, CASE WHEN ip IS NULL THEN 'missing' WHEN regexp_full_match(ip, '{_IPV4_RE}') THEN 'ipv4' "
    f"WHEN regexp_full_match(ip, '{_IPV6_RE}') THEN 'ipv6' ELSE 'invalid' END AS kind, count(*) AS hits "
    f"FROM {LANDING} GROUP BY ip"
)

IP_SESSIONS_SQL = (
    f"WITH t AS (SELECT ip, {_ET} AS et FROM {LANDING} WHERE ip IS NOT NULL), "
    f"g AS (SELECT ip, et, CASE WHEN epoch_us(et) - epoch_us(lag(et) OVER (PARTITION BY ip ORDER BY et)) "
    f"> 1800000000 THEN 1 ELSE 0 END AS nw FROM t WHERE et IS NOT NULL), "
    f"s AS (SELECT ip, et, sum(nw) OVER (PARTITION BY ip ORDER BY et ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    f"SELECT ip, min(et) AS session_start, max(et) AS session_end, count(*) AS hits FROM s GROUP BY ip, sid"
)

TUMBLING_WINDOW_SQL = (
    f'SELECT "timestamp", ip, agent, time_bucket(INTERVAL 10 MINUTE, et) AS window_start, '
    f'time_bucket(INTERVAL 10 MINUTE, et) + INTERVAL 10 MINUTE AS window_end '
    f'FROM (SELECT *, {_ET} AS et FROM {LANDING}) WHERE et IS NOT NULL'
)

LANDING_FILE_STATS_SQL = (
    "WITH per_file AS (SELECT file_name, count(*) AS n FROM landing_rows GROUP BY file_name) "
    "SELECT batch_id, count(*) AS files, CAST(sum(CASE WHEN committed THEN 1 ELSE 0 END) AS BIGINT) "
    "AS committed_files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes, min(size_bytes) AS min_file_bytes, "
    "max(size_bytes) AS max_file_bytes, "
    "CAST(coalesce(sum(CASE WHEN committed THEN n END), 0) AS BIGINT) AS rows, "
    "CAST(coalesce(sum(CASE WHEN NOT committed THEN n END), 0) AS BIGINT) AS orphan_rows "
    "FROM landing_files f LEFT JOIN per_file USING (file_name) GROUP BY batch_id"
)

DERIVE_EVENT_TIME_SQL = f'SELECT "timestamp", {_ET} AS event_time FROM landing_rows'

DERIVE_DAY_SQL = f'SELECT "timestamp", {_DAY} AS day FROM landing_rows'

ENCODE_LOG_LINES_SQL = (
    "SELECT encode(concat_ws(',', coalesce(\"timestamp\", ''), coalesce(ip, ''), coalesce(agent, ''))) AS value "
    "FROM landing_rows"
)

BATCH_COUNTS_SQL = (
    f"SELECT 'ip' AS metric, ip AS value, count(*) AS \"count\" FROM {LANDING} GROUP BY ip "
    f"UNION ALL SELECT 'agent', agent, count(*) FROM {LANDING} GROUP BY agent "
    f"UNION ALL SELECT 'day', day, count(*) FROM {_DATED} GROUP BY day"
)

APPROX_DISTINCT_IPS_PER_DAY_ROWS_SQL = (
    f"SELECT day, count(*) AS rows, CAST(count(DISTINCT ip) AS DOUBLE) AS distinct_ips_estimate "
    f"FROM {_DATED} WHERE day IS NOT NULL GROUP BY day"
)

HOT_ADDRESS_SHARE_SQL = (
    f"WITH p AS (SELECT day, ip, count(*) AS n FROM {_DATED} WHERE day IS NOT NULL GROUP BY day, ip), "
    f"d AS (SELECT day, sum(n) AS hits FROM p GROUP BY day), "
    f"i AS (SELECT day, ip, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, ip) AS r FROM p WHERE ip IS NOT NULL), "
    f"s AS (SELECT day, array_to_string(string_split(ip, '.')[1:3], '.') AS subnet, sum(n) AS n FROM p "
    f"WHERE regexp_full_match(ip, '{_IPV4_RE}') GROUP BY ALL), "
    f"t AS (SELECT day, subnet, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, subnet) AS r FROM s) "
    f"SELECT d.day, CAST(hits AS BIGINT) AS hits, i.ip AS top_ip, i.n AS top_ip_hits, i.n / hits AS top_ip_share, "
    f"CAST(t.subnet AS VARCHAR) AS top_subnet, CAST(t.n AS BIGINT) AS top_subnet_hits, t.n / hits AS top_subnet_share "
    f"FROM d LEFT JOIN i ON i.day = d.day AND i.r = 1 LEFT JOIN t ON t.day = d.day AND t.r = 1"
)

AGENT_CASE_VARIANTS_SQL = (
    f"WITH a AS (SELECT agent, count(*) AS hits FROM {LANDING} WHERE agent IS NOT NULL GROUP BY agent), "
    "k AS (SELECT lower(trim(agent)) AS agent_key, agent, hits, count(*) OVER (PARTITION BY lower(trim(agent))) "
    "AS spellings FROM a) SELECT agent_key, agent, hits, spellings FROM k WHERE spellings >= 2"
)

LANDING_FRESHNESS_SQL = (
    f"WITH pf AS (SELECT file_name, max({_ET}) AS newest FROM landing_rows GROUP BY file_name), "
    "b AS (SELECT batch_id, max(newest) AS newest_event, max(timezone('UTC', modified_at)) AS written_at "
    "FROM landing_files f JOIN pf USING (file_name) WHERE committed GROUP BY batch_id) "
    "SELECT batch_id, newest_event, written_at, (epoch_us(written_at) - epoch_us(newest_event)) / 1e6 AS delay_s "
    "FROM b WHERE newest_event IS NOT NULL"
)
