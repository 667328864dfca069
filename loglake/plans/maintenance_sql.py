"""Reference SQL (DuckDB) for the maintenance and scan queries."""

from __future__ import annotations

from loglake.plans.landing_sql import BATCH_COUNTS_SQL
from loglake.plans.sql_fragments import LANDING, day

BATCH_METRICS_SQL = BATCH_COUNTS_SQL

_LANDING_ROWS = f'SELECT "timestamp", ip, agent FROM {LANDING}'

COMPACT_FILES_SQL = _LANDING_ROWS

COMPACT_LANDING_SQL = (
    'SELECT r."timestamp", r.ip, r.agent FROM landing_rows r WHERE r.file_name IN '
    "(SELECT file_name FROM landing_files WHERE committed AND file_name NOT IN "
    "(SELECT file_name FROM consumed_files WHERE query_name = 'compact'))"
)

_DAY = day('"timestamp"')

DAY_PARTITIONED_LANDING_SQL = f'SELECT "timestamp", ip, agent, {_DAY} AS day FROM {LANDING}'

PUBLISH_LOG_LINES_SQL = (
    "SELECT concat_ws(',', coalesce(\"timestamp\", ''), coalesce(ip, ''), coalesce(agent, '')) AS line "
    f"FROM {LANDING}"
)

SINK_JSON_OVERWRITE_SQL = _LANDING_ROWS

RECONCILE_LANDING_LAKE_SQL = (
    f"WITH t AS (SELECT \"timestamp\", ip, agent, 1 AS l, 0 AS k FROM {LANDING} "
    "UNION ALL SELECT \"timestamp\", ip, agent, 0, 1 FROM lake_logs) "
    "SELECT \"timestamp\", ip, agent, CAST(sum(l) AS BIGINT) AS landing_copies, "
    "CAST(sum(k) AS BIGINT) AS lake_copies FROM t GROUP BY ALL HAVING sum(l) <> sum(k)"
)

SCAN_STAGED_PARQUET_SQL = 'SELECT "timestamp", ip, agent FROM staged_drops'

SCAN_LAKE_TABLE_SQL = 'SELECT "timestamp", ip, agent FROM lake_logs'

DROP_INCOMPLETE_SQL = (
    'SELECT "timestamp", ip, agent FROM staged_drops '
    'WHERE "timestamp" IS NOT NULL AND ip IS NOT NULL AND agent IS NOT NULL'
)

DROP_DUPLICATES_SQL = 'SELECT DISTINCT "timestamp", ip, agent FROM staged_drops'

PREVIEW_ROWS_SQL = (
    'SELECT CAST(row_number() OVER (ORDER BY "timestamp" NULLS FIRST, ip NULLS FIRST, agent NULLS FIRST) '
    'AS INTEGER) AS position, "timestamp", ip, agent FROM lake_logs '
    'ORDER BY "timestamp" NULLS FIRST, ip NULLS FIRST, agent NULLS FIRST LIMIT 20'
)
