"""Reference SQL (DuckDB) for the checkpoint audits, one per query."""

from __future__ import annotations

_LOG = "(SELECT DISTINCT * FROM stream_offsets)"
_MSGS = "(SELECT \"partition\", \"offset\" FROM topic_records WHERE topic = 'logs')"

CHECKPOINT_OFFSET_GAPS_SQL = (
    f"WITH l AS (SELECT *, lag(end_offset) OVER (PARTITION BY query_name, \"partition\" ORDER BY batch_id) "
    f"AS prev_end FROM {_LOG}), e AS (SELECT \"partition\", min(\"offset\") AS earliest FROM {_MSGS} GROUP BY 1) "
    f"SELECT query_name, \"partition\", batch_id, 'gap' AS kind, prev_end AS from_offset, start_offset AS to_offset "
    f"FROM l WHERE start_offset > prev_end "
    f"UNION ALL SELECT query_name, \"partition\", batch_id, 'overlap', start_offset, prev_end FROM l "
    f"WHERE start_offset < prev_end "
    f"UNION ALL SELECT query_name, l.\"partition\", batch_id, 'expired', start_offset, least(end_offset, earliest) "
    f"FROM l JOIN e USING (\"partition\") WHERE start_offset < earliest"
)

CONSUMER_LAG_SQL = (
    f"WITH c AS (SELECT query_name, \"partition\", "
    f"max({{'b': batch_id, 'e': end_offset}}) FILTER (WHERE committed).e AS committed_offset "
    f"FROM {_LOG} GROUP BY 1, 2) "
    f"SELECT query_name, \"partition\", committed_offset, "
    f"(SELECT max(\"offset\") + 1 FROM {_MSGS} m WHERE m.\"partition\" = c.\"partition\") AS latest_offset, "
    f"(SELECT count(*) FROM {_MSGS} m WHERE m.\"partition\" = c.\"partition\" "
    f"AND (c.committed_offset IS NULL OR m.\"offset\" >= c.committed_offset)) AS lag FROM c"
)

UNCOMMITTED_BATCHES_SQL = (
    f"SELECT query_name, batch_id, \"partition\", start_offset, end_offset, "
    f"(SELECT count(*) FROM {_MSGS} m WHERE m.\"partition\" = l.\"partition\" "
    f"AND m.\"offset\" >= l.start_offset AND m.\"offset\" < l.end_offset) AS messages "
    f"FROM {_LOG} l WHERE NOT committed"
)

CONSUME_NEW_FILES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY modified_at, file_name) AS INTEGER) AS position, file_name, "
    "batch_id, timezone('UTC', modified_at) AS modified_at, size_bytes FROM landing_files "
    "WHERE committed AND file_name NOT IN "
    "(SELECT file_name FROM consumed_files WHERE query_name = 'lake_append')"
)
