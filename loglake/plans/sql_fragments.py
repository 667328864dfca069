"""DuckDB SQL fragments shared by the queries' reference SQL.

The reference SQL states each query's result independently of Spark, over
the lake tables registered as DuckDB views under their table names.
"""

from __future__ import annotations

# The landing table: rows of files committed in the sink manifest.
LANDING = (
    '(SELECT r."timestamp", r.ip, r.agent FROM landing_rows r '
    "WHERE r.file_name IN (SELECT file_name FROM landing_files WHERE committed))"
)

# Accepted event-time layouts (the same rule as the Spark expression).
EVENT_TIME_RE = (
    r"\s*\d{4}(-\d{1,2}(-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?"
    r"(Z|[+-]\d{1,2}(:?\d{2})?)?)?)?)?\s*"
)
ZONE_SUFFIX_RE = r":\d{1,2}(\.\d+)?(Z|[+-]\d{1,2}(:?\d{2})?)\s*$"


def event_time(x: str) -> str:
    """UTC event time of timestamp text ``x`` as a naive TIMESTAMP."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{EVENT_TIME_RE}') THEN "
        f"CASE WHEN regexp_matches({x}, '{ZONE_SUFFIX_RE}') "
        f"THEN timezone('UTC', try_cast(trim({x}) AS TIMESTAMPTZ)) "
        f"ELSE try_cast(trim({x}) AS TIMESTAMP) END END)"
    )


def day(x: str) -> str:
    """``yyyy-MM-dd`` of the UTC event time of timestamp text ``x``."""
    return f"strftime({event_time(x)}, '%Y-%m-%d')"


def decoded(v: str) -> str:
    """Payload bytes as text, each byte of an invalid sequence as U+FFFD."""
    return f"coalesce(try(decode({v})), regexp_replace(CAST({v} AS VARCHAR), '\\\\x[89A-F][0-9A-F]', '�', 'g'))"


def field(v: str, i: int) -> str:
    """Field ``i`` (zero-based) of the decoded line, NULL when absent."""
    return f"string_split({decoded(v)}, ',')[{i + 1}]"


# Messages of topic 'logs' with their parsed fields and event time.
PARSED_LOGS = (
    "(SELECT *, "
    + event_time("ts_text")
    + " AS et FROM (SELECT \"partition\", \"offset\", \"timestamp\" AS bt, value, "
    + f"{field('value', 0)} AS ts_text, {field('value', 1)} AS ip, {field('value', 2)} AS agent "
    + "FROM topic_records WHERE topic = 'logs'))"
)


def closed_windows(key_expr: str | None, size_minutes: int = 10, slide_minutes: int | None = None) -> str:
    """Closed windowed counts over the whole topic as one micro-batch.

    A window is written when its end is at or before the greatest event time
    minus 10 minutes.
    """
    slide = slide_minutes or size_minutes
    key_sel = f", {key_expr} AS k" if key_expr else ""
    key_out = ", k" if key_expr else ""
    starts = (
        f"time_bucket(INTERVAL {slide} MINUTE, et)"
        if slide == size_minutes
        else f"unnest([time_bucket(INTERVAL {slide} MINUTE, et), "
        f"time_bucket(INTERVAL {slide} MINUTE, et) - INTERVAL {slide} MINUTE])"
    )
    return (
        f"(SELECT ws AS window_start, ws + INTERVAL {size_minutes} MINUTE AS window_end{key_out}, "
        f"count(*) AS \"count\" FROM (SELECT {starts} AS ws{key_sel} FROM {PARSED_LOGS} WHERE et IS NOT NULL) "
        f"WHERE ws + INTERVAL {size_minutes} MINUTE <= "
        f"(SELECT max(et) FROM {PARSED_LOGS}) - INTERVAL 10 MINUTE GROUP BY ALL)"
    )
