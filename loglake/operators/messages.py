"""Reports over raw topic messages: line faults, arrival delays, throughput.

``day`` here is the UTC date of the broker timestamp (the arrival), while the
event time is read from the line itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.agents import browser
from loglake.functions.lines import comma_count, decode_payload, is_valid_utf8, line_field, split_line
from loglake.functions.times import event_day, event_time, other_event_time, window_bounds
from loglake.operators.counts import group_without_nulls, top_n
from loglake.operators.traffic import first_last_by_ip, peak_rates

ET = "event_time"
MICROS = 1_000_000


def _arrival_day() -> F.Column:
    return event_day(F.col("timestamp"))


def _parsed(messages: DataFrame, *keep: str) -> DataFrame:
    """Messages with their parsed fields (``ts_text, ip, agent``) and event time."""
    parts = split_line(decode_payload(F.col("value")))
    return messages.select(
        *keep,
        line_field(parts, 0).alias("ts_text"),
        line_field(parts, 1).alias("ip"),
        line_field(parts, 2).alias("agent"),
    ).withColumn(ET, event_time(F.col("ts_text")))


def line_quality_report(messages: DataFrame) -> DataFrame:
    """Per arrival day: messages and the count of each kind of line fault."""
    text = decode_payload(F.col("value"))
    commas = comma_count(text)
    size = F.length(F.col("value"))
    first = line_field(split_line(text), 0)

    def flag(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    return (
        messages.select(_arrival_day().alias("day"), "value", size.alias("_size"), commas.alias("_commas"),
                        is_valid_utf8(F.col("value")).alias("_utf8"), event_time(first).alias("_et"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            flag(F.col("value").isNull()).alias("null_payload"),
            flag(F.col("_size") == 0).alias("empty_line"),
            flag(~F.col("_utf8")).alias("bad_utf8"),
            flag((F.col("_size") > 0) & (F.col("_commas") < 2)).alias("too_few_fields"),
            flag(F.col("_commas") > 2).alias("too_many_fields"),
            flag(F.col("value").isNotNull() & F.col("_et").isNull()).alias("bad_time"),
        )
    )


def classify_lines(messages: DataFrame) -> DataFrame:
    """Judge each message: ``partition, offset, status, reason`` and its fields.

    The first broken rule is the reason: ``null_payload``, ``bad_utf8``,
    ``field_count`` (not exactly two commas) or ``bad_time``.
    """
    text = decode_payload(F.col("value"))
    parts = split_line(text)
    ts = line_field(parts, 0)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_payload"))
        .when(~is_valid_utf8(F.col("value")), F.lit("bad_utf8"))
        .when(comma_count(text) != 2, F.lit("field_count"))
        .when(event_time(ts).isNull(), F.lit("bad_time"))
    )
    return messages.select(
        "partition",
        "offset",
        F.when(reason.isNull(), F.lit("good")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
        ts.alias("timestamp"),
        line_field(parts, 1).alias("ip"),
        line_field(parts, 2).alias("agent"),
    )


def recover_times(judged: DataFrame) -> DataFrame:
    """Read the times of messages that :func:`classify_lines` rejected as ``bad_time`` in further layouts.

    ``partition, offset, status, event_time, timestamp, ip, agent``; the status
    is ``recovered``, or ``quarantined`` with a NULL time.
    """
    time = other_event_time(F.col("timestamp"))
    read = judged.where(F.col("reason") == "bad_time").withColumn(ET, time)
    status = F.when(F.col(ET).isNull(), F.lit("quarantined")).otherwise(F.lit("recovered"))
    return read.select("partition", "offset", status.alias("status"), ET, "timestamp", "ip", "agent")


def browser_share_by_day(messages: DataFrame) -> DataFrame:
    """``day, browser, hits, share``: how each day's hits split among browsers.

    The browser is read from everything after a line's second comma, because
    agents hold commas themselves.
    """
    text = decode_payload(F.col("value"))
    lines = messages.select(
        event_day(event_time(line_field(split_line(text), 0))).alias("day"),
        browser(F.get(F.split(text, ",", 3), F.lit(2))).alias("browser"),
    )
    counts = group_without_nulls(lines, ["day", "browser"], ["day"], F.count(F.lit(1)).alias("hits"))
    # At most one row for each day and browser.
    return counts.withColumn("share", F.col("hits") / F.sum("hits").over(Window.partitionBy("day")))


def retried_message_groups(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with the same payload in one partition."""
    nonempty = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    groups = nonempty.groupBy("partition", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "partition",
        decode_payload(F.col("value")).alias("value"),
        "copies",
        "first_offset",
        "last_offset",
        (F.unix_millis("_last") - F.unix_millis("_first")).alias("span_ms"),
    )


def _lags(messages: DataFrame) -> DataFrame:
    """Arrival day and delay in seconds; NULL delay when the time is NULL.

    Aggregations count ``lag`` (not rows) and drop days without a delay
    afterwards, so the event-time pattern runs once per message.
    """
    parsed = _parsed(messages, "timestamp")
    lag = (F.unix_micros("timestamp") - F.unix_micros(ET)) / F.lit(float(MICROS))
    return parsed.select(_arrival_day().alias("day"), lag.alias("lag"))


def arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: messages and approximate p50, p90, p99 of the delay.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most n / ``accuracy``.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = _lags(messages).groupBy("day").agg(F.count("lag").alias("messages"), q.alias("_q"))
    return out.where(F.col("messages") > 0).select(
        "day", "messages", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def late_arrival_share(messages: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per arrival day: timed messages, late ones and their share."""
    lags = _lags(messages)
    out = lags.groupBy("day").agg(
        F.count("lag").alias("timed"),
        F.sum((F.col("lag") > F.lit(float(late_after_seconds))).cast("long")).alias("late"),
    )
    return out.where(F.col("timed") > 0).withColumn("late_share", F.col("late") / F.col("timed"))


def partition_throughput(messages: DataFrame) -> DataFrame:
    """Per topic, partition and arrival hour: messages, payload bytes, keyed."""
    return messages.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("payload_bytes"),
        F.count("key").alias("keyed"),
    )


def timed_records(messages: DataFrame) -> DataFrame:
    """Parsed messages with their event time (NULL when unparseable).

    Callers group first and drop the NULL-time group afterwards.
    """
    return _parsed(messages)


def hourly_profile(messages: DataFrame) -> DataFrame:
    """``hour, messages, days``: traffic per hour of day over all days."""
    timed = timed_records(messages)
    keyed = timed.select(F.hour(ET).alias("hour"), event_day(F.col(ET)).alias("day"))
    per_day = group_without_nulls(keyed, ["hour", "day"], ["hour"], F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy("hour").agg(
        F.sum("_n").cast("long").alias("messages"), F.count(F.lit(1)).alias("days")
    ).select(F.col("hour").cast("int"), "messages", "days")


def peak_minute_per_day(messages: DataFrame) -> DataFrame:
    """Busiest minute of each day (ties to the earliest) and the day total."""
    timed = timed_records(messages)
    keyed = timed.select(event_day(F.col(ET)).alias("day"), F.date_trunc("minute", ET).alias("minute_start"))
    per_minute = group_without_nulls(keyed, ["day", "minute_start"], ["minute_start"], F.count(F.lit(1)).alias("messages"))
    # The smallest (-messages, minute) is the busiest minute, earliest on ties.
    best = F.min(F.struct((-F.col("messages")).alias("neg"), F.col("minute_start").alias("m")))
    out = per_minute.groupBy("day").agg(best.alias("_best"), F.sum("messages").cast("long").alias("day_messages"))
    return out.select(
        "day",
        F.col("_best.m").alias("minute_start"),
        (-F.col("_best.neg")).alias("messages"),
        "day_messages",
    )


def traffic_spikes(messages: DataFrame, size_seconds: int = 600, min_count: int = 10, factor: float = 3.0) -> DataFrame:
    """10-minute windows with at least ``min_count`` hits and ``factor`` x the day's mean.

    A day's mean counts its empty windows too: day total / windows per day.
    The day total is a window sum over at most one day's windows.
    """
    windows_per_day = 86_400 // size_seconds
    timed = timed_records(messages)
    start, end = window_bounds(F.col(ET), size_seconds)
    keyed = timed.select(start.alias("window_start"), end.alias("window_end"))
    counts = group_without_nulls(keyed, ["window_start", "window_end"], ["window_start"], F.count(F.lit(1)).alias("count"))
    day_total = F.sum("count").over(Window.partitionBy(event_day(F.col("window_start"))))
    with_mean = counts.withColumn("day_mean", day_total / F.lit(float(windows_per_day)))
    spikes = with_mean.where(
        (F.col("count") >= min_count) & (F.col("count") >= F.lit(factor) * F.col("day_mean"))
    )
    return spikes.select("window_start", "window_end", "count", "day_mean")


def top_agents(messages: DataFrame, n: int = 10) -> DataFrame:
    """``agent, approx_count`` of the ``n`` most frequent non-NULL agents.

    Counts are exact: a distributed hash aggregate (partial per task, spill
    to disk when needed) followed by a bounded top-``n`` per task, so memory
    per task stays bounded and the stated error bound holds with zero error.
    """
    counts = group_without_nulls(_parsed(messages), ["agent"], ["agent"], F.count(F.lit(1)).alias("approx_count"))
    return top_n(counts, n, "agent", count_col="approx_count").select("agent", "approx_count")


def first_last_seen(messages: DataFrame) -> DataFrame:
    """``ip, first_seen, last_seen, hits`` of topic messages by event time."""
    return first_last_by_ip(timed_records(messages))


def peak_request_rate(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """``ip, hits, peak_hits, peak_at``: the most requests of each address within any ``seconds``."""
    return peak_rates(timed_records(messages), seconds)
