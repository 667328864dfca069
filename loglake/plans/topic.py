"""Queries over the message topic read as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.operators import messages as M
from loglake.operators import records as R
from loglake.plans.catalog import LakeTables


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every topic with its payload as repaired UTF-8 text."""
    msgs = LakeTables(spark, tables_dir).all_messages()
    return R.decode(msgs, keep=("topic", "partition", "offset"))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every topic split into ``timestamp, ip, agent``."""
    msgs = LakeTables(spark, tables_dir).all_messages()
    return R.parse(msgs, keep=("topic", "partition", "offset"))


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: messages and how many have each kind of line fault."""
    return M.line_quality_report(LakeTables(spark, tables_dir).topic()).select(
        "day", "messages", "null_payload", "empty_line", "bad_utf8", "too_few_fields", "too_many_fields", "bad_time"
    )


def retried_message_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more messages with the same payload in one partition."""
    return M.retried_message_groups(LakeTables(spark, tables_dir).topic())


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: approximate median, p90 and p99 of the arrival delay in seconds."""
    return M.arrival_lag_quantiles(LakeTables(spark, tables_dir).topic())


def late_arrival_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: share of timed messages that arrived more than 10 minutes late."""
    return M.late_arrival_share(LakeTables(spark, tables_dir).topic()).select("day", "timed", "late", "late_share")


def first_last_seen_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last event time and hits of each address in the topic."""
    return M.first_last_seen(LakeTables(spark, tables_dir).topic())


def partition_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, payload bytes and keyed messages per topic, partition and arrival hour."""
    return M.partition_throughput(LakeTables(spark, tables_dir).all_messages())


def approx_top_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent agents of the topic with their counts."""
    return M.top_agents(LakeTables(spark, tables_dir).topic(), 10)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per hour of day over all days, and on how many days each hour had traffic."""
    return M.hourly_profile(LakeTables(spark, tables_dir).topic())


def peak_minute_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest minute of each event day (earliest on ties) and the day's total."""
    return M.peak_minute_per_day(LakeTables(spark, tables_dir).topic())


def traffic_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute windows with at least 10 hits and three times their day's mean."""
    return M.traffic_spikes(LakeTables(spark, tables_dir).topic())


def peak_request_rate_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests each address sent within any 60 seconds."""
    return M.peak_request_rate(LakeTables(spark, tables_dir).topic())


def browser_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's hits split among browsers."""
    return M.browser_share_by_day(LakeTables(spark, tables_dir).topic())
