"""Queries over the landing table (rows of committed landing files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglake.operators import records as R
from loglake.operators import traffic as T
from loglake.operators.counts import count_by
from loglake.operators.files import landing_file_stats as file_stats
from loglake.operators.files import landing_freshness as landing_delay
from loglake.plans.catalog import LakeTables


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LakeTables(spark, tables_dir).landing()


def count_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per client address text; NULL and '' are groups of their own."""
    return count_by(_landing(spark, tables_dir), "ip").select("ip", "count")


def count_by_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per user agent text, exact (case and spaces kept)."""
    return count_by(_landing(spark, tables_dir), "agent").select("agent", "count")


def count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per UTC event day; an unparseable time counts under a NULL day."""
    return T.hits_by_day(_landing(spark, tables_dir)).select("day", "count")


def hits_by_ip_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per (address, UTC event day); NULL address or day is a value of its own."""
    return T.hits_by_ip_and_day(_landing(spark, tables_dir)).select("ip", "day", "count")


def hits_by_ip_and_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per (address, agent) pair, both as stored; NULLs are values of their own."""
    return T.hits_by_ip_and_agent(_landing(spark, tables_dir)).select("ip", "agent", "count")


def top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest non-NULL addresses, ranked by hits, ties by address text."""
    return T.top_ips(_landing(spark, tables_dir), 20)


def top_agents_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest agents of each event day, ranked by hits, ties by agent text."""
    return T.top_agents_per_day(_landing(spark, tables_dir), 5)


def distinct_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of different non-NULL addresses per event day, with the day's rows."""
    return T.distinct_ips_per_day(_landing(spark, tables_dir)).select("day", "rows", "distinct_ips")


def approx_distinct_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of different addresses per event day, with bounded memory."""
    return T.approx_distinct_ips_per_day(_landing(spark, tables_dir)).select("day", "rows", "distinct_ips_estimate")


def new_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses seen for the first time each day, and all addresses active that day."""
    return T.new_ips_per_day(_landing(spark, tables_dir)).select("day", "new_ips", "active_ips")


def ip_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of each first-seen day still active k days later, for every k."""
    return T.ip_cohort_retention(_landing(spark, tables_dir)).select("cohort_day", "day_offset", "active_ips")


def agent_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct agents per product name (agent text before the first slash)."""
    return T.agent_product_counts(_landing(spark, tables_dir)).select("product", "hits", "agents")


def bot_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's hits from agents naming themselves bot, spider, crawler or probe."""
    return T.bot_share_by_day(_landing(spark, tables_dir)).select("day", "hits", "bot_hits", "bot_share")


def subnet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct addresses per IPv4 /24 network, valid IPv4 addresses only."""
    return T.subnet_counts(_landing(spark, tables_dir)).select("subnet", "hits", "distinct_ips")


def agents_per_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct non-NULL agents per non-NULL address."""
    return T.agents_per_ip(_landing(spark, tables_dir)).select("ip", "hits", "agents")


def ip_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct address text classified as ipv4, ipv6, invalid or missing, with its hits."""
    return T.ip_validity_report(_landing(spark, tables_dir))


def ip_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address, runs of hits separated by more than 30 minutes of inactivity."""
    return T.ip_sessions(_landing(spark, tables_dir)).select("ip", "session_start", "session_end", "hits")


def tumbling_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing row with a parsed time and its 10-minute window; untimed rows give none."""
    return T.tumbling_windows(_landing(spark, tables_dir))


def hot_address_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the busiest address's and /24 network's share of the hits."""
    return T.hot_address_share(_landing(spark, tables_dir))


def agent_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent spellings that differ only in case or surrounding spaces, with their hits."""
    return T.agent_case_variants(_landing(spark, tables_dir))


def landing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing batch, how long after its newest event its files were written."""
    tables = LakeTables(spark, tables_dir)
    return landing_delay(tables.read("landing_files"), tables.read("landing_rows"))


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sink batch: files, committed files, bytes, size range, rows and orphaned rows."""
    tables = LakeTables(spark, tables_dir)
    return file_stats(tables.read("landing_files"), tables.read("landing_rows"))


def derive_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row (all files) with its parsed event time."""
    rows = LakeTables(spark, tables_dir).read("landing_rows")
    return R.with_event_time(rows.select("timestamp")).select("timestamp", "event_time")


def derive_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row (all files) with its UTC event day."""
    rows = LakeTables(spark, tables_dir).read("landing_rows")
    return R.with_day(rows.select("timestamp")).select("timestamp", "day")


def encode_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row (all files) as UTF-8 line bytes."""
    rows = LakeTables(spark, tables_dir).read("landing_rows")
    return R.encode(rows)
