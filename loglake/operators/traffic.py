"""Traffic reports over parsed records (``timestamp, ip, agent``).

Inputs may be the landing table, the log table or parsed topic messages.
Distinct counts are written as two aggregations: first per (group, value),
which collapses a hot value inside each task before the shuffle, then per
group over the much smaller distinct pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglake.functions.addresses import ip_kind, ipv4_subnet, is_ipv4
from loglake.functions.agents import agent_product, is_bot
from loglake.functions.times import event_day, event_time
from loglake.operators.counts import count_by, group_without_nulls, top_n, top_n_per_group

ET = "event_time"


def _timed(records: DataFrame) -> DataFrame:
    return records.withColumn(ET, event_time(F.col("timestamp")))


def _dated(records: DataFrame) -> DataFrame:
    return records.withColumn("day", event_day(event_time(F.col("timestamp"))))


def _distinct_per_group(
    df: DataFrame, group: list[str], value: str, rows: str, distinct: str, drop_null_group: bool = False
) -> DataFrame:
    """Rows per group and distinct non-NULL ``value`` count per group.

    With ``drop_null_group`` a NULL group key is removed after the first
    aggregation (see :func:`group_without_nulls`).
    """
    required = list(group) if drop_null_group else []
    pairs = group_without_nulls(df, [*group, value], required, F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(*group).agg(
        F.sum("_n").cast("long").alias(rows), F.count(F.col(value)).cast("long").alias(distinct)
    )


def hits_by_day(records: DataFrame) -> DataFrame:
    """``day, count``: rows per UTC event day, NULL day a group of its own."""
    return count_by(_dated(records), "day")


def hits_by_ip_and_day(records: DataFrame) -> DataFrame:
    """``ip, day, count`` per address and UTC event day."""
    return count_by(_dated(records), "ip", "day")


def hits_by_ip_and_agent(records: DataFrame) -> DataFrame:
    """``ip, agent, count`` per address and agent."""
    return count_by(records, "ip", "agent")


def top_ips(records: DataFrame, n: int = 20) -> DataFrame:
    """``rank, ip, count`` of the ``n`` busiest non-NULL addresses."""
    counts = count_by(records.where(F.col("ip").isNotNull()), "ip")
    return top_n(counts, n, "ip").select("rank", "ip", "count")


def top_agents_per_day(records: DataFrame, n: int = 5) -> DataFrame:
    """``day, rank, agent, count``: the ``n`` busiest agents of each day."""
    counts = group_without_nulls(_dated(records), ["day", "agent"], ["day", "agent"], F.count(F.lit(1)).alias("count"))
    return top_n_per_group(counts, "day", n, "agent").select("day", "rank", "agent", "count")


def distinct_ips_per_day(records: DataFrame) -> DataFrame:
    """``day, rows, distinct_ips`` exactly, for each non-NULL day."""
    return _distinct_per_group(_dated(records), ["day"], "ip", "rows", "distinct_ips", drop_null_group=True)


def approx_distinct_ips_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, rows, distinct_ips_estimate`` with a HyperLogLog++ sketch.

    Memory per group is fixed by ``rsd`` (relative standard deviation), not
    by the number of addresses.
    """
    return group_without_nulls(
        _dated(records),
        ["day"],
        ["day"],
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips_estimate"),
    )


def _ip_days(records: DataFrame) -> DataFrame:
    """Distinct (ip, day) pairs with each ip's first day.

    The window is per address over its distinct days, so its size is bounded
    by the number of days, however many hits an address makes.
    """
    pairs = group_without_nulls(_dated(records), ["ip", "day"], ["ip", "day"], F.count(F.lit(1)).alias("_hits"))
    return pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))


def new_ips_per_day(records: DataFrame) -> DataFrame:
    """``day, new_ips, active_ips``: first-time and active addresses per day."""
    return _ip_days(records).groupBy("day").agg(
        F.sum((F.col("day") == F.col("first_day")).cast("long")).alias("new_ips"),
        F.count(F.lit(1)).alias("active_ips"),
    )


def ip_cohort_retention(records: DataFrame) -> DataFrame:
    """``cohort_day, day_offset, active_ips`` by the day addresses were first seen."""
    pairs = _ip_days(records)
    offset = F.datediff(F.to_date("day"), F.to_date("first_day")).cast("int")
    return (
        pairs.select(F.col("first_day").alias("cohort_day"), offset.alias("day_offset"))
        .groupBy("cohort_day", "day_offset")
        .agg(F.count(F.lit(1)).alias("active_ips"))
    )


def agent_product_counts(records: DataFrame) -> DataFrame:
    """``product, hits, agents`` per product name (text before the first ``/``)."""
    with_product = records.withColumn("product", agent_product(F.col("agent")))
    return _distinct_per_group(with_product, ["product"], "agent", "hits", "agents")


def bot_share_by_day(records: DataFrame) -> DataFrame:
    """``day, hits, bot_hits, bot_share`` for self-declared automated clients."""
    out = group_without_nulls(
        _dated(records),
        ["day"],
        ["day"],
        F.count(F.lit(1)).alias("hits"),
        F.sum(is_bot(F.col("agent")).cast("long")).alias("bot_hits"),
    )
    return out.withColumn("bot_share", F.col("bot_hits") / F.col("hits"))


def subnet_counts(records: DataFrame) -> DataFrame:
    """``subnet, hits, distinct_ips`` per IPv4 /24 network."""
    v4 = records.where(is_ipv4(F.col("ip"))).withColumn("subnet", ipv4_subnet(F.col("ip")))
    return _distinct_per_group(v4, ["subnet"], "ip", "hits", "distinct_ips")


def agents_per_ip(records: DataFrame) -> DataFrame:
    """``ip, hits, agents``: distinct non-NULL agents per non-NULL address."""
    return _distinct_per_group(records.where(F.col("ip").isNotNull()), ["ip"], "agent", "hits", "agents")


def ip_validity_report(records: DataFrame) -> DataFrame:
    """``ip, kind, hits`` per distinct address text.

    The address is classified after counting, so the patterns run once per
    distinct text rather than once per hit.
    """
    counts = records.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return counts.select("ip", ip_kind(F.col("ip")).alias("kind"), "hits")


def first_last_seen_per_ip(records: DataFrame) -> DataFrame:
    """``ip, first_seen, last_seen, hits`` by event time."""
    return first_last_by_ip(_timed(records))


def first_last_by_ip(timed: DataFrame) -> DataFrame:
    """Per non-NULL ip: first and last event time and hits with a time.

    NULL times are skipped by ``min``, ``max`` and ``count(event_time)``,
    and addresses without any timed hit are dropped after the aggregation.
    """
    out = group_without_nulls(
        timed, ["ip"], ["ip"], F.min(ET).alias("first_seen"), F.max(ET).alias("last_seen"), F.count(ET).alias("hits")
    )
    return out.where(F.col("hits") > 0)


def ip_sessions(records: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """``ip, session_start, session_end, hits``: activity split by idle gaps.

    A new session starts when the time since the address's previous hit
    exceeds ``gap_seconds``.  Hits are first bucketed into gap-wide slices of
    time: two hits in one slice are less than a gap apart, so a slice never
    splits and reduces to (first, last, count) with a plain aggregation,
    however hot the address.  Sessions are then stitched over each address's
    non-empty slices in time order; that window holds at most one row per
    slice of the covered time span, independent of the hit volume.
    """
    gap = gap_seconds * 1_000_000
    timed = _timed(records).where(F.col("ip").isNotNull())
    timed = timed.withColumn("slice", F.floor(F.unix_micros(ET) / F.lit(gap)))
    slices = group_without_nulls(
        timed,
        ["ip", "slice"],
        ["slice"],
        F.min(ET).alias("first"),
        F.max(ET).alias("last"),
        F.count(F.lit(1)).alias("hits"),
    )
    w = Window.partitionBy("ip").orderBy("slice")
    gap_before = F.unix_micros("first") - F.unix_micros(F.lag("last").over(w))
    starts = slices.withColumn("_new", F.coalesce(gap_before > F.lit(gap), F.lit(True)).cast("int"))
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("ip", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("hits").cast("long").alias("hits"),
    ).drop("_session")


def peak_rates(timed: DataFrame, seconds: int = 60, slice_seconds: int = 3600) -> DataFrame:
    """``ip, hits, peak_hits, peak_at``: each address's greatest number of hits within ``seconds``, and when first.

    The span slides with the hits: it ends at a hit and leaves out what is
    exactly ``seconds`` older.  A hit adds to a running sum at its time and
    leaves it ``seconds`` later.  The sums run over slices of time, and a hit
    also enters the next slice if it still counts there.  So a busy address is
    spread over its slices, and none holds more rows than it has distinct times.
    """
    span, width = seconds * 1_000_000, slice_seconds * 1_000_000
    counts = group_without_nulls(timed, ["ip", ET], ["ip", ET], F.count(F.lit(1)).alias("n"))
    at = F.unix_micros(ET)
    counts = counts.select("ip", "n", at.alias("at"), F.floor(at / width).alias("own"), F.floor((at + span) / width).alias("last"))
    spread = counts.withColumn("slice", F.explode(F.array_distinct(F.array("own", "last"))))
    hits = F.when(F.col("slice") == F.col("own"), F.col("n")).otherwise(F.lit(0))
    enters = F.struct(F.col("at").alias("at"), F.col("n").alias("change"), hits.alias("hits"))
    leaves = F.struct((F.col("at") + span).alias("at"), (-F.col("n")).alias("change"), F.lit(0).cast("long").alias("hits"))
    changes = spread.select("ip", "slice", F.explode(F.array(enters, leaves)).alias("c")).select("ip", "slice", "c.*")
    # All changes of one time count together.
    until = Window.partitionBy("ip", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rates = changes.withColumn("rate", F.sum("change").over(until)).where(F.col("hits") > 0)
    best = F.max(F.struct("rate", (-F.col("at")).alias("before")))
    peaks = rates.groupBy("ip").agg(F.sum("hits").alias("hits"), best.alias("best"))
    return peaks.select("ip", "hits", F.col("best.rate").alias("peak_hits"), F.timestamp_micros(-F.col("best.before")).alias("peak_at"))


def tumbling_windows(records: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Records with a non-NULL event time and their epoch-aligned window."""
    timed = _timed(records).where(F.col(ET).isNotNull())
    win = F.window(ET, size)
    return timed.select(
        "timestamp", "ip", "agent", win.start.alias("window_start"), win.end.alias("window_end")
    )


def hot_address_share(records: DataFrame) -> DataFrame:
    """Per day: hits, and the busiest address's and IPv4 /24's share of them.

    ``day, hits, top_ip, top_ip_hits, top_ip_share, top_subnet,
    top_subnet_hits, top_subnet_share``.  Ties go to the smaller text; NULL
    addresses count in ``hits`` but are never the busiest; only valid IPv4
    addresses form subnets.  This is the skew a shuffle on the address sees.
    """
    per_ip = group_without_nulls(_dated(records), ["day", "ip"], ["day"], F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.when(F.col("ip").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("ip").alias("k"))))
    days = per_ip.groupBy("day").agg(F.sum("n").cast("long").alias("hits"), busiest.alias("_ip"))
    subnets = (
        per_ip.where(is_ipv4(F.col("ip")))
        .groupBy("day", ipv4_subnet(F.col("ip")).alias("subnet"))
        .agg(F.sum("n").alias("n"))
        .groupBy("day")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("subnet").alias("k"))).alias("_net"))
    )
    out = days.join(subnets, on="day", how="left")
    return out.select(
        "day",
        "hits",
        F.col("_ip.k").alias("top_ip"),
        (-F.col("_ip.neg")).cast("long").alias("top_ip_hits"),
        ((-F.col("_ip.neg")) / F.col("hits")).alias("top_ip_share"),
        F.col("_net.k").alias("top_subnet"),
        (-F.col("_net.neg")).cast("long").alias("top_subnet_hits"),
        ((-F.col("_net.neg")) / F.col("hits")).alias("top_subnet_share"),
    )


def agent_case_variants(records: DataFrame) -> DataFrame:
    """Agents that differ only in letter case or surrounding spaces.

    ``agent_key, agent, hits, spellings``: one row per spelling of a key
    (lower-cased, trimmed agent) that has at least two spellings.  Hits are
    counted per spelling first, so the window per key holds one row per
    spelling, never the hits.
    """
    per_agent = group_without_nulls(records, ["agent"], ["agent"], F.count(F.lit(1)).alias("hits"))
    keyed = per_agent.withColumn("agent_key", F.lower(F.trim(F.col("agent"))))
    spellings = keyed.withColumn("spellings", F.count(F.lit(1)).over(Window.partitionBy("agent_key")))
    return spellings.where(F.col("spellings") >= 2).select("agent_key", "agent", "hits", "spellings")
