"""Physical plans: pruning and pushdown reach the scans, no Python runs per row."""

import contextlib
import io

import pytest

from loglake.plans import audit, landing, maintenance, topic
from tests.conftest import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_counting_by_address_reads_two_columns(spark):
    plan = _plan(landing.count_by_ip(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<ip:string,file_name:string>" in plan
    assert "EqualTo(committed,true)" in plan


def test_topic_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(topic.first_last_seen_per_ip(spark, tables_dir("sf0.001")))
    assert "EqualTo(topic,logs)" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_per_day_ranking_limits_groups_before_the_shuffle(spark):
    plan = _plan(landing.top_agents_per_day(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


BATCH_QUERIES = [
    landing.count_by_day,
    landing.ip_sessions,
    landing.new_ips_per_day,
    landing.ip_validity_report,
    landing.hot_address_share,
    topic.line_quality_report,
    topic.traffic_spikes,
    topic.arrival_lag_quantiles,
    audit.consumer_lag,
    maintenance.reconcile_landing_lake,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation_in_plans(spark, query):
    plan = _plan(query(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan



def test_day_partitions_prune_reads(spark, scratch):
    from pyspark.sql import functions as F

    from loglake.sinks.files import write_partitioned_by_day

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = spark.createDataFrame(
        [("2026-02-02 10:00:00", "1", "a"), ("2026-02-03 10:00:00", "2", "b"), ("bad", "3", "c")],
        "timestamp string, ip string, agent string",
    )
    write_partitioned_by_day(rows, f"{scratch}/by_day")
    schema = "timestamp string, ip string, agent string, day string"
    table = spark.read.schema(schema).parquet(f"{scratch}/by_day")
    one_day = table.where(F.col("day") == "2026-02-03")
    assert [r.ip for r in one_day.collect()] == ["2"]
    assert "PartitionFilters: [isnotnull(day" in _plan(one_day)
    assert table.where(F.col("day").isNull()).count() == 1
