"""Cases that the lake tables rarely hold; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from loglake.functions.addresses import is_ipv4
from loglake.functions.times import event_time
from loglake.plans.streams import source_line_stream
from loglake.streaming.runner import guard_checkpoint
from tests.conftest import tables_dir


def test_hours_and_minutes_may_have_a_zone(spark):
    rows = spark.createDataFrame([("2026-02-02T10:00Z",), ("2026-02-02T10:00+01:00",), ("2026-02-02 10:00",)], "t string")
    hours = [r[0] for r in rows.select(F.date_format(event_time(F.col("t")), "HH:mm")).collect()]
    assert hours == ["10:00", "09:00", "10:00"]


def test_address_with_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",), ("10.0.0.1\r",)], "ip string")
    assert [r[0] for r in rows.select(is_ipv4(F.col("ip"))).collect()] == [True, False, False]


def test_messages_keep_offset_order(spark):
    last = {}
    for row in source_line_stream(spark, tables_dir("sf0.001")).select("topic", "partition", "offset").collect():
        assert row.offset > last.get((row.topic, row.partition), -1)
        last[row.topic, row.partition] = row.offset


def test_new_checkpoint_over_old_output_is_refused(spark, scratch):
    spark.createDataFrame([("x",)], "value string").write.text(f"{scratch}/out/_spark_metadata")
    with pytest.raises(RuntimeError, match="no checkpoint"):
        guard_checkpoint(spark, f"{scratch}/out", f"{scratch}/new")
