"""Column functions on small hand-made rows, including malformed ones."""

import datetime as dt
import ipaddress
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglake.functions import agent_product, event_day, event_time, ip_kind, ipv4_subnet, is_bot
from loglake.functions.addresses import network_of
from loglake.functions.agents import browser
from loglake.functions.times import other_event_time
from loglake.operators.records import encode, parse

UTC = dt.timezone.utc


def _one_col(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_event_time_layouts(spark):
    cases = {
        "2024-01-01 00:00:00": dt.datetime(2024, 1, 1),
        " 2024-01-01 00:00:04 ": dt.datetime(2024, 1, 1, 0, 0, 4),
        "2024-1-2 3:4:5": dt.datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-01 08:15": dt.datetime(2024, 1, 1, 8, 15),
        "2024-01-01T23:30:00-02:00": dt.datetime(2024, 1, 2, 1, 30),
        "2024-01-01T23:30:00Z": dt.datetime(2024, 1, 1, 23, 30),
        "2024-01-01 00:00:00.123": dt.datetime(2024, 1, 1, 0, 0, 0, 123000),
        "2024-01-01T10:00Z\t": dt.datetime(2024, 1, 1, 10),
        "\n2024-01-01 10:00+01:00 ": dt.datetime(2024, 1, 1, 9),
        "2024-01-02": dt.datetime(2024, 1, 2),
        "2024-03": dt.datetime(2024, 3, 1),
        "2024": dt.datetime(2024, 1, 1),
        "2024-02-30 00:00:00": None,
        "2024-01-01 25:00:00": None,
        "bad": None,
        "-": None,
        "": None,
        "1771894800": None,
        "12:00:00": None,
        "202602": None,
        "24.02.2026 08:15:00": None,
        "24/Feb/2026:08:15:00 +0000": None,
        "2024-01-01 00:00:00 UTC": None,
        None: None,
    }
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _one_col(spark, list(cases), lambda c: F.date_format(event_time(c), "yyyy-MM-dd HH:mm:ss.SSS"))
    for (text, want), value in zip(cases.items(), got):
        expected = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]
        assert value == expected, text


def test_event_day_follows_offset(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _one_col(spark, ["2024-01-01T23:30:00-02:00", "x"], lambda c: event_day(event_time(c)))
    assert got == ["2024-01-02", None]


def test_ip_kinds(spark):
    cases = {
        "10.0.0.1": "ipv4",
        "255.255.255.255": "ipv4",
        "010.1.1.1": "ipv4",
        "256.1.1.1": "invalid",
        "1.2.3": "invalid",
        "10.0.0.1:8080": "invalid",
        " 10.0.0.1": "invalid",
        "2001:DB8:3F:10::61": "ipv6",
        "2001:db8::1": "ipv6",
        "::ffff:10.1.2.3": "ipv6",
        "::": "ipv6",
        "1:2:3:4:5:6:7:8": "ipv6",
        "1:2:3:4:5:6:7:8:9": "invalid",
        "1::2::3": "invalid",
        "[::1]": "invalid",
        "fe80::1%eth0": "invalid",
        "": "invalid",
        "-": "invalid",
        "unknown": "invalid",
        None: "missing",
    }
    assert _one_col(spark, list(cases), ip_kind) == list(cases.values())


def test_subnet_product_and_bot(spark):
    assert _one_col(spark, ["10.1.2.3", "010.1.2.3"], ipv4_subnet) == ["10.1.2", "010.1.2"]
    assert _one_col(spark, ["Mozilla/5.0 (x)", "curl", "", None], agent_product) == ["Mozilla", "curl", "", None]
    agents = ["ExampleBot/2.0", "SPIDER", "a Crawler", "uptime-probe/1", "Mozilla/5.0", "robot", None]
    assert _one_col(spark, agents, is_bot) == [True, True, True, True, False, True, False]


def test_parse_malformed_lines(spark):
    lines = [
        b"2024-01-01 00:00:00,10.0.0.1,A/1",
        b"2024-01-01 00:00:01,10.0.0.2,B/2 (x, y)",
        b"2024-01-01 00:00:02,10.0.0.3",
        b"2024-01-01 00:00:03,,",
        b" 2024-01-01 00:00:04 , 10.0.0.5 ,A/1",
        b'2024-01-01 00:00:05,10.0.0.9,"C, 3"',
        b"t,10.0.0.1,caf\xc3\xa9",
        b"t,10.0.0.1,ch\xff\xfe/1",
        b"",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value binary")
    got = [tuple(r) for r in parse(df).collect()]
    assert got == [
        ("2024-01-01 00:00:00", "10.0.0.1", "A/1"),
        ("2024-01-01 00:00:01", "10.0.0.2", "B/2 (x"),
        ("2024-01-01 00:00:02", "10.0.0.3", None),
        ("2024-01-01 00:00:03", "", ""),
        (" 2024-01-01 00:00:04 ", " 10.0.0.5 ", "A/1"),
        ("2024-01-01 00:00:05", "10.0.0.9", '"C'),
        ("t", "10.0.0.1", "café"),
        ("t", "10.0.0.1", "ch��/1"),
        ("", None, None),
        (None, None, None),
    ]


def test_encode_writes_null_fields_empty(spark):
    df = spark.createDataFrame([("t", None, "a"), (None, None, None)], "timestamp string, ip string, agent string")
    assert [bytes(r.value) for r in encode(df).collect()] == [b"t,,a", b",,"]


_field = st.text(alphabet=st.characters(blacklist_characters=",\n\r", blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(_field, _field, _field), min_size=1, max_size=8))
def test_parse_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, "timestamp string, ip string, agent string")
    back = [tuple(r) for r in parse(encode(df)).collect()]
    assert back == rows


def test_further_time_layouts(spark):
    cases = {
        "1771894800": dt.datetime(2026, 2, 24, 1),
        " \t0000000000\n": dt.datetime(1970, 1, 1),
        "24/Feb/2026:08:15:00 +0130": dt.datetime(2026, 2, 24, 6, 45),
        "24/dEC/2026:08:15:00 -1800": dt.datetime(2026, 12, 25, 2, 15),
        "24.02.2026 08:15:00": dt.datetime(2026, 2, 24, 8, 15),
        "177189480": None,
        "17718948000": None,
        "30/Feb/2026:08:15:00 +0000": None,
        "24/Feb/2026:25:15:00 +0000": None,
        "24/Feb/2026:08:15:00 +1801": None,
        "24/Feb/2026:08:15:00 +1900": None,
        "24/Feb/2026:08:15:00 +0060": None,
        "24/Feb/2026:08:15:00  +0000": None,
        "24/Fev/2026:08:15:00 +0000": None,
        "4.02.2026 08:15:00": None,
        "29.02.2026 08:15:00": None,
        "24.13.2026 08:15:00": None,
        "": None,
        None: None,
    }
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _one_col(spark, list(cases), lambda c: F.date_format(other_event_time(c), "yyyy-MM-dd HH:mm:ss"))
    assert dict(zip(cases, got)) == {text: want and str(want) for text, want in cases.items()}


def test_networks_of_addresses(spark):
    draw = random.Random(5)
    whole = [ipaddress.IPv6Address(draw.getrandbits(128) & draw.getrandbits(128)) for _ in range(50)]
    texts = {str(a) for a in whole} | {a.exploded.upper() for a in whole}
    texts |= {"::", "::1", "1::", "2001:DB8:0:1::7", "::ffff:10.1.2.3", "1:2:3:4:5:6:10.1.2.3", "::2:3:4:5:6:7:8", "1:2:3:4:5:6:7::"}
    expected = {"10.1.2.3": "10.1.2.0", "010.1.2.255": "010.1.2.0", "10.1.2.256": None, "[::1]": None, "-": None, "": None, None: None}
    for text in texts:
        expected[text] = ":".join(f"{int(group, 16):x}" for group in ipaddress.IPv6Address(text).exploded.split(":")[:3]) + "::"
    got = _one_col(spark, list(expected), network_of)
    assert dict(zip(expected, got)) == expected
    again = _one_col(spark, got, network_of)
    assert again == got


def test_browsers(spark):
    cases = {
        "Mozilla/5.0 (KHTML, like Gecko) Chrome/120 Safari/537 Edg/120": "Edge",
        "x EDGE/18": "Edge",
        "Chrome/1 Safari/2": "Chrome",
        "firefox/3": "Firefox",
        "Safari": "other",
        "Safari/5": "Safari",
        None: "other",
    }
    assert _one_col(spark, list(cases), browser) == list(cases.values())
