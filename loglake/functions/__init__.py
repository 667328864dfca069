"""Column expressions for log lines, event times, addresses and agents.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and needs no Python worker.
"""

from loglake.functions.addresses import ip_kind, ipv4_subnet, is_ipv4, is_ipv6
from loglake.functions.agents import agent_product, is_bot
from loglake.functions.lines import (
    comma_count,
    decode_payload,
    encode_line,
    is_valid_utf8,
    line_field,
    split_line,
)
from loglake.functions.times import event_day, event_time, floor_time, window_bounds

__all__ = [
    "agent_product",
    "comma_count",
    "decode_payload",
    "encode_line",
    "event_day",
    "event_time",
    "floor_time",
    "ip_kind",
    "ipv4_subnet",
    "is_bot",
    "is_ipv4",
    "is_ipv6",
    "is_valid_utf8",
    "line_field",
    "split_line",
    "window_bounds",
]
