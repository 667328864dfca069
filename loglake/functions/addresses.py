"""Classification of client address text.

Nothing is trimmed or normalised: ``' 10.0.0.1'``, ``10.0.0.1:8080`` and
``[::1]`` are invalid as written.  The patterns are built from the address
grammar rather than listed by hand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 part: 1 to 3 decimal digits with a value from 0 to 255.
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_HEX = r"[0-9A-Fa-f]{1,4}"


def _groups(n: int) -> str:
    """Exactly ``n`` colon-separated hex groups (empty text for 0)."""
    if n == 0:
        return ""
    return _HEX + (rf"(:{_HEX}){{{n - 1}}}" if n > 1 else "")


def _up_to_groups(n: int) -> str:
    """Zero to ``n`` colon-separated hex groups."""
    if n == 0:
        return ""
    return rf"({_HEX}(:{_HEX}){{0,{n - 1}}})?"


def _ipv6_pattern() -> str:
    """Eight hex groups, or fewer around one ``::``; the last two may be IPv4."""
    forms = [_groups(8), rf"({_HEX}:){{6}}{_IPV4}"]
    # '::' stands for one or more zero groups, so at most 7 groups are written.
    for left in range(0, 8):
        right = 7 - left
        forms.append(_groups(left) + "::" + _up_to_groups(right))
    # With an IPv4 tail the tail counts as two groups: at most 5 hex groups.
    for left in range(0, 6):
        right = 5 - left
        tail = rf"({_HEX}:){{0,{right}}}" if right > 0 else ""
        forms.append(_groups(left) + "::" + tail + _IPV4)
    return "|".join(f"({f})" for f in forms)


# A final line break would pass "$".
LINE_BREAK = r"[\r\n\x{85}\x{2028}\x{2029}]"
IPV4_PATTERN = rf"^{_IPV4}$"
IPV6_PATTERN = rf"^({_ipv6_pattern()})$"


def is_ipv4(ip: Column) -> Column:
    """Four dot-separated decimal parts of 1 to 3 digits, each 0 to 255."""
    return ip.rlike(IPV4_PATTERN) & ~ip.rlike(LINE_BREAK)


def is_ipv6(ip: Column) -> Column:
    """A textual IPv6 address without zone, brackets or port."""
    return ip.rlike(IPV6_PATTERN) & ~ip.rlike(LINE_BREAK)


def ip_kind(ip: Column) -> Column:
    """``missing``, ``ipv4``, ``ipv6`` or ``invalid`` for an address text."""
    return (
        F.when(ip.isNull(), F.lit("missing"))
        .when(is_ipv4(ip), F.lit("ipv4"))
        .when(is_ipv6(ip), F.lit("ipv6"))
        .otherwise(F.lit("invalid"))
    )


def ipv4_subnet(ip: Column) -> Column:
    """The /24 network of an IPv4 text: its first three parts, as written."""
    return F.substring_index(ip, ".", 3)


def _groups_of(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":"))


def ipv6_groups(ip: Column) -> Column:
    """The eight groups of an IPv6 text, in lower-case hex without leading zeros."""
    parts = [F.regexp_extract(ip, r"(\d+)\.(\d+)\.(\d+)\.(\d+)$", i).try_cast("int") for i in range(1, 5)]
    last = [F.hex(high * 256 + low) for high, low in (parts[:2], parts[2:])]
    text = F.when(ip.contains("."), F.concat(F.regexp_extract(ip, "^(.*:)", 1), F.concat_ws(":", *last))).otherwise(ip)
    # A '::' stands for as many zero groups as are missing.
    sides = F.split(F.lower(text), "::", 2)
    left, right = _groups_of(F.get(sides, F.lit(0))), _groups_of(F.coalesce(F.get(sides, F.lit(1)), F.lit("")))
    zeros = F.array_repeat(F.lit("0"), (8 - F.size(left) - F.size(right)).cast("int"))
    return F.transform(F.concat(left, zeros, right), lambda group: F.regexp_replace(group, "^0+(?=.)", ""))


def network_of(ip: Column) -> Column:
    """An address cut to its network: the /24 of IPv4, the /48 of IPv6, NULL for anything else."""
    ipv6 = F.concat(F.array_join(F.slice(ipv6_groups(ip), 1, 3), ":"), F.lit("::"))
    return F.when(is_ipv4(ip), F.concat(ipv4_subnet(ip), F.lit(".0"))).when(is_ipv6(ip), ipv6)
