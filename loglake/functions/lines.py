"""Decoding, splitting and encoding of ``time,ip,agent`` log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = ","


def decode_payload(value: Column) -> Column:
    """Payload bytes as text; bytes that are not valid UTF-8 become U+FFFD.

    ``make_valid_utf8`` repairs the text without failing, where ``decode``
    would raise under ANSI mode.  NULL stays NULL and empty stays empty.
    """
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    """True when the payload bytes are well-formed UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(value.cast("string"))


def split_line(text: Column) -> Column:
    """All comma-separated fields of a line, empty fields kept, no trimming.

    Quotes carry no meaning, so an agent holding a comma is cut at it.
    """
    return F.split(text, FIELD_SEPARATOR, -1)


def line_field(parts: Column, index: int) -> Column:
    """Field ``index`` (zero-based) of a split line, NULL when absent."""
    return F.get(parts, F.lit(index))


def comma_count(text: Column) -> Column:
    """Number of commas in the text (NULL for NULL)."""
    return F.length(text) - F.length(F.replace(text, F.lit(FIELD_SEPARATOR), F.lit("")))


def encode_line(timestamp: Column, ip: Column, agent: Column) -> Column:
    """UTF-8 bytes of ``timestamp,ip,agent``; a NULL field is written empty.

    Each field is coalesced first, because ``concat_ws`` skips NULLs and would
    shift the later fields left.
    """
    fields = [F.coalesce(c, F.lit("")) for c in (timestamp, ip, agent)]
    return F.concat_ws(FIELD_SEPARATOR, *fields).cast("binary")
