"""Event time, day labels and time buckets, all in UTC.

Event-time text is read leniently but strictly bounded: year-month-day
(``yyyy-M-d``), optionally a space or ``T`` and ``H:m``, ``H:m:s`` or
``H:m:s.fraction``, optionally ``Z`` or an offset such as ``+01:00``; outer
white space is ignored, a year alone or a year and month mean the first day.
Spark's cast also accepts time-only text (dated today), six-digit years and
zone names, so a pattern gates the cast.  Impossible dates and times give NULL
through ``try_cast`` and never raise, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted event-time layouts, as one Java regular expression.
EVENT_TIME_PATTERN = (
    r"^\s*\d{4}(-\d{1,2}(-\d{1,2}([ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?"
    r"(Z|[+-]\d{1,2}(:?\d{2})?)?)?)?)?\s*$"
)

DAY_FORMAT = "yyyy-MM-dd"


def event_time(text: Column) -> Column:
    """Parse log timestamp text to a UTC timestamp, NULL when unparseable."""
    # The cast reads a zone only after seconds.
    with_seconds = F.regexp_replace(text, r"([ T]\d{1,2}:\d{1,2})(Z|[+-][\d:]+)\s*$", "$1:00$2")
    read = F.coalesce(text.try_cast(T.TimestampType()), with_seconds.try_cast(T.TimestampType()))
    return F.when(text.rlike(EVENT_TIME_PATTERN), read)


# Layouts that some clients log instead, as Java regular expressions: epoch seconds, web-server time
# with an offset of at most 18 hours, and day before month in UTC.
EPOCH_PATTERN = r"^\s*(\d{10})\s*$"
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"
SERVER_TIME_PATTERN = (
    rf"(?i)^\s*(\d{{2}})/({MONTHS.replace(' ', '|')})/(\d{{4}}):(\d{{2}}:\d{{2}}:\d{{2}}) "
    r"([+-])(0\d|1[0-7]|18(?=00))([0-5]\d)\s*$"
)
DAY_FIRST_PATTERN = r"^\s*(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2}:\d{2})\s*$"


def other_event_time(text: Column) -> Column:
    """UTC time of text in one of three further layouts, NULL for anything else or an impossible time."""

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(text, pattern, i)

    def written(year: Column, month: Column, day: Column, time: Column) -> Column:
        return F.concat_ws(" ", F.concat_ws("-", year, month, day), time).try_cast(T.TimestampType())

    server, day_first = SERVER_TIME_PATTERN, DAY_FIRST_PATTERN
    month = F.lpad(((F.instr(F.lit(MONTHS), F.lower(part(server, 2))) + 3) / 4).cast("int").cast("string"), 2, "0")
    local = written(part(server, 3), month, part(server, 1), part(server, 4))
    offset = part(server, 6).try_cast("long") * 3600 + part(server, 7).try_cast("long") * 60
    offset = F.when(part(server, 5) == "-", -offset).otherwise(offset)
    return (
        F.when(text.rlike(EPOCH_PATTERN), F.timestamp_seconds(part(EPOCH_PATTERN, 1).try_cast("long")))
        .when(text.rlike(server), F.timestamp_micros(F.unix_micros(local) - offset * 1_000_000))
        .when(text.rlike(day_first), written(*(part(day_first, i) for i in (3, 2, 1, 4))))
    )


def event_day(ts: Column) -> Column:
    """``yyyy-MM-dd`` text of a timestamp's UTC date (session zone is UTC)."""
    return F.date_format(ts, DAY_FORMAT)


def floor_time(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def window_bounds(ts: Column, seconds: int) -> tuple[Column, Column]:
    """Start and end of the half-open, epoch-aligned window holding ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    start = micros - F.pmod(micros, step)
    return F.timestamp_micros(start), F.timestamp_micros(start + step)
