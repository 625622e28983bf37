"""Parsing of landed date-time text.

Landed files carry times as ``YYYY-MM-DD``, optionally followed by a space or
``T`` and ``HH:MM:SS``, optionally followed by a UTC offset.  The offset is
dropped without converting: the wall clock is what the exchange printed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsense.functions.numeric import col_of

# Accepted layout of a landed date-time text: date, optional time, optional offset.
WALL_CLOCK_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d))?(?:[+-]\d{2}:\d{2})?\z"


def parse_wall_clock(text: Column | str) -> Column:
    """``timestamp_ntz`` of the wall clock in ``text``; null for other forms or impossible dates."""
    s = col_of(text)
    ok = s.rlike(WALL_CLOCK_PATTERN)

    def part(i: int, default: str | None = None) -> Column:
        p = F.regexp_extract(s, WALL_CLOCK_PATTERN, i)
        if default is not None:
            p = F.when(p == "", F.lit(default)).otherwise(p)
        return p.cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1), part(2), part(3), part(4, "0"), part(5, "0"), part(6, "0").cast("decimal(8,6)")
    )
    return F.when(ok, ts)


def utc_day(ts: Column | str) -> Column:
    """Calendar day in UTC of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))
