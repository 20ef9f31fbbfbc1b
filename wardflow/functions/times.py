"""Time expressions: strict stay-time parsing, durations and age at an event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stay time: four-digit year, then one- or two-digit month, day, hour, minute and second. ``\z`` also rules out a
# line break at the end, which ``$`` would accept.
STAY_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def parse_stay_time(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from ``yyyy-M-d H:m:s`` text, or null when the text is anything else.

    Surrounding spaces, a bare date, text such as ``N/A`` and impossible dates all give null.
    """
    c = F.col(text) if isinstance(text, str) else text
    ok = c.rlike(STAY_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(c, STAY_TIME_PATTERN, i).cast("int")

    fields_ok = (part(4) <= 23) & (part(5) <= 59) & (part(6) <= 59)
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(ok & fields_ok, ts)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (whole seconds / 3600); null if either is null."""
    return F.timestamp_diff("SECOND", start, end).cast("double") / F.lit(3600.0)


def plus_hours(ts: Column, hours: float) -> Column:
    """A timestamp shifted by a number of hours (an exact day-time interval)."""
    seconds = int(round(hours * 3600))
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def age_at(anchor_age: Column, anchor_year: Column, ts: Column, cap_above: int = 89, cap_to: int = 90) -> Column:
    """``anchor_age + year(ts) - anchor_year``; ages above ``cap_above`` become ``cap_to``."""
    age = anchor_age + F.year(ts) - anchor_year
    return F.when(age > cap_above, F.lit(cap_to)).otherwise(age)
