"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Gaps and durations are computed in whole microseconds (longs) so that a gap exactly at a
limit compares as equal; they are converted to seconds only for output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A zone-less literal.  Spark would turn a datetime into an instant first and move it by the
    difference of the session's and the driver's time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, from its parts, so that
    hours which a time zone skips or repeats count like any other."""
    t = _c(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = (days * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return micros(end) - micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, exact to the microsecond, as a double."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def epoch_seconds(ts: Column | str) -> Column:
    return micros(ts).cast("double") / F.lit(1_000_000.0)


def add_micros(ts: Column | str, amount: Column | int) -> Column:
    amt = amount if isinstance(amount, Column) else F.lit(amount).cast("long")
    return F.timestamp_add("MICROSECOND", amt, _c(ts))


def floor_div(value: Column, width: int) -> Column:
    """Floor division of a long column by a positive width, exact for negative values."""
    w = F.lit(width).cast("long")
    return ((value - F.pmod(value, w)) / w).cast("long")


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Truncate a zone-less timestamp to a multiple of ``seconds`` since 1970 (e.g. the hour)."""
    us = micros(ts)
    width = seconds * 1_000_000
    return add_micros(epoch(), us - F.pmod(us, F.lit(width).cast("long")))


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x
