"""Zone-free arithmetic on wall-clock timestamps.

Input times are ``TIMESTAMP_NTZ`` local wall-clock values. Spark's own
``date_trunc`` and ``timestampdiff`` reinterpret such values in the session
time zone around clock changes, and ``timestampdiff`` counts elapsed seconds
rather than second boundaries. The helpers here build everything from the date
and the clock fields, which never depend on the session zone, so results are
the same in every session and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MISSING_TIMESTAMP

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def second_of_day(ts: Column | str) -> Column:
    """Whole seconds since local midnight."""
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 on the wall clock (floored)."""
    ts = _col(ts)
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * SECONDS_PER_DAY + second_of_day(ts).cast("long")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 on the wall clock."""
    ts = _col(ts)
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * SECONDS_PER_DAY + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    frac = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return whole * 1_000_000 + frac


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``.

    Sub-second parts are dropped. The width must divide a day, so epoch
    alignment equals alignment to local midnight.
    """
    if seconds <= 0 or SECONDS_PER_DAY % seconds:
        raise ValueError(f"bucket width {seconds}s must divide a day")
    ts = _col(ts)
    sod = second_of_day(ts)
    midnight = F.to_date(ts).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", sod - sod % F.lit(seconds), midnight)


def truncate_minute(ts: Column | str) -> Column:
    """``ts`` truncated to the minute, zone-free."""
    return time_bucket(ts, 60)


def truncate_hour(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, zone-free."""
    return time_bucket(ts, 3600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed count of whole-second boundaries crossed from ``start`` to ``end``."""
    return epoch_seconds(end) - epoch_seconds(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 3_600_000_000


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed fractional minutes from ``start`` to ``end``."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 60_000_000


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """``ts`` shifted by a signed whole number of hours; no daylight rule."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return _col(ts) + F.make_dt_interval(F.lit(0), h.cast("int"), F.lit(0), F.lit(0))


def month_start(ts: Column | str) -> Column:
    """First day of the month of ``ts`` as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """Monday on or before the date of ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def ts_literal(value: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from ISO text."""
    return F.to_timestamp_ntz(F.lit(value))


def or_missing(ts: Column | str) -> Column:
    """``ts``, with a missing value read as 1970-01-01 00:00:00."""
    return F.coalesce(_col(ts), ts_literal(MISSING_TIMESTAMP))


def freshest(*stamps: Column | str) -> Column:
    """Greatest of several stamps, each missing one read as 1970-01-01; never null."""
    return F.greatest(*[or_missing(s) for s in stamps])


def _between(value: Column, start: Column | None, end: Column | None) -> Column:
    after = F.lit(True) if start is None else value >= start
    return after if end is None else after & (value < end)


def in_period(ts: Column | str, start: str | None, end: str | None) -> Column:
    """Half-open range test ``start <= ts < end`` against wall-clock literals; None leaves a side open."""
    return _between(_col(ts), *[None if t is None else ts_literal(t) for t in (start, end)])


def date_in_period(ts: Column | str, start: str | None, end: str | None) -> Column:
    """Half-open range test on the date of ``ts``; None leaves a side open."""
    return _between(F.to_date(_col(ts)), *[None if t is None else F.lit(t).cast("date") for t in (start, end)])
