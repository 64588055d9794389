"""Durations and calendar attributes on zone-less timestamps and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lojastar.functions.casts import Caster, strict_cast

SECONDS_PER_DAY = 86400


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _second_of_day(t: Column) -> Column:
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps); NULL if
    either is NULL.

    Computed from calendar days and seconds of the day, which a zone-less
    value holds as written, so no session time zone -- and no daylight-saving
    gap -- can shift the result.
    """
    a, b = _c(start), _c(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("bigint")
    return days * F.lit(SECONDS_PER_DAY) + (_second_of_day(b) - _second_of_day(a)).cast("bigint")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from its text so that no time zone
    of the Python process or the session converts it."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` (seconds / 86400) as a double."""
    return seconds_between(start, end).cast("double") / F.lit(float(SECONDS_PER_DAY))


def to_text_time(value: Column | str, cast: Caster = strict_cast) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text as a zone-less timestamp; '' gives NULL.

    Non-empty text that does not parse fails the job.
    """
    return cast(F.nullif(_c(value), F.lit("")), "timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_c(day), "month")


def day_of_week_sunday0(day: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_c(day)) - F.lit(1)


def day_name(day: Column | str) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(_c(day), "EEEE")
