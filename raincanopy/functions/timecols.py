"""Zoneless time literals and hourly slot arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, folded by the optimizer and pushed to scans."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def date_lit(value: dt.date) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'")


def window_start(as_of: dt.datetime, days: int) -> dt.datetime:
    """Cut-off of the rolling rain window: ``as_of - days``."""
    return as_of - dt.timedelta(days=days)


def first_slot(as_of: dt.datetime, days: int) -> dt.datetime:
    """Slot 0: 00:50 on the calendar day ``days`` before ``as_of``."""
    return dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time(0, 50))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, on the
    zoneless clock.

    Built from the calendar day and the time-of-day fields, which read a
    zoneless value as it is; ``timestamp_diff`` would pass through the
    session time zone and stretch or shrink hours at clock changes.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(col), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    seconds = days * 86_400 + F.hour(col) * 3_600 + F.minute(col) * 60
    fraction = F.extract(F.lit("SECOND"), col) * 1_000_000
    return (seconds * 1_000_000 + fraction).cast("bigint")


def micros_since(start: dt.datetime, ts: Column | str) -> Column:
    """Microseconds from ``start`` to a zoneless timestamp column."""
    start_us = int((start - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000 + start.microsecond
    return epoch_micros(ts) - F.lit(start_us)


def slot_index(as_of: dt.datetime, days: int, ts: Column | str) -> Column:
    """Index of the hourly slot a reading falls exactly on, else NULL.

    Slots run hourly at minute 50 from :func:`first_slot` for ``24 * days``
    hours.  A reading off the slot grid (other minute, seconds) gets NULL.
    """
    us = micros_since(first_slot(as_of, days), ts)
    n = 24 * days
    k = (us / F.lit(HOUR_US)).cast("int")
    return F.when((us >= 0) & (us % F.lit(HOUR_US) == 0) & (us < F.lit(n * HOUR_US)), k)


def day_span(start: Column, end: Column) -> Column:
    """Every date from ``start`` to ``end`` inclusive; empty when ``start > end``.

    ``sequence`` alone would count down over a reversed range.
    """
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
