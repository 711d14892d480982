"""Instants, epoch seconds and text stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epoch seconds from here on (about the year 294,000) don't fit a timestamp.
LAST_SECOND = 9_200_000_000_000


def instant(now) -> Column:
    """A timestamp column for ``now``: a datetime (naive means UTC), epoch seconds, a column,
    or None for the query's current timestamp (one value per query)."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, (int, float)):
        return F.timestamp_micros(F.lit(int(round(now * 1_000_000))))
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        micros = int((now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        return F.timestamp_micros(F.lit(micros))
    raise TypeError(f"unsupported instant: {now!r}")


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole epoch seconds, rounded down (also for instants before 1970)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds with microseconds, as double."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def iso_stamp(ts: Column) -> Column:
    """``2024-01-01T00:00:00.123456+00:00``; the fraction is omitted when it is zero."""
    with_fraction = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    without = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssxxx")
    return F.when(F.pmod(F.unix_micros(ts), F.lit(1_000_000)) == 0, without).otherwise(with_fraction)


def utc_label(ts: Column) -> Column:
    """``2024-01-01 00:00:00 UTC``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss 'UTC'")
