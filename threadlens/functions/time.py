"""Calendar parts of epoch-second timestamps in a chosen zone, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(epoch_seconds: str | Column) -> Column:
    """The UTC wall-clock time of ``epoch_seconds`` as TIMESTAMP_NTZ."""
    secs = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.timestamp_add("SECOND", secs, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def local_wall_clock(epoch_seconds: str | Column, time_zone: str = "UTC") -> Column:
    """Wall-clock time in ``time_zone``; the session time zone plays no part."""
    utc = utc_wall_clock(epoch_seconds)
    if time_zone.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)


def weekday(epoch_seconds: str | Column, time_zone: str = "UTC") -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(local_wall_clock(epoch_seconds, time_zone)).cast("int")


def hour(epoch_seconds: str | Column, time_zone: str = "UTC") -> Column:
    """0 to 23."""
    return F.hour(local_wall_clock(epoch_seconds, time_zone)).cast("int")


def utc_day(epoch_seconds: str | Column) -> Column:
    """Calendar date in UTC."""
    return F.to_date(utc_wall_clock(epoch_seconds))


def hour_bucket(epoch_seconds: str | Column) -> Column:
    """Start of the hour-aligned window holding the timestamp, in epoch seconds."""
    secs = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return secs - F.pmod(secs, F.lit(3600))
