"""Event time, window arithmetic and window labels.

All results are independent of the session time zone: instants are built
from epoch seconds and wall-clock text is rendered from explicit offsets.
Windows are aligned to 1970-01-01 00:00 UTC, as event-time windows are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
STATS_WINDOW_DAYS = 31
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def local_midnight(rating_date: Column, tz: str = "UTC") -> Column:
    """The instant at which ``rating_date`` starts in time zone ``tz``."""
    utc_midnight = F.timestamp_seconds(F.unix_date(rating_date).cast("long") * SECONDS_PER_DAY)
    if tz == "UTC":
        return utc_midnight
    return F.to_utc_timestamp(utc_midnight, tz)


def utc_day(instant: Column) -> Column:
    """Days since 1970-01-01 of the UTC day holding ``instant`` (BIGINT)."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY)


def tumbling_start_day(day: Column, days: int = STATS_WINDOW_DAYS) -> Column:
    """First day (days since epoch) of the fixed ``days``-long window holding ``day``."""
    return day - F.pmod(day, F.lit(days))


def day_instant(day: Column) -> Column:
    """Midnight UTC of a day number, as a TIMESTAMP."""
    return F.timestamp_seconds(day.cast("long") * SECONDS_PER_DAY)


def day_date(day: Column) -> Column:
    return F.date_from_unix_date(day.cast("int"))


def month_label(start_day: Column) -> Column:
    """``yyyy-MM`` of a window's first UTC day; not a calendar month."""
    return F.date_format(day_date(start_day), "yyyy-MM")


def iso_local(instant: Column, tz: str = "UTC") -> Column:
    """``instant`` as wall-clock text in ``tz``: ``yyyy-MM-ddTHH:mm:ss``, no offset."""
    local = instant if tz == "UTC" else F.from_utc_timestamp(instant, tz)
    secs = F.unix_seconds(local)
    day = F.floor(secs / SECONDS_PER_DAY)
    sod = secs - day * SECONDS_PER_DAY
    clock = F.make_timestamp_ntz(
        F.year(day_date(day)),
        F.month(day_date(day)),
        F.dayofmonth(day_date(day)),
        (sod / 3600).cast("int"),
        ((sod / 60) % 60).cast("int"),
        (sod % 60).cast("int"),
    )
    return F.date_format(clock, ISO_FORMAT)
