"""Time conversions that do not depend on the session time zone.

Event logs carry epoch milliseconds; tables carry zone-free (UTC wall clock)
timestamps.  Adding an interval to the zone-free epoch keeps every
conversion exact and independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Day names used when a weekday is written out, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Access-log time stamps, e.g. 01/Jul/2023:00:00:01 -0400.
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_millis(ms) -> Column:
    """Epoch milliseconds to a UTC wall-clock timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch_ntz())


def from_epoch_whole_seconds(ms) -> Column:
    """Epoch milliseconds to a UTC wall-clock timestamp cut to the whole second."""
    return F.timestamp_add("SECOND", F.floor(_col(ms) / 1000), epoch_ntz())


def instant_to_utc(ts) -> Column:
    """A time-zone-aware timestamp (an instant) as its UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch_ntz())


def parse_access_log_time(s) -> Column:
    """``dd/Mon/yyyy:HH:mm:ss +zzzz`` to UTC wall clock; null when it does not parse."""
    return instant_to_utc(F.try_to_timestamp(_col(s), F.lit(ACCESS_LOG_TIME_FORMAT)))


def weekday_monday0(ts) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def weekday_sunday0(ts) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def weekday_name(ts) -> Column:
    """English day name, Monday to Sunday."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.weekday(_col(ts)) + 1)


def calendar_parts(ts, weekday: Column) -> list[Column]:
    """hour, day, week (ISO), month, year and the given weekday of a timestamp."""
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday.alias("weekday"),
    ]
