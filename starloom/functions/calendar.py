"""Calendar expressions used by the rental reports and available to callers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c) -> Column:
    """A timestamp or date-like text as a date."""
    return F.to_date(_col(c))


def month_end(c) -> Column:
    """The last day of the month of ``c``; null for null."""
    return F.last_day(_col(c))


def month_start_before(c, months: int) -> Column:
    """The first day of the month ``months`` months before ``c``."""
    return F.trunc(F.add_months(_col(c), -months), "month")


def interval_excess(start, end, days) -> Column:
    """Whole days from ``start`` to ``end`` beyond an allowance of ``days``, never negative; null if unknown."""
    allowance = _col(days) if not isinstance(days, int) else F.lit(days)
    excess = F.timestamp_diff("DAY", _col(start), _col(end)) - allowance
    return F.when(excess.isNotNull(), F.greatest(excess, F.lit(0)))


def clock_value(as_of: dt.datetime | None = None) -> Column:
    """A fixed point in time for reproducible reports, or the query's current time."""
    return F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.localtimestamp()
