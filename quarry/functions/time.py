"""Calendar helpers for crawl and rating times.

The tables store times as ``TIMESTAMP_NTZ`` holding UTC wall-clock values, so
a "UTC day" is simply the date part, independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of a UTC wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_bounds(day: dt.date) -> tuple[Column, Column]:
    """Timestamp literals bounding one UTC day, usable in pushed-down filters."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    fmt = "%Y-%m-%d %H:%M:%S"
    return (
        F.to_timestamp_ntz(F.lit(start.strftime(fmt))),
        F.to_timestamp_ntz(F.lit(end.strftime(fmt))),
    )
