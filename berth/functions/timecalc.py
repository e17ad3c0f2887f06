"""Zone-free time arithmetic.

Durations in this warehouse count *boundaries crossed*: 10:59:59 to 11:00:00 is
one hour. Spark's ``timestamp_diff`` counts whole elapsed units instead, and
``date_trunc`` turns a zoneless timestamp into a zoned one, so boundaries are
counted here from seconds since a fixed zoneless epoch.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import EVENT_TS_FORMAT

_EPOCH = _dt.datetime(1970, 1, 1)

# Seconds per unit for boundary counting.
_UNIT_SECONDS = {"SECOND": 1, "MINUTE": 60, "HOUR": 3600}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zoneless timestamp."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _c(ts))


def boundaries(unit: str, start, end) -> Column:
    """Number of ``unit`` boundaries crossed going from ``start`` to ``end`` (negative when end is earlier)."""
    n = _UNIT_SECONDS[unit.upper()]
    if n == 1:
        return epoch_seconds(end) - epoch_seconds(start)
    return F.floor(epoch_seconds(end) / F.lit(n)).cast("long") - F.floor(epoch_seconds(start) / F.lit(n)).cast("long")


def date_key(d) -> Column:
    """yyyyMMdd of a date or timestamp as an integer, by arithmetic rather than formatting."""
    c = _c(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_month(d) -> Column:
    """yyyy-MM of a date."""
    return F.date_format(_c(d), "yyyy-MM")


def parse_strict_ts(text) -> Column:
    """Zoneless timestamp from exactly ``yyyy-MM-dd HH:mm:ss`` with a real date and time, else null.

    The shape is checked first, so lenient forms (``2026-3-4``, ``T`` separators,
    fractions, a bare year) never parse; the calendar check is zone-free.
    """
    t = _c(text)
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    return F.when(t.rlike(shape), t.try_cast("timestamp_ntz"))


def parse_strict_date(text) -> Column:
    """Date from exactly ``yyyy-MM-dd`` with a real calendar date, else null."""
    t = _c(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date"))


__all__ = ["epoch_seconds", "boundaries", "date_key", "year_month", "parse_strict_ts", "parse_strict_date", "EVENT_TS_FORMAT"]
