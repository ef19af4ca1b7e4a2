"""Calendar and duration expressions on wall-clock trip times.

Trip times are ``TIMESTAMP_NTZ``: wall-clock readings without a time zone.
Every expression here is independent of the session time zone, so results do
not move across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

_EPOCH_NTZ = "1970-01-01 00:00:00"

# Zone in which a feed's zoned times show the wall clock: writers without a
# time zone type store the wall clock as if it were UTC.
FEED_ZONE = "UTC"


def to_timestamp_ntz(c: Column, dtype: DataType, zone: str = FEED_ZONE) -> Column:
    """A feed time column as ``TIMESTAMP_NTZ``; unparsable text becomes NULL.

    A zoned instant becomes the wall-clock reading in ``zone``, whatever the
    session zone."""
    if isinstance(dtype, TimestampNTZType):
        return c
    if isinstance(dtype, TimestampType):
        utc = F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return c.try_cast("timestamp_ntz")


def _epoch() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (both ``TIMESTAMP_NTZ``),
    truncated toward zero.  Subtracting wall-clock values gives a day-time
    interval, which involves no time zone."""
    return (_as_column(end) - _as_column(start)).cast("interval second").cast("bigint")


def to_whole_second(c: Column) -> Column:
    """Drop any fraction of a second from a ``TIMESTAMP_NTZ`` value.

    The sub-second part is read from the microseconds since the epoch (a
    zone offset shifts whole seconds only, so the remainder is the same in
    every zone) and subtracted on the wall clock, which ``timestamp_add``
    keeps as ``TIMESTAMP_NTZ``.  ``date_trunc`` would pass through the
    session zone and move times inside a daylight-saving gap.
    """
    micros = F.timestamp_diff("MICROSECOND", _epoch(), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(1_000_000)), c)


def trip_date(c: Column) -> Column:
    """Calendar date of a trip time."""
    return F.to_date(c)


def hour_of_day(c: Column) -> Column:
    """Hour 0-23 of a trip time."""
    return F.hour(c)


def weekday_number(c: Column) -> Column:
    """Day of the week, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(c)


def weekday_name(c: Column) -> Column:
    """Full English day name (``Sunday``)."""
    return F.date_format(c, "EEEE")


def duration_seconds(pickup: Column | str, dropoff: Column | str) -> Column:
    """Whole seconds from pickup to dropoff on the wall clock; negative when
    dropoff is earlier, NULL when either end is NULL.  A trip across a
    daylight-saving change counts wall-clock time, whatever the session
    zone."""
    return _whole_seconds_between(pickup, dropoff)


def hour_start(c: Column) -> Column:
    """The whole wall-clock hour in which a trip time lies."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(3_600_000_000)), c)
