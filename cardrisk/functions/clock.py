"""Arithmetic on `timestamp_ntz` values. Durations are in microseconds.

`date_trunc`, `unix_micros` and `timestamp_diff` depend on the session time zone, where daylight saving would
change window lengths and shift buckets. These expressions give the same result in every time zone.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.functions.columns import ColumnOrName, as_column
from cardrisk.functions.numbers import integer_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime.datetime(1970, 1, 1)
_MICROSECOND = datetime.timedelta(microseconds=1)


def timestamp_ntz_lit(value: datetime.datetime) -> Column:
    """Return a `timestamp_ntz` literal. Passing the datetime to `F.lit` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return integer_divide(
        as_column(ts) - timestamp_ntz_lit(_EPOCH), F.lit(_MICROSECOND)
    )


def add_micros(ts: ColumnOrName, offset: Column | int) -> Column:
    """Add `offset` microseconds to `ts`."""
    return as_column(ts) + F.lit(_MICROSECOND) * offset


def from_micros(epoch_micros: Column | int) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of `micros`."""
    return add_micros(timestamp_ntz_lit(_EPOCH), epoch_micros)


def floor_to(value: ColumnOrName, unit: Column | int) -> Column:
    """Round `value` down to a multiple of `unit`."""
    return as_column(value) - F.pmod(value, F.lit(unit))


def ceil_to(value: ColumnOrName, unit: int) -> Column:
    """Round `value` up to a multiple of `unit`."""
    return as_column(value) + F.pmod(F.negative(value), F.lit(unit))


def day(ts: ColumnOrName) -> Column:
    """Return the calendar date of `ts`."""
    return as_column(ts).cast("date")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate `ts` to the start of the hour."""
    return add_micros(day(ts).cast("timestamp_ntz"), F.hour(ts) * HOUR)


def week_start(ts: ColumnOrName) -> Column:
    """Return the Monday of the week containing `ts`."""
    return F.trunc(day(ts), "week")
