"""Calendar parts of a sale or review time, always taken in UTC.

Instants (TimestampType) are turned into their UTC date from epoch microseconds, so
the result does not depend on the session time zone. Wall-clock timestamps
(TimestampNTZType) are taken as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column, dtype: DataType | None = None) -> Column:
    """UTC calendar date of a timestamp column."""
    if isinstance(dtype, TimestampNTZType):
        return ts.cast("date")
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))).cast("decimal(20,0)") / _MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))


def year_month(date: Column) -> Column:
    """'yyyy-MM' label of a date."""
    return F.date_format(date, "yyyy-MM")


def weekday_name(date: Column) -> Column:
    """English weekday name of a date, e.g. 'Wednesday'."""
    return F.date_format(date, "EEEE")
