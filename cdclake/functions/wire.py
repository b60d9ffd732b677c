"""Conversions between wire encodings and Spark types.

Change events carry dates as signed days since 1970-01-01 and zone-less
timestamps as microseconds since 1970-01-01 00:00. The conversions below
anchor at a zone-less epoch, so they do not shift with the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def days_to_date(col) -> Column:
    """Signed epoch days to ``date``."""
    return F.date_from_unix_date(_c(col))


def date_to_days(col) -> Column:
    """``date`` to signed epoch days."""
    return F.unix_date(_c(col))


def micros_to_timestamp(col) -> Column:
    """Epoch microseconds to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", _c(col), F.expr(_NTZ_EPOCH))


def millis_to_timestamp(col) -> Column:
    """Epoch milliseconds (UTC) to ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", _c(col), F.expr(_NTZ_EPOCH))


def timestamp_to_micros(col) -> Column:
    """``timestamp_ntz`` to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _c(col))


def timestamp_to_millis(col) -> Column:
    """``timestamp_ntz`` to epoch milliseconds, truncated."""
    return F.timestamp_diff("MILLISECOND", F.expr(_NTZ_EPOCH), _c(col))


def wire_to_logical(col, kind: str) -> Column:
    """Decode one wire column of the given spec kind to its logical type."""
    if kind == "int_days":
        return days_to_date(col)
    if kind == "micros":
        return micros_to_timestamp(col)
    return _c(col)


def logical_to_wire(col, kind: str) -> Column:
    """Encode one logical column of the given spec kind to its wire type."""
    if kind == "int_days":
        return date_to_days(col)
    if kind == "micros":
        return timestamp_to_micros(col)
    return _c(col)


def shift_time(col, days: int = 0, hours: int = 0, minutes: int = 0) -> Column:
    """A zone-less timestamp moved by a number of days, hours and minutes."""
    return _c(col) + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(0))


def format_time(col, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as text in the loader's format."""
    return F.date_format(_c(col), pattern)


def parse_time(col, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``pattern`` to a zone-less timestamp (null when it does not parse)."""
    return F.try_to_timestamp(_c(col), F.lit(pattern)).cast("timestamp_ntz")
