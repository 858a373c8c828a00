"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

Spark's ``date_trunc``, ``date_format`` and casts convert such values using the session time
zone, which shifts them around DST transitions. These functions are independent of that zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    translate,
    try_multiply,
    unix_micros,
    unix_millis,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def at(dt: datetime) -> Column:
    """Return a naive UTC ``datetime`` as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat(sep=' ')}'")


def format_duration(length: timedelta) -> str:
    """Format ``length`` as a duration string for windows, watermarks and triggers."""
    return f"{length // MICROSECOND} microseconds"


def interval(length: timedelta) -> Column:
    """Return ``length`` as an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL {format_duration(length)}")


def epoch_micros(timestamp: Column | str) -> Column:
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return call_function("div", timestamp - at(EPOCH), interval(MICROSECOND))


def from_epoch_micros(micros: Column) -> Column:
    return at(EPOCH) + micros * interval(MICROSECOND)


def period_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the ``length`` period containing ``timestamp``, counted from the epoch."""
    micros = epoch_micros(timestamp)
    period_micros = lit(length // MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(index: Column, length: timedelta) -> Column:
    """Return the start timestamp for a ``period_index``, or null if it is out of range."""
    return from_epoch_micros(try_multiply(index, lit(length // MICROSECOND)))


def floor_time(timestamp: Column | str, length: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its ``length`` period."""
    return period_start(period_index(timestamp, length), length)


def epoch_millis(timestamp: Column | str) -> Column:
    return period_index(timestamp, MILLISECOND)


def to_instant(timestamp: Column | str) -> Column:
    """Convert to Spark's time-zone-aware ``timestamp``, the only type that supports watermarks."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    return from_epoch_micros(unix_micros(instant))


def utc_now() -> Column:
    """Return the current UTC time at millisecond precision, constant per query or micro-batch."""
    return period_start(unix_millis(current_timestamp()), MILLISECOND)


def format_hour(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyyMMddHH``."""
    return translate(substring_index(timestamp.cast("string"), ":", 1), "- ", "")
