"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_millis(duration: timedelta) -> int:
    """Convert ``duration`` to milliseconds, raising ``ValueError`` if the result is not a whole number."""
    if duration % MILLISECOND:
        raise ValueError(f"{duration} is not a whole number of milliseconds")
    return duration // MILLISECOND


def to_epoch_ms(dt: datetime) -> int:
    """Convert ``dt`` to epoch milliseconds. Naive datetimes are treated as UTC."""
    return (
        dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    ) // MILLISECOND


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_millis(duration)} milliseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(time_ms: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``time_ms``."""
    return floor_div(time_ms, to_millis(period))


def period_start_ms(time_ms: Column, period: timedelta) -> Column:
    """Truncate ``time_ms`` to the start of its epoch-aligned period."""
    return time_ms - pmod(time_ms, lit(to_millis(period)))


def utc_date(time_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_number(time_ms, DAY).cast("int"))


def to_local_timestamp(time_ms: Column, zone: str) -> Column:
    """Convert epoch milliseconds to local time in ``zone``, as ``TIMESTAMP_NTZ``."""
    utc_ts = timestamp_add("MILLISECOND", time_ms, expr(_EPOCH_NTZ))
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)


def from_local_timestamp(local_ts: Column, zone: str = "UTC") -> Column:
    """Convert a ``TIMESTAMP_NTZ`` holding local time in ``zone`` to a ``TIMESTAMP``."""
    local_as_utc = timestamp_seconds(
        (local_ts - expr(_EPOCH_NTZ)).cast("decimal(18, 6)")
    )
    return local_as_utc if zone == "UTC" else to_utc_timestamp(local_as_utc, zone)
