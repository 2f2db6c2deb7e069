"""Timestamp arithmetic in integer microseconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.config import DAY, SECOND

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def from_epoch(seconds: str) -> Column:
    """Convert epoch seconds to a timestamp, rounding half to even at microsecond precision.

    The fractional part is scaled separately because scaling the full value would lose precision.
    """
    whole_seconds = f"floor({seconds})"
    fraction_micros = f"cast(rint(({seconds} - {whole_seconds}) * {SECOND}) as bigint)"
    return F.expr(f"timestamp_micros({whole_seconds} * {SECOND} + {fraction_micros})")


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return ``dt`` as a timestamp, or the current time if it is None. Naive datetimes are treated as UTC."""
    if dt is None:
        return F.current_timestamp()
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((aware_dt - EPOCH) // timedelta(microseconds=1)))


def add_micros(time: Column | str, micros: int | Column) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def floor_to_interval(time: Column | str, width: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of ``width`` microseconds."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def floor_div(value: Column, width: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor = F.lit(width).cast("bigint")
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def interval_index(time: Column | str, width: int) -> Column:
    """Return the index of the epoch-aligned interval of ``width`` microseconds that contains ``time``."""
    return floor_div(F.unix_micros(time), width)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(interval_index(time, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, truncated toward zero."""
    return F.call_function("div", micros_between(start, end), F.lit(1000))


def latency_ms() -> Column:
    """Return the exchange-to-collector latency in milliseconds. Clock skew can make it negative."""
    return millis_between("event_ts", "receipt_ts")
