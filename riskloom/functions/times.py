"""Timestamp parsing and arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    length,
    lit,
    pmod,
    raise_error,
    substring,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}(?:[T ]{_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"
)


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[(T| )hh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]]``, returning null if invalid.

    Surrounding spaces are ignored. The time zone defaults to UTC and the time to midnight.
    """
    text = trim(text)
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = when(length(text) == 10, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, suffix).try_cast("timestamp")
    )


def parse_time_strictly(text: Column) -> Column:
    """Parse like :func:`parse_time`, but fail the job on invalid non-empty text."""
    parse_error = raise_error(concat(lit("unreadable transaction time: "), text))
    return when(text != "", coalesce(parse_time(text), parse_error))


def timestamp_lit(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count whole 24-hour periods from ``start`` to ``end``, rounding down even when negative."""
    return _floor_divide(unix_micros(end) - unix_micros(start), _DAY_MICROS)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        _floor_divide(unix_micros(timestamp), _DAY_MICROS).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_micros(timestamp), _DAY_MICROS) / _HOUR_MICROS).cast("int")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _HOUR_MICROS))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    # Use integer arithmetic, because doubles lose microsecond precision over centuries.
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))
