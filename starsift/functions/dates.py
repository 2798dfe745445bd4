"""Timestamp and date expressions. Dates use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from starsift.functions.numbers import integer_divide

_SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000

# ISO-8601 in its extended (2024-01-05T10:00) and basic (20240105T1000) forms.
_ISO_DAY = r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
_ISO_TIME = (
    r"[T ](?<hour>\d\d)(?::?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)?"
)
# The common format, which Spark can cast without normalization.
_COMPLETE = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_ISO_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}${zone}"
)


def parse_iso_8601(text: Column, require_time: bool = False) -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null if it is invalid.

    The time zone defaults to UTC and the time to midnight. A plain cast would also accept ``2023``
    and ``2023-3-1``, and would default to the session time zone.
    """
    pattern = rf"\A{_ISO_DAY}(?:{_ISO_TIME}){'' if require_time else '?'}\z"
    extended_format = regexp_replace(text, pattern, _ISO_REPLACEMENT)
    zero_filled = regexp_replace(extended_format, r"(?<=[T:])(?=[:.])", "00")
    with_zone = regexp_replace(zero_filled, r"\.\d*\z", "$0Z")
    normalized = when(text.rlike(_COMPLETE), text).when(text.rlike(pattern), with_zone)
    return normalized.try_cast("timestamp")


def day_number(instant: Column | str) -> Column:
    """Return the timestamp's UTC date as the number of days since 1970-01-01."""
    return floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")


def utc_day(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(day_number(instant))


def period_start(instant: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its UTC ``day``, ``month`` or ``year``."""
    return utc_day(instant) if grain == "day" else trunc(utc_day(instant), grain)


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("long") * _SECONDS_PER_DAY)


def month_label(date: Column | str) -> Column:
    """Format a date as year and month, such as ``2023-07``."""
    return date_format(date, "yyyy-MM")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    micros = unix_micros(end) - unix_micros(start)
    return integer_divide(micros, _MICROS_PER_SECOND)
