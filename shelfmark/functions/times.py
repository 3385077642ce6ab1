"""Strict time parsing and UTC calendar arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
ISO_INSTANT = ISO_DATE + r"T\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
SECONDS_PER_DAY = 86_400


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no time zone. Returns null for other input."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(rf"\A{ISO_INSTANT}\z"), text_with_zone).try_cast(
        "timestamp"
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. Returns null for other input."""
    return F.when(text.rlike(rf"\A{ISO_DATE}\z"), text).try_cast("date")


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date from year, month and day. Returns null if the date is invalid."""
    return parse_date(F.format_string("%04d-%02d-%02d", year, month, day))


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def date_id(day: Column | str) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` date key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_id_of(day: date) -> int:
    """Return the :func:`date_id` key for a Python date."""
    return day.year * 10_000 + day.month * 100 + day.day


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded down."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def iso_text(instant: Column | str) -> Column:
    """An instant as ``2024-01-18T00:10:00+00:00``, with a fraction only if it has one."""
    return F.concat(
        F.translate(_format_utc_timestamp(instant), " ", "T"), F.lit("+00:00")
    )


def compact_text(instant: Column | str) -> Column:
    """An instant as ``20240118_001000`` for use in file names, with a fraction only if it has one."""
    return F.translate(_format_utc_timestamp(instant), " -:", "_")


def _format_utc_timestamp(instant: Column | str) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch).cast("string")
