"""Calendar keys of a UTC timestamp that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY_SECONDS).cast("int"))


def from_utc_clock(ts: Column | str) -> Column:
    """The timestamp of a date and time without zone that are in UTC."""
    # The cast takes them for times of the session's zone.
    return F.from_utc_timestamp(_col(ts).cast("timestamp"), F.current_timezone())


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def iso_weekday(day: Column | str) -> Column:
    """ISO day of week of a date: 1 = Monday ... 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(day)) + 5, F.lit(7)) + 1).cast("int")


def month_label(day: Column | str) -> Column:
    """'yyyy-MM' of a date."""
    d = _col(day)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))
