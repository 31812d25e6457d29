"""Date and time parsing for dirty text columns; bad input becomes null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then month and day of one or two digits, joined by hyphens.
LENIENT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def lenient_date(text: Column) -> Column:
    """``yyyy-M-d`` text to a date; any other shape or an impossible date gives null.

    Old years such as 1500 are kept.
    """
    return F.when(text.rlike(LENIENT_DATE_SHAPE), F.try_to_date(text, "yyyy-M-d"))


def iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; anything else gives null."""
    return F.when(text.rlike(ISO_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def clock_time_ok(text: Column) -> Column:
    """Whether text is ``HH:mm:ss`` with hours 00-23 and minutes and seconds 00-59."""
    return F.coalesce(text.rlike(CLOCK_TIME_SHAPE), F.lit(False))


def utc_timestamp(date: Column, time: Column) -> Column:
    """The instant of a calendar date and an ``HH:mm:ss`` clock time in UTC.

    The time zone is explicit, so the result does not depend on the session time zone.
    """
    parts = F.split(time, ":")
    return F.make_timestamp(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        parts.getItem(0).cast("int"),
        parts.getItem(1).cast("int"),
        parts.getItem(2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def utc_date(instant: Column) -> Column:
    """The calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
