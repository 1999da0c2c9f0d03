"""Trending dates and the calendar periods that reports group them into."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    last_day,
    lit,
    months_between,
    rlike,
    sequence,
    substring,
    to_timestamp_ntz,
    transform,
    trunc,
    unix_seconds,
    when,
)

# Snapshot files and report documents put the day before the month: 24.05.02 is 5 February 2024.
DAY_FORMAT = "yy.dd.MM"
_DAY_PATTERN = r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"

Unit = Literal["week", "month"]


def parse_day(text: Column | str) -> Column:
    """Parse ``yy.dd.MM`` strictly, returning null for other formats and invalid dates.

    Casting an ISO date keeps the result independent of the session's ANSI and date parser settings.
    """
    year, day, month = (substring(text, start, 2) for start in (1, 4, 7))
    iso = concat(lit("20"), year, lit("-"), month, lit("-"), day)
    return when(rlike(text, lit(_DAY_PATTERN)), iso.try_cast("date"))


def format_day(day: Column | str) -> Column:
    """Format a date as ``yy.dd.MM``."""
    return date_format(to_timestamp_ntz(day), DAY_FORMAT)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def period_end(start: Column | str, unit: Unit) -> Column:
    """Return the last day of the week or month that begins on ``start``."""
    return date_add(start, 6) if unit == "week" else last_day(start)


def period_starts(first: Column | str, last: Column | str, unit: Unit) -> Column:
    """Return the start date of every week or month overlapping the range ``first`` to ``last``, inclusive."""
    start = trunc(first, unit)
    stop = trunc(last, unit)
    if unit == "week":
        return transform(
            sequence(lit(0), datediff(stop, start), lit(7)), lambda n: start + n
        )
    months = months_between(stop, start).cast("int")
    return transform(sequence(lit(0), months), lambda n: add_months(start, n))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))
