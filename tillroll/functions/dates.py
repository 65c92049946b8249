"""Strict timestamp parsing and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import DATE_FORMAT

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DEFAULT_FORMAT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_time(text: Column, date_format: str = DATE_FORMAT) -> Column:
    """Parse a timestamp that exactly matches ``date_format``; return null if padded or invalid."""
    if date_format == DATE_FORMAT:
        # Casting is twice as fast as parsing with a format but more lenient, so validate first.
        return F.when(text.rlike(_DEFAULT_FORMAT_PATTERN), text).try_cast("timestamp")
    return F.try_to_timestamp(text, F.lit(date_format))


def year_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(timestamp, "yyyy-MM")


def month_index(timestamp: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (Monday = 0)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")
