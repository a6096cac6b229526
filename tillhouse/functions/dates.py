"""Date and ``timestamp_ntz`` expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    hour,
    lit,
    make_dt_interval,
    raise_error,
    replace,
    substring_index,
    trim,
    trunc,
    when,
)

from tillhouse.functions.missing import as_column, is_present

# The order feed's M/D/YYYY format. Year 0000 is invalid.
_FEED_DATE_PATTERN = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"


def timestamp_literal(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime or a date (at midnight)."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def start_of_day(time: Column | str) -> Column:
    """Truncate a timestamp to midnight."""
    return to_calendar_date(time).cast("timestamp_ntz")


def start_of_month(time: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(to_calendar_date(time), "month")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time) + make_dt_interval(hours=hour(time))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return datediff(to_calendar_date(end), to_calendar_date(start))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end`` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def parse_feed_date(text: Column | str, strict: bool = False) -> Column:
    """Parse M/D/YYYY to a midnight timestamp, or null if invalid. With ``strict``, invalid non-missing values raise."""
    text = as_column(text)
    year = substring_index(trim(text), "/", -1)
    month_and_day = substring_index(trim(text), "/", 2)
    ymd_text = concat_ws("-", year, replace(month_and_day, lit("/"), lit("-")))
    parsed = when(
        text.rlike(_FEED_DATE_PATTERN), start_of_day(ymd_text.try_cast("date"))
    )
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(is_present(text), raise_error(concat(lit("not a M/D/YYYY date: "), text))),
    )
