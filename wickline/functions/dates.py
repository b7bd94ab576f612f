"""UTC date and time window expressions, independent of the session time zone, and strict date parsing."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    lit,
    octet_length,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from wickline.functions.columns import ColumnOrName, as_column
from wickline.functions.numbers import floor_divide

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_OFFSET_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}\z"
)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC period of length `seconds`, such as a minute or an hour."""
    return timestamp_seconds(floor_divide(unix_seconds(timestamp), seconds) * seconds)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return floor_divide(micros_between(start, end), 1000)


def before_day(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether a timestamp is before a UTC date. Compares the column directly to allow predicate pushdown."""
    return as_column(timestamp) < utc_midnight(lit(day))


def within_days(timestamp: ColumnOrName, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive UTC date range, in a form that allows predicate pushdown."""
    timestamp = as_column(timestamp)
    return (timestamp >= utc_midnight(lit(start))) & (
        timestamp < utc_midnight(date_add(lit(end), 1))
    )


def year_range_bounds(years: tuple[int, int]) -> tuple[date, date]:
    """Return the first and last dates of an inclusive year range."""
    return date(years[0], 1, 1), date(years[1], 12, 31)


def within_years(timestamp: ColumnOrName, years: tuple[int, int]) -> Column:
    """Check whether a timestamp is in an inclusive UTC year range."""
    return within_days(timestamp, *year_range_bounds(years))


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input.

    Spark's cast also accepts short fields, padding and a trailing time. Checking three characters rules those out at
    a fraction of the cost of a regular expression.
    """
    text = as_column(text)
    has_dashes = (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    is_iso_format = (
        (octet_length(text) == 10)
        & has_dashes
        & text.substr(10, 1).between("0", "9")
        & (text >= "0001")
    )
    return when(is_iso_format, text.try_cast("date"))


def trade_instant(text: ColumnOrName) -> Column:
    """The instant of '2024-03-01 22:00:00-05:00', or midnight UTC for a bare '2024-03-01'; else null."""
    text = as_column(text)
    has_offset = text.rlike(_OFFSET_TIMESTAMP_PATTERN)
    return when(has_offset, text.try_cast("timestamp_ltz")).otherwise(
        utc_midnight(iso_date(text))
    )
