"""Parsing, arithmetic and formatting for wall-clock timestamps.

Reports have no time zone, so timestamps are ``TIMESTAMP_NTZ``. Several built-ins (``to_timestamp``,
``timestamp_diff``, ``date_format``) convert through the session time zone and shift timestamps in a
DST gap. These functions only cast and subtract, so they are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_replace,
    trunc,
    unix_date,
    when,
)

from ticketmill.functions import ColumnOrName, as_column

# Day, month and year; a one-digit day may be padded with a space.
_DAY_FIRST_PATTERN = r"\A(?: (?=\d/))?(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
_DATE_PATTERN = rf"{_DAY_FIRST_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"{_DAY_FIRST_PATTERN}\s+((?:[01]?\d|2[0-3]):[0-5]?\d)\z"
_PADDED_TIMESTAMP_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} (?:[01]\d|2[0-3]):[0-5]\d\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_EPOCH = datetime(1970, 1, 1)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy H:m``, padded or not. Return null for other formats, e.g. with seconds."""
    text = as_column(text)
    # Fast path: nearly all timestamps are padded, and substrings cost half as much as a regex.
    day, month, year, time_part = (
        text.substr(*span) for span in ((1, 2), (4, 2), (7, 4), (11, 6))
    )
    substr_iso = concat(year, lit("-"), month, lit("-"), day, time_part)
    regex_iso = regexp_replace(text, _TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    iso = when(text.rlike(_PADDED_TIMESTAMP_PATTERN), substr_iso).when(
        text.rlike(_TIMESTAMP_PATTERN), regex_iso
    )
    return iso.try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``d/M/yyyy``, padded or not. Return null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(_DATE_PATTERN), regexp_replace(text, _DATE_PATTERN, "$3-$2-$1")
    ).try_cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse strict ``yyyy-MM-dd``. Return null for any other input."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text).try_cast("date")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def truncate_to_day(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(truncate_to_day(time), "week")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(truncate_to_day(time), "month")


def to_month_index(day: ColumnOrName) -> Column:
    """Convert a date to an index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole wall-clock seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed wall-clock hours, rounded down: 4 h 59 min gives 4, and -30 min gives -1."""
    return floor(seconds_between(start, end) / 3600)


def office_hours_between(
    start: ColumnOrName, end: ColumnOrName, open_hour: int, close_hour: int
) -> Column:
    """Like :func:`hours_between`, but count only business hours, Monday to Friday."""
    workday_seconds = (close_hour - open_hour) * 3600

    def to_business_seconds(time: ColumnOrName) -> Column:
        day = truncate_to_day(time)
        weekday = F.weekday(day)
        prior_workdays = floor(unix_date(week_of(day)) / 7) * 5 + least(weekday, lit(5))
        seconds_since_open = (
            seconds_between(day.cast("timestamp_ntz"), time) - open_hour * 3600
        )
        seconds_today = least(
            greatest(seconds_since_open, lit(0)), lit(workday_seconds)
        )
        return prior_workdays * workday_seconds + when(
            weekday < 5, seconds_today
        ).otherwise(0)

    return floor((to_business_seconds(end) - to_business_seconds(start)) / 3600)


def to_epoch_minutes(time: ColumnOrName) -> Column:
    """Return wall-clock minutes since the Unix epoch, for range frames and time buckets."""
    return floor(seconds_between(timestamp_ntz_literal(_EPOCH), time) / 60)


def from_epoch_minutes(minutes: ColumnOrName) -> Column:
    """Convert epoch minutes to a timestamp; the inverse of :func:`to_epoch_minutes`."""
    return timestamp_ntz_literal(_EPOCH) + as_column(minutes) * expr(
        "INTERVAL 1 MINUTE"
    )


def format_iso(value: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``, or a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(value).cast("string")


def format_label(day: ColumnOrName) -> Column:
    """Format a date as a ``dd-MM-yyyy`` chart label."""
    return date_format(day, "dd-MM-yyyy")
