"""Per-site business calendars and business-time arithmetic.

A site calendar holds two sorted arrays of *pauses*, the intervals when the site is closed.
Subtracting weekly pauses from wall-clock time gives scheduled minutes, and subtracting holidays
from those gives business minutes. Adding both back converts business minutes to a timestamp.

Durations and deadlines are therefore computed within each row. Tickets are never exploded into
daily rows, so the cost does not depend on how long a ticket was open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from ticketmill.functions import ColumnOrName
from ticketmill.functions.times import to_epoch_minutes, from_epoch_minutes
from ticketmill.operators.joins import prepare_lookup
from ticketmill.schemas import SITE
from ticketmill.session import materialize

_MINUTES_PER_DAY = 24 * 60
_MINUTES_PER_WEEK = 7 * _MINUTES_PER_DAY
# Minutes are counted from a Monday, but the Unix epoch falls on a Thursday.
_EPOCH_WEEK_OFFSET_MINUTES = 3 * _MINUTES_PER_DAY


def build_site_calendars(hours: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build one calendar row per site that has a valid opening period.

    A valid period has a weekday from 1 to 7 and lasts at least a minute within that day. Periods
    may overlap or repeat. Holidays run from midnight to midnight and apply to all sites if the site
    is null. Each row holds at most one pause per minute of the week and one per holiday date.
    """
    holiday_dates = collect_set("holiday_date")
    global_holidays = holidays.filter(col(SITE).isNull()).agg(holiday_dates).scalar()

    def to_holiday_interval(day: Column) -> Column:
        midnight = (
            unix_date(day).cast("long") * _MINUTES_PER_DAY + _EPOCH_WEEK_OFFSET_MINUTES
        )
        return _closed_interval(
            _to_scheduled_minute(midnight),
            _to_scheduled_minute(midnight + _MINUTES_PER_DAY),
        )

    return materialize(
        _build_weekly_schedules(hours)
        .join(holidays.groupBy(SITE).agg(holiday_dates.alias("days")), SITE, "left")
        .withColumn("days", array_union(coalesce("days", array()), global_holidays))
        .withColumn("holidays", transform(sort_array("days"), to_holiday_interval))
        .drop("days")
    )


def with_site_calendar(tickets: DataFrame, calendars: DataFrame) -> DataFrame:
    """Join each ticket to its site calendar, which this module's column functions require.

    ``has_hours`` flags sites that have a calendar. Other sites fall back to wall-clock time.
    """
    return tickets.join(prepare_lookup(calendars), SITE, "left").withColumns(
        {
            "has_hours": col("weekly_minutes").isNotNull(),
            "weekly_minutes": coalesce("weekly_minutes", lit(_MINUTES_PER_WEEK)),
            "weekly_pauses": coalesce("weekly_pauses", array()),
            "holidays": coalesce("holidays", array()),
        }
    )


def business_minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the business minutes between two timestamps; negative if ``end`` is earlier."""
    return _to_business_minute(end) - _to_business_minute(start)


def add_business_minutes(start: ColumnOrName, minutes: Column) -> Column:
    """Return the earliest timestamp ``minutes`` business minutes (at least 1) after ``start``."""

    def to_wall_clock_minute(scheduled_minute: Column) -> Column:
        weeks = floor((scheduled_minute - 1) / col("weekly_minutes"))
        remainder = scheduled_minute - weeks * col("weekly_minutes")
        return weeks * _MINUTES_PER_WEEK + aggregate(
            "weekly_pauses", remainder, _add_closed_interval
        )

    minute = aggregate(
        "holidays",
        _to_business_minute(start) + minutes,
        _add_closed_interval,
        to_wall_clock_minute,
    )
    return from_epoch_minutes(minute - _EPOCH_WEEK_OFFSET_MINUTES)


def minutes_until_open(time: ColumnOrName) -> Column:
    """Return the wall-clock minutes until the site opens, or 0 if it is already open."""
    return (
        to_epoch_minutes(add_business_minutes(time, lit(1)))
        - 1
        - to_epoch_minutes(time)
    )


def is_within_weekly_hours(time: ColumnOrName) -> Column:
    """Check whether a timestamp is within the site's weekly opening hours, ignoring holidays."""
    minute = to_epoch_minutes(time) + _EPOCH_WEEK_OFFSET_MINUTES
    return _to_scheduled_minute(minute + 1) > _to_scheduled_minute(minute)


def _build_weekly_schedules(hours: DataFrame) -> DataFrame:
    """Derive each site's weekly minutes and pauses from the gaps between merged opening periods."""
    opens = col("opens_minute")
    closes = col("closes_minute")
    weekday = col("weekday_no")
    is_within_day = (opens >= 0) & (opens < closes) & (closes <= _MINUTES_PER_DAY)
    valid_hours = hours.filter(
        col(SITE).isNotNull() & weekday.between(1, 7) & is_within_day
    )
    midnight = (weekday.cast("long") - 1) * _MINUTES_PER_DAY
    periods = valid_hours.select(SITE, midnight + opens, midnight + closes).toDF(
        SITE, "opens", "closes"
    )
    end_of_week_sentinels = periods.select(
        SITE, lit(_MINUTES_PER_WEEK), lit(_MINUTES_PER_WEEK)
    )
    preceding_window = (
        Window.partitionBy(SITE)
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_close = zeroifnull(F.max("closes").over(preceding_window))
    pause = when(last_close < col("opens"), _closed_interval(last_close, col("opens")))
    return (
        periods.union(end_of_week_sentinels)
        .groupBy(SITE, "opens")
        .agg(F.max("closes").alias("closes"))
        .withColumn("pause", pause)
        .groupBy(SITE)
        .agg(
            (_MINUTES_PER_WEEK - zeroifnull(F.sum("pause.minutes"))).alias(
                "weekly_minutes"
            ),
            sort_array(collect_list("pause")).alias("weekly_pauses"),
        )
    )


def _to_business_minute(time: ColumnOrName) -> Column:
    return _subtract_closed_intervals(
        "holidays",
        _to_scheduled_minute(to_epoch_minutes(time) + _EPOCH_WEEK_OFFSET_MINUTES),
    )


def _to_scheduled_minute(minute: Column) -> Column:
    partial_week_minutes = _subtract_closed_intervals(
        "weekly_pauses", pmod(minute, lit(_MINUTES_PER_WEEK))
    )
    return (
        floor(minute / _MINUTES_PER_WEEK) * col("weekly_minutes") + partial_week_minutes
    )


def _closed_interval(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), (end - start).alias("minutes"))


def _subtract_closed_intervals(pauses_column: str, minute: Column) -> Column:
    """Subtract pauses from ``minute`` in reverse order, so earlier pause offsets remain valid."""

    def subtract_pause(acc: Column, pause: Column) -> Column:
        return least(acc, greatest(acc - pause.minutes, pause.start))

    return aggregate(reverse(pauses_column), minute, subtract_pause)


def _add_closed_interval(minute: Column, pause: Column) -> Column:
    return when(pause.start < minute, minute + pause.minutes).otherwise(minute)
