"""Daily forecasts of raised incidents per customer group."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from ticketmill.functions.measures import default_zero, round_estimate
from ticketmill.schemas import GROUP, RAISED_KEY

_WEEKDAYS = range(7)
# Shorter histories are treated as zero-padded to this many weeks.
_MIN_HISTORY_WEEKS = 4
# Incident count above which a group's weekly seasonality outweighs the global seasonality.
_SEASONALITY_PRIOR = 500.0


def raised_forecast(
    raised: DataFrame, first_day: date, horizon_days: int, half_life_weeks: float = 6.0
) -> DataFrame:
    """Return daily forecast and actual counts per group for ``horizon_days`` from ``first_day``.

    The forecast is the group's weekly level (an exponentially weighted mean of the weeks before
    ``first_day``) times the weekday's share of the week. Shares for small groups are shrunk towards
    the global shares. Level and shares come from one aggregation, with no per-group model fitting.
    Missing days need no gap filling because the sum of the weights has a closed form.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    start = lit(first_day)
    history = raised.filter(col("clean_date") < start).withColumn(
        "weeks_ago", floor((datediff(start, "clean_date") - 1) / 7)
    )
    weighted_count = col("total_raised") * F.pow(lit(decay), "weeks_ago")
    weekday = F.weekday("clean_date")
    by_weekday = array(
        *[
            default_zero(F.sum(when(weekday == day, weighted_count)))
            for day in _WEEKDAYS
        ]
    )
    seasonality = struct(
        by_weekday.alias("by_weekday"), F.sum(weighted_count).alias("total")
    )
    history_weeks = greatest(F.max("weeks_ago") + 1, lit(_MIN_HISTORY_WEEKS))
    level = F.sum(weighted_count) * (1 - decay) / (1 - F.pow(lit(decay), history_weeks))

    group_profile = col("own")
    global_profile = col("common")
    global_share = default_zero(
        try_divide(global_profile["by_weekday"][weekday], global_profile["total"])
    )
    smoothed_count = (
        group_profile["by_weekday"][weekday] + global_share * _SEASONALITY_PRIOR
    )
    weekday_share = smoothed_count / (group_profile["total"] + _SEASONALITY_PRIOR)
    end = lit(first_day + timedelta(days=horizon_days - 1))
    return (
        history.groupBy(GROUP)
        .agg(level.alias("level"), seasonality.alias("own"))
        .withColumn("clean_date", explode(sequence(start, end)))
        .withColumn("common", history.agg(seasonality).scalar())
        .select(
            *RAISED_KEY,
            round_estimate(col("level") * weekday_share).alias("forecast_raised")
        )
        .join(
            raised.filter(col("clean_date").between(start, end)),
            list(RAISED_KEY),
            "left",
        )
        .select(
            GROUP,
            "clean_date",
            default_zero("total_raised").alias("actual_raised"),
            "forecast_raised",
        )
    )
