"""Resolution time distributions, which show variation that the mean does not.

Durations are whole hours, so any number of incidents reduces to a histogram with one row per
distinct hour. All statistics in this module are computed exactly from these histograms.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    product,
    when,
)

from ticketmill.functions import named
from ticketmill.functions.measures import sums
from ticketmill.functions.sla import is_backlog, is_closed
from ticketmill.functions.times import hours_between, timestamp_ntz_literal
from ticketmill.operators.requests import Requests, summarise_for_requests
from ticketmill.operators.service_levels import judged_incidents

PERCENTILES = (50, 90, 99)
_DURATION_COLUMN = "time_to_resolution"


def monthly_percentiles(incidents: DataFrame) -> DataFrame:
    """Compute percentile and maximum resolution times per closing month and priority."""
    group_cols = ["month_year_closed", "priority"]
    grouped = judged_incidents(incidents).groupBy(*group_cols, _DURATION_COLUMN)
    return _nearest_rank_percentiles(
        grouped.agg(count("*").alias("closed_incidents")), group_cols
    )


def request_percentiles(incidents: DataFrame, requests: Requests) -> DataFrame:
    """Compute resolution time percentiles per dashboard request and priority.

    Histograms merge across customer groups and months like quantile sketches, but are exact.
    """
    group_cols = ["request_id", "priority"]
    partial_counts = summarise_for_requests(
        incidents.filter(is_closed() & col(_DURATION_COLUMN).isNotNull()),
        requests,
        "month_year_closed",
        ["priority", _DURATION_COLUMN],
        {"closed_incidents": count("*")},
    )
    histogram = partial_counts.groupBy(*group_cols, _DURATION_COLUMN).agg(
        *sums("closed_incidents")
    )
    return _nearest_rank_percentiles(histogram, group_cols).drop("max_hours")


def resolution_survival(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate the share of incidents still open by priority and elapsed hours (Kaplan-Meier).

    Backlog incidents without a duration are right-censored at their age at ``as_of``.
    """
    age = when(
        is_backlog(), hours_between("creation_tstamp", timestamp_ntz_literal(as_of))
    )
    observed = incidents.withColumn("hours", coalesce(_DURATION_COLUMN, age)).filter(
        "hours IS NOT NULL"
    )
    priority_window = Window.partitionBy("priority")
    survival_factor = 1 - col("resolved") / col("at_risk")
    return (
        observed.groupBy("priority", greatest("hours", lit(0)).alias("elapsed_hours"))
        .agg(count("*").alias("leaving"), count(_DURATION_COLUMN).alias("resolved"))
        .withColumn(
            "at_risk",
            F.sum("leaving").over(priority_window.orderBy(desc("elapsed_hours"))),
        )
        .filter(col("resolved") > 0)
        .withColumn(
            "open_share",
            product(survival_factor).over(priority_window.orderBy("elapsed_hours")),
        )
        .select("priority", "elapsed_hours", "at_risk", "resolved", "open_share")
    )


def _nearest_rank_percentiles(
    histogram: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("closed_incidents").over(
                group_window.orderBy(_DURATION_COLUMN)
            ),
            "total": F.sum("closed_incidents").over(group_window),
        }
    )
    percentiles = {
        f"p{p}_hours": F.min(
            when(col("reached") * 100 >= col("total") * p, col(_DURATION_COLUMN))
        )
        for p in PERCENTILES
    }
    return cumulative_counts.groupBy(*group_cols).agg(
        *sums("closed_incidents"),
        *named(percentiles),
        F.max(_DURATION_COLUMN).alias("max_hours"),
    )
