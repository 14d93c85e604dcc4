"""Period-over-period comparison of key metrics for each saved request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from ticketmill.functions import named
from ticketmill.functions.measures import default_zero, percentage
from ticketmill.functions.times import (
    format_iso,
    to_month_index,
    truncate_to_month,
    parse_iso_date,
)
from ticketmill.operators.charts import closed_by_outcome
from ticketmill.operators.frames import union_all
from ticketmill.operators.requests import summarise_for_requests


def period_comparison(
    raised: DataFrame, incidents: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per request with raised and closed counts, SLA compliance and MTTR.

    The ``previous_`` columns cover the same groups over the preceding period of equal length in
    months. Counts are 0 and ratios are null if no rows match. Each table is scanned only once.
    """
    periods = union_all(
        _tag_period(requests, False),
        _tag_period(_shift_to_previous_period(requests), True),
    )
    raised_counts = summarise_for_requests(
        raised, periods, "month_year", [], {"raised": F.sum("total_raised")}
    )
    partial_aggs = union_all(
        periods.select("request_id"),
        raised_counts,
        closed_by_outcome(incidents, periods),
    )
    previous_metrics = {
        f"previous_{name}": metric for name, metric in _period_metrics(True).items()
    }
    return partial_aggs.groupBy(col("request_id.saved").alias("request_id")).agg(
        *named(_period_metrics(False) | previous_metrics)
    )


def _tag_period(requests: DataFrame, is_previous: bool) -> DataFrame:
    period_key = struct(
        col("request_id").alias("saved"), lit(is_previous).alias("is_previous")
    )
    return requests.withColumn("request_id", period_key)


def _shift_to_previous_period(requests: DataFrame) -> DataFrame:
    # A mid-month start date excludes that month, making it the last month of the previous period.
    previous_end = truncate_to_month(date_sub(parse_iso_date("start_date"), 1))
    num_months = to_month_index(parse_iso_date("end_date")) - to_month_index(
        previous_end
    )
    previous_start = greatest(
        add_months(previous_end, 1 - num_months), expr("DATE '0001-01-01'")
    )
    return requests.filter(num_months > 0).withColumns(
        {"start_date": format_iso(previous_start), "end_date": format_iso(previous_end)}
    )


def _period_metrics(is_previous: bool) -> dict[str, Column]:
    def sum_for_period(measure: Column) -> Column:
        return default_zero(
            F.sum(when(col("request_id.is_previous") == is_previous, measure))
        )

    closed_count = col("incidents")
    return {
        "total_raised": sum_for_period(col("raised")),
        "closed_incidents": sum_for_period(closed_count),
        "met_pct": percentage(
            sum_for_period(when(col("sla_met"), closed_count)),
            sum_for_period(closed_count),
        ),
        "mttr": try_divide(sum_for_period(col("hours")), sum_for_period(col("timed"))),
    }
