"""Metrics for the open backlog, which is excluded from compliance figures."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ticketmill.functions import named
from ticketmill.functions.measures import percentage, sums
from ticketmill.functions.sla import is_backlog, is_closed
from ticketmill.functions.times import (
    truncate_to_day,
    hours_between,
    to_month_index,
    parse_date,
    timestamp_ntz_literal,
)
from ticketmill.operators.reports import score_incidents
from ticketmill.schemas import GROUP

_HOURS_PER_WEEK = 7 * 24
_HOURS_PER_MONTH = 30 * 24


def find_overdue_backlog(df: DataFrame) -> DataFrame:
    """Return unresolved backlog rows that were past their SLA at upload, with ``hours_over``."""
    age_hours = hours_between("creation_tstamp", "modified_at")
    return (
        score_incidents(df)
        .withColumn("hours_over", age_hours - col("sla_threshold"))
        .filter(
            is_backlog() & col("resolution_tstamp").isNull() & (col("hours_over") > 0)
        )
    )


def idle_days(backlog_rows: DataFrame) -> DataFrame:
    """Add each ticket's last-modified date and the number of days from that date to the upload."""
    parsed_df = backlog_rows.withColumn("last_mod_day", parse_date("last_mod_date"))
    return parsed_df.withColumn(
        "idle_days", datediff(truncate_to_day("modified_at"), "last_mod_day")
    )


def backlog_daily(incidents: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count end-of-day open and overdue incidents per customer group, omitting days with none.

    Instead of being exploded into one row per open day, each incident emits a +1 delta when it
    opens or becomes overdue and a -1 delta when it is resolved. Deltas are pre-aggregated by group
    and day, so each running total covers at most one row per report day.
    """
    start = lit(first_day)
    end_exclusive = lit(last_day + timedelta(days=1))
    # To count as overdue on a day, an incident must be a full hour past its SLA by the end of it.
    sla_deadline = expr(
        "creation_tstamp + (sla_threshold + 1) * INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND"
    )
    intervals = (
        incidents.filter(col(GROUP).isNotNull())
        .filter(is_backlog() | col("resolution_tstamp").isNotNull())
        .withColumn("opens", greatest("clean_date", start))
        .withColumn("ends", least(truncate_to_day("resolution_tstamp"), end_exclusive))
        .filter(col("opens") < col("ends"))
        .withColumn(
            "lapses", least(greatest(truncate_to_day(sla_deadline), "opens"), "ends")
        )
    )
    deltas = intervals.selectExpr(
        GROUP,
        "stack(3, opens, 1, 0, lapses, 0, 1, ends, -1, -1)"
        " AS (day, open_incidents, overdue_incidents)",
    )
    count_cols = ["open_incidents", "overdue_incidents"]
    group_window = Window.partitionBy(GROUP).orderBy("day")
    forward_fill_dates = sequence("day", date_sub("next_day", 1))
    return (
        deltas.groupBy(GROUP, "day")
        .agg(*sums(*count_cols))
        .withColumns({name: F.sum(name).over(group_window) for name in count_cols})
        .withColumn("next_day", lead("day").over(group_window))
        .filter(col("open_incidents") > 0)
        .select(GROUP, explode(forward_fill_dates).alias("report_date"), *count_cols)
    )


def backlog_aging(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate unresolved backlog per customer group and priority, bucketed by age at ``as_of``."""
    age_hours = col("age")
    measures = {
        "open_incidents": count("*"),
        "overdue_incidents": count_if(age_hours > col("sla_threshold")),
        "under_week": count_if(age_hours < _HOURS_PER_WEEK),
        "under_month": count_if(
            (age_hours >= _HOURS_PER_WEEK) & (age_hours < _HOURS_PER_MONTH)
        ),
        "older": count_if(age_hours >= _HOURS_PER_MONTH),
        "oldest_code": F.min(struct("creation_tstamp", "incident_code"))[
            "incident_code"
        ],
        "oldest_hours": F.max(age_hours),
    }
    return (
        incidents.filter(is_backlog() & col("resolution_tstamp").isNull())
        .withColumn(
            "age", hours_between("creation_tstamp", timestamp_ntz_literal(as_of))
        )
        .groupBy(GROUP, "priority")
        .agg(*named(measures))
    )


def closure_cohorts(incidents: DataFrame) -> DataFrame:
    """Count closed incidents by months to closure for each opening month and priority."""
    cohort_window = Window.partitionBy("month_year_opened", "priority")
    months_to_close = to_month_index("month_year_closed") - to_month_index(
        "month_year_opened"
    )
    cumulative_closed = F.sum("closed_incidents").over(
        cohort_window.orderBy("months_later")
    )
    return (
        incidents.groupBy(
            "month_year_opened",
            "priority",
            when(is_closed(), months_to_close).alias("months_later"),
        )
        .agg(count("*").alias("closed_incidents"))
        .withColumn("cohort_size", F.sum("closed_incidents").over(cohort_window))
        .filter(col("months_later").isNotNull())
        .select(
            "month_year_opened",
            "priority",
            "months_later",
            "cohort_size",
            "closed_incidents",
            percentage(cumulative_closed, "cohort_size").alias("cumulative_pct"),
        )
    )
