"""SLA and demand reports based on the business hours of each ticket's site.

The agreed SLA thresholds use wall-clock time. These reports show the results if only business
hours counted. ``calendars`` is the output of :func:`site_clocks.build_site_calendars`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, try_divide

from ticketmill.functions import named
from ticketmill.functions.measures import percentage
from ticketmill.functions.sla import is_backlog, is_closed, priority_rank, sla_met
from ticketmill.functions.times import (
    to_epoch_minutes,
    truncate_to_month,
    parse_timestamp,
    from_epoch_minutes,
)
from ticketmill.operators.frames import with_non_null_column
from ticketmill.operators.precedence import (
    LATEST_STATE,
    first_per_key,
    get_latest_tickets,
)
from ticketmill.operators.reports import score_incidents
from ticketmill.operators.site_clocks import (
    add_business_minutes,
    is_within_weekly_hours,
    minutes_until_open,
    business_minutes_between,
    with_site_calendar,
)
from ticketmill.schemas import INCIDENT_KEY, SITE


def site_compliance(rows: DataFrame, calendars: DataFrame) -> DataFrame:
    """Compute SLA compliance and MTTR per site, closing month and priority.

    Includes tickets whose latest valid report row is closed and has a resolution time. Metrics are
    reported for both wall-clock and business hours, each rounded down per ticket.
    ``breaches_excused`` counts breaches that would have met the SLA in business hours.
    """
    resolved = _get_latest_incidents(rows).filter(
        is_closed() & col("resolution_tstamp").isNotNull()
    )
    business_hours = floor(
        business_minutes_between("creation_tstamp", "resolution_tstamp") / 60
    )
    closed_count = count("*")
    site_sla_met = sla_met("site_hours", "sla_threshold")
    measures = {
        "closed_incidents": closed_count,
        "met_pct": percentage(count_if("sla_met"), closed_count),
        "mttr": F.sum("time_to_resolution") / closed_count,
        "site_met_pct": percentage(count_if(site_sla_met), closed_count),
        "site_mttr": F.sum("site_hours") / closed_count,
        "breaches_excused": count_if(site_sla_met & ~col("sla_met")),
    }
    return (
        with_site_calendar(resolved, calendars)
        .withColumn("site_hours", business_hours)
        .groupBy(SITE, "has_hours", "month_year_closed", "priority")
        .agg(*named(measures))
    )


def site_deadlines(rows: DataFrame, calendars: DataFrame) -> DataFrame:
    """Compute wall-clock and business-hours SLA deadlines for unresolved backlog tickets.

    Hours are rounded down, so a 4-hour threshold is breached after 5 hours. ``open_minutes_left``
    is measured from the ticket's latest report, and is 0 or less if it had already breached.
    """
    unresolved = _get_latest_incidents(rows).filter(
        is_backlog() & col("resolution_tstamp").isNull()
    )
    created_column = "creation_tstamp"
    breach_minutes = (col("sla_threshold") + 1) * 60
    deadlines = {
        "reported_at": col("modified_at"),
        "breaches_at": from_epoch_minutes(
            to_epoch_minutes(created_column) + breach_minutes
        ),
        "site_breaches_at": add_business_minutes(created_column, breach_minutes),
        "open_minutes_left": breach_minutes
        - business_minutes_between(created_column, "modified_at"),
    }
    return with_site_calendar(unresolved, calendars).select(
        "incident_code",
        SITE,
        "has_hours",
        "priority",
        created_column,
        *named(deadlines)
    )


def out_of_hours_demand(raised: DataFrame, calendars: DataFrame) -> DataFrame:
    """Summarise tickets raised out of hours and their wait until opening, per site and month.

    Uses each ticket's latest raised row, provided it has a valid creation time.
    ``due_to_holidays`` counts tickets raised on a holiday during regular opening hours.
    """
    tickets = with_non_null_column(
        get_latest_tickets(raised), "created", parse_timestamp("creation_tstamp")
    )
    is_out_of_hours = col("wait") > 0
    measures = {
        "raised_incidents": count("*"),
        "out_of_hours": count_if(is_out_of_hours),
        "critical_out_of_hours": count_if(
            is_out_of_hours & (priority_rank("priority") == 1)
        ),
        "due_to_holidays": count_if(is_out_of_hours & col("usually_open")),
        "mean_wait_minutes": try_divide(F.sum("wait"), count_if(is_out_of_hours)),
        "max_wait_minutes": F.max("wait"),
    }
    return (
        with_site_calendar(tickets, calendars)
        .withColumn("wait", minutes_until_open("created"))
        .withColumn("usually_open", is_within_weekly_hours("created"))
        .groupBy(SITE, "has_hours", truncate_to_month("created").alias("month_year"))
        .agg(*named(measures))
    )


def _get_latest_incidents(rows: DataFrame) -> DataFrame:
    return first_per_key(score_incidents(rows), INCIDENT_KEY, LATEST_STATE)
