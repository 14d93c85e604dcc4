"""Ticket handoffs and priority changes, and their effect on SLA outcomes.

Ticket states are ordered by report month, then by when they were first reported, so re-uploading
an old report neither adds nor reorders states. Each ticket has at most one state per upload time,
which bounds the window partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from ticketmill.functions import named
from ticketmill.functions.measures import percentage
from ticketmill.functions.sla import is_closed, sla_met, sla_threshold
from ticketmill.operators import reports
from ticketmill.operators.history import get_states_by_upload_time
from ticketmill.operators.joins import prepare_lookup
from ticketmill.operators.report_months import infer_report_months
from ticketmill.schemas import UPLOAD_KEY
from ticketmill.session import materialize

_STATE_COLUMNS = (
    "backlog_indicator",
    "priority",
    "support_group",
    "time_to_resolution",
    "sla_met",
)


def get_monthly_ticket_states(report_rows: DataFrame) -> DataFrame:
    """Return each ticket's distinct states per report month, with ``held_at`` as the sort key."""
    report_months = prepare_lookup(
        materialize(infer_report_months(reports.score_incidents(report_rows)))
    )
    return (
        get_states_by_upload_time(report_rows)
        .join(report_months, list(UPLOAD_KEY))
        .groupBy("incident_code", "report_month", *_STATE_COLUMNS)
        .agg(struct("report_month", F.min("modified_at")).alias("held_at"))
    )


def team_handoffs(report_rows: DataFrame) -> DataFrame:
    """Count ticket handoffs between teams, along with the tickets' SLA outcomes.

    Reports with a null team are skipped. ``closed_handoffs`` and ``met_handoffs`` use the outcome
    in the ticket's latest report, and count the ticket once per handoff.
    """
    ticket_window = Window.partitionBy("incident_code")
    history_window = ticket_window.orderBy("held_at")
    outcome = when(is_closed(), col("sla_met"))
    transitions = get_monthly_ticket_states(report_rows).select(
        last("support_group", ignorenulls=True)
        .over(history_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("from_group"),
        col("support_group").alias("to_group"),
        max_by(outcome, "held_at").over(ticket_window).alias("outcome"),
    )
    measures = {
        "handoffs": count("*"),
        "closed_handoffs": count("outcome"),
        "met_handoffs": count_if("outcome"),
    }
    return (
        transitions.filter(col("from_group") != col("to_group"))
        .groupBy("from_group", "to_group")
        .agg(*named(measures))
        .withColumn("met_pct", percentage("met_handoffs", "closed_handoffs"))
    )


def priority_changes(report_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Count tickets whose first and latest priorities differ, and the SLA outcomes this changed.

    SLA compliance depends only on the latest priority. ``breaches_avoided`` counts tickets that met
    the SLA but would have breached it at their first priority; ``breaches_caused`` is the reverse.
    The first priority comes from the ``stored`` incident table if the ticket exists there.
    """
    latest = struct(
        col("priority").alias("last_priority"),
        when(is_closed(), col("time_to_resolution")).alias("hours"),
    )
    tickets = (
        get_monthly_ticket_states(report_rows)
        .groupBy("incident_code")
        .agg(
            min_by("priority", "held_at").alias("first_reported"),
            max_by(latest, "held_at").alias("latest"),
        )
        .join(stored.select("incident_code", "priority"), "incident_code", "left")
        .select(
            coalesce("priority", "first_reported").alias("first_priority"), "latest.*"
        )
    )
    met_first_sla = sla_met("hours", sla_threshold("first_priority"))
    met_last_sla = sla_met("hours", sla_threshold("last_priority"))
    measures = {
        "incidents": count("*"),
        "closed_incidents": count("hours"),
        "breaches_avoided": count_if(met_last_sla & ~met_first_sla),
        "breaches_caused": count_if(met_first_sla & ~met_last_sla),
    }
    changed = tickets.filter(col("first_priority") != col("last_priority"))
    return changed.groupBy("first_priority", "last_priority").agg(*named(measures))
