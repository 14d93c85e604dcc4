"""Priorities and SLA outcomes. Priorities are matched exactly; unknown ones map to null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from ticketmill.functions import ColumnOrName, as_column, case_when
from ticketmill.policy import BACKLOG, CLOSED, PRIORITIES, SLA_MET, SLA_NOT_MET


def _priority_attribute(priority: ColumnOrName, name: str) -> Column:
    priority = as_column(priority)
    return case_when(
        (priority == level.name, getattr(level, name)) for level in PRIORITIES
    )


def sla_threshold(priority: ColumnOrName) -> Column:
    """Return the SLA threshold of a priority, in hours."""
    return _priority_attribute(priority, "sla_hours")


def priority_rank(priority: ColumnOrName) -> Column:
    """Return the rank of a priority, from 1 (most severe) to 4 (least severe)."""
    return _priority_attribute(priority, "rank")


def priority_label(priority: ColumnOrName) -> Column:
    """Return the English label of a priority."""
    return _priority_attribute(priority, "label")


def is_known_priority(priority: ColumnOrName) -> Column:
    """Return whether a priority has an SLA. Never null."""
    priority = as_column(priority)
    return priority.isNotNull() & priority.isin([level.name for level in PRIORITIES])


def sla_met(hours: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Return whether the whole hours to resolution are within the threshold; null if unresolved."""
    return as_column(hours) <= as_column(threshold)


def sla_label(is_met: ColumnOrName) -> Column:
    """Return the chart label of an SLA outcome, or null if the outcome is null."""
    is_met = as_column(is_met)
    return when(is_met, SLA_MET).when(~is_met, SLA_NOT_MET)


def is_closed() -> Column:
    """Return whether an incident came from the closed sheet, regardless of its status value."""
    return col("backlog_indicator") == CLOSED


def is_backlog() -> Column:
    """Return whether an incident came from the backlog sheet."""
    return col("backlog_indicator") == BACKLOG


def priority_counts(priority: ColumnOrName = "priority") -> dict[str, Column]:
    """Return a row count aggregate for each priority, keyed by output column name."""
    priority = as_column(priority)
    return {
        level.count_column: count_if(priority == level.name) for level in PRIORITIES
    }
