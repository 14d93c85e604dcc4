"""Warehouse maintenance jobs that run between loads."""

from pyspark.sql import DataFrame

from ticketmill.operators.departments import (
    lookup_department,
    find_department_name_changes,
)
from ticketmill.operators.history import build_incident_history
from ticketmill.sources.warehouse import Warehouse


def remap_departments(departments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rewrite the incident table with the current department names and return the changes.

    A load looks up department names only for incoming incidents, so after a reorganisation the
    other incidents keep stale names until this job runs.
    """
    old_incidents = warehouse.incidents.rewrite(
        lambda df: lookup_department(df, departments)
    )
    return find_department_name_changes(old_incidents, departments)


def rebuild_history(rows: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the history table from the closed and backlog rows of all uploads to date."""
    warehouse.history.replace(build_incident_history(rows))
