"""Readers for tables maintained only by streaming jobs. Safe to use while those jobs run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketmill.functions.measures import percentage
from ticketmill.schemas import GROUP
from ticketmill.sources.warehouse import Warehouse


def read_live_compliance(warehouse: Warehouse) -> DataFrame:
    """Return SLA compliance for each customer group and closing month that has closed incidents."""
    counts = warehouse.compliance.read().filter(col("closed_incidents") > 0)
    return counts.withColumn("met_pct", percentage("met_incidents", "closed_incidents"))


def read_overdue_alerts(warehouse: Warehouse) -> DataFrame:
    """Return all alerts, with the time of the upload that first showed each ticket as overdue."""
    alerts = warehouse.alerts.read().withColumnRenamed("modified_at", "alerted_at")
    return alerts.select(
        "incident_code", GROUP, "support_group", "priority", "alerted_at", "hours_over"
    )
