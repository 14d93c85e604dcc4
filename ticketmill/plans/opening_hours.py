"""SLA and demand queries based on each site's business hours and holidays."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import sites
from ticketmill.operators.site_clocks import build_site_calendars
from ticketmill.policy import BACKLOG, CLOSED, RAISED
from ticketmill.sources.tables import read_report_rows, read_tables


def site_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's SLA compliance in calendar hours and in business hours."""
    report_rows = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    return sites.site_compliance(report_rows, _load_site_calendars(spark, data_dir))


def site_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each open ticket's SLA deadline in calendar hours and in site business hours."""
    report_rows = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    return sites.site_deadlines(report_rows, _load_site_calendars(spark, data_dir))


def out_of_hours_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tickets raised outside business hours and the wait time until their site opens."""
    report_rows = read_report_rows(spark, data_dir, RAISED)
    return sites.out_of_hours_demand(report_rows, _load_site_calendars(spark, data_dir))


def _load_site_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_site_calendars(
        *read_tables(spark, data_dir, "site_hours", "site_holidays")
    )
