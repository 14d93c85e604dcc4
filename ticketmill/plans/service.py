"""Service-review queries for SLA compliance, resolution times and backlog across all customers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators import backlog, durations, handling, service_levels
from ticketmill.operators.precedence import LATEST_STATE
from ticketmill.operators.reports import score_incidents
from ticketmill.operators.upsert import upsert
from ticketmill.plans.inputs import stored_incidents, stored_raised
from ticketmill.policy import BACKLOG, CLOSED
from ticketmill.schemas import INCIDENT_KEY, ORIGIN
from ticketmill.sources.tables import read_report_rows, read_table

# Default review period and the as-of timestamp that marks its end.
FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2022, 3, 31)
AS_OF = datetime(2022, 4, 1)


def reports_to_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA compliance and MTTR per month and priority after upserting all reports."""
    updates_df = score_incidents(read_report_rows(spark, data_dir, CLOSED, BACKLOG))
    merged_df = upsert(
        stored_incidents(spark, data_dir), updates_df, INCIDENT_KEY, LATEST_STATE
    )
    return service_levels.monthly_compliance(merged_df)


def group_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for every customer group and month."""
    raised_df = stored_raised(spark, data_dir)
    incidents_df = stored_incidents(spark, data_dir)
    return service_levels.group_month_scorecard(raised_df, incidents_df)


def sla_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SLA metrics by closing month, priority, department and cause, with all subtotals."""
    return service_levels.sla_cube(stored_incidents(spark, data_dir))


def sla_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer group's monthly compliance with the prior month and rolling quarter."""
    return service_levels.sla_trend(stored_incidents(spark, data_dir))


def sla_threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute compliance under scaled SLA thresholds, using both whole-hour and exact durations."""
    return service_levels.threshold_scenarios(stored_incidents(spark, data_dir))


def office_hours_compliance(
    spark: SparkSession, data_dir: str, opens: int = 8, closes: int = 18
) -> DataFrame:
    """Compare monthly compliance measured in elapsed hours and in weekday office hours."""
    return service_levels.office_hours_compliance(
        stored_incidents(spark, data_dir), opens, closes
    )


def priority_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets whose priority changed and the SLA breaches this avoided or caused."""
    reports_df = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    return handling.priority_changes(reports_df, stored_incidents(spark, data_dir))


def team_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute handoff counts and SLA compliance for each pair of support teams."""
    return handling.team_handoffs(read_report_rows(spark, data_dir, CLOSED, BACKLOG))


def worst_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five worst SLA breaches per customer group and priority."""
    return service_levels.worst_breaches(stored_incidents(spark, data_dir))


def support_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up compliance and resolution time by support tower, domain and team, with subtotals."""
    return service_levels.support_team_rollup(read_report_rows(spark, data_dir, CLOSED))


def cause_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the causes of each department's SLA breaches, with their cumulative share."""
    return service_levels.cause_pareto(stored_incidents(spark, data_dir))


def resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution-time percentiles per month and priority."""
    return durations.monthly_percentiles(stored_incidents(spark, data_dir))


def resolution_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resolution-time percentiles per saved dashboard request and priority."""
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    return durations.request_percentiles(stored_incidents(spark, data_dir), requests_df)


def resolution_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the share of incidents unresolved by elapsed hour, right-censoring open backlog."""
    return durations.resolution_survival(stored_incidents(spark, data_dir), as_of)


def backlog_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count open and overdue incidents per customer group at the end of each day."""
    return backlog.backlog_daily(stored_incidents(spark, data_dir), first_day, last_day)


def backlog_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bucket the open backlog by age and count the tickets already past their SLA."""
    return backlog.backlog_aging(stored_incidents(spark, data_dir), as_of)


def backlog_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since each backlog ticket was last modified, as of its report date."""
    df = backlog.idle_days(read_table(spark, data_dir, "backlog_sheet"))
    return df.select(
        *ORIGIN.names, "incident_code", "support_group", "last_mod_day", "idle_days"
    )


def closure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents into cohorts by opening month and count each cohort's monthly closures."""
    return backlog.closure_cohorts(stored_incidents(spark, data_dir))
