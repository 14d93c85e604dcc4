"""Prediction queries that train on historical tickets and return predicted and actual values."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketmill.models import forecast, outcomes, themes, triage
from ticketmill.plans.inputs import stored_incidents, stored_raised
from ticketmill.policy import CLOSED, RAISED
from ticketmill.sources.tables import read_report_rows

# Default cutoffs: models are trained on data from before these dates.
STORED_SPLIT = datetime(2022, 1, 1)
REPORT_SPLIT = datetime(2023, 1, 1)
FORECAST_START = date(2022, 3, 1)


def sla_breach_risk(
    spark: SparkSession, data_dir: str, split: datetime = STORED_SPLIT
) -> DataFrame:
    """Predict the probability that each new incident breaches its SLA."""
    return outcomes.breach_risk(stored_incidents(spark, data_dir), split)


def resolution_time_estimate(
    spark: SparkSession, data_dir: str, split: datetime = REPORT_SPLIT
) -> DataFrame:
    """Return predicted and actual resolution hours for each ticket in the test period."""
    return outcomes.resolution_estimate(
        read_report_rows(spark, data_dir, CLOSED), split
    )


def cause_from_description(
    spark: SparkSession, data_dir: str, split: datetime = REPORT_SPLIT
) -> DataFrame:
    """Infer causes from ticket descriptions so that unlabelled tickets can be charted."""
    return triage.infer_causes(read_report_rows(spark, data_dir, RAISED), split)


def support_group_routing(
    spark: SparkSession, data_dir: str, split: datetime = REPORT_SPLIT
) -> DataFrame:
    """Predict the three teams most likely to close a ticket, using features known at creation."""
    return triage.suggest_teams(read_report_rows(spark, data_dir, CLOSED), split)


def raised_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START, days: int = 31
) -> DataFrame:
    """Forecast daily raised incidents per customer group for staff planning."""
    return forecast.raised_forecast(stored_raised(spark, data_dir), first_day, days)


def description_themes(
    spark: SparkSession,
    data_dir: str,
    min_tickets: int = themes.MIN_TICKETS,
    min_standalone_share: float = themes.MIN_STANDALONE_SHARE,
) -> DataFrame:
    """Summarise recurring themes in ticket descriptions by month, with their cause coverage."""
    raised_df = read_report_rows(spark, data_dir, RAISED)
    return themes.summarise_themes_by_month(
        themes.assign_ticket_themes(raised_df, min_tickets, min_standalone_share)
    )
