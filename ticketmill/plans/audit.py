"""Audit queries for upload change history and data quality."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.jobs.maintain import rebuild_history
from ticketmill.operators import history, quality
from ticketmill.plans.ingest import incident_fact, raised_daily
from ticketmill.plans.inputs import (
    departments,
    open_warehouse,
    stored_incidents,
    stored_raised,
)
from ticketmill.policy import BACKLOG, CLOSED
from ticketmill.sources.tables import read_report_rows, read_table, read_tables


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents each upload inserted, closed, reopened, corrected or left unchanged."""
    return history.build_upsert_change_log(
        incident_fact(spark, data_dir), stored_incidents(spark, data_dir)
    )


def incident_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the version history of each incident's state, priority, team and cause."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=[])
    rebuild_history(read_report_rows(spark, data_dir, CLOSED, BACKLOG), warehouse)
    return warehouse.history.read()


def sla_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly SLA compliance as of each upload."""
    return history.sla_as_reported(read_report_rows(spark, data_dir, CLOSED, BACKLOG))


def reverted_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closed incidents reverted to backlog by a later upload, often a re-sent old report."""
    rows = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    return history.reverted_closures(rows, stored_incidents(spark, data_dir))


def raised_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily raised counts that a later upload overwrote with a different value."""
    return history.raised_restatements(
        raised_daily(spark, data_dir), stored_raised(spark, data_dir)
    )


def sheet_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per upload and sheet."""
    return quality.check_sheet_quality(read_report_rows(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers that are swapped, missing or renamed compared with most uploads."""
    return quality.detect_header_drift(read_table(spark, data_dir, "sheet_grids"))


def raised_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the dashboard's headline counts and its breakdowns."""
    return quality.reconcile_raised_counts(
        stored_raised(spark, data_dir), stored_incidents(spark, data_dir)
    )


def untracked_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new tickets that appear only in raised sheets, or only in closed or backlog sheets."""
    return quality.find_untracked_incidents(
        read_report_rows(spark, data_dir), stored_incidents(spark, data_dir)
    )


def vanished_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that dropped out of the backlog reports without being reported closed."""
    return quality.find_dropped_backlog(
        read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    )


def unmapped_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report department values with no mapped name and the number of incidents affected."""
    rows = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    return quality.unmapped_departments(rows, departments(spark, data_dir))


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates missing from the calendar, whose incidents fall into the undated bucket."""
    tables = read_tables(
        spark, data_dir, "calendar_table", "stored_incidents", "stored_raised"
    )
    return quality.find_calendar_gaps(*tables)
