"""Read-only queries for individual load and chart steps, used to trace how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from ticketmill.functions import sla, times
from ticketmill.functions.departments import split_department as department_parts
from ticketmill.operators import calendar, charts, grids, payload, reports, uploads
from ticketmill.operators.departments import lookup_department as with_department_name
from ticketmill.operators.precedence import LATEST_STATE, LATEST_UPLOAD
from ticketmill.operators.requests import Request
from ticketmill.operators.upsert import upsert
from ticketmill.plans import dashboard, ingest
from ticketmill.plans.inputs import departments, stored_incidents, stored_raised
from ticketmill.policy import BACKLOG, CLOSED
from ticketmill.schemas import (
    INCIDENT_KEY,
    INCIDENTS,
    ORIGIN,
    RAISED_KEY,
    RAISED_ROLLUP,
    UPLOAD_KEY,
)
from ticketmill.session import materialize
from ticketmill.sources.tables import read_report_rows, read_table


def latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest upload, which the upload handler would load next."""
    files_df = read_table(spark, data_dir, "workbook_files").select(
        *UPLOAD_KEY, "file_size"
    )
    return uploads.latest_file(files_df)


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid's data rows as raw cells, excluding banner and header rows."""
    grid_df = read_table(spark, data_dir, "sheet_grids")
    return grids.rows_below_header(grid_df, materialize(grids.inspect_grids(grid_df)))


def union_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw closed and backlog rows, tagging each with its source sheet."""
    reports_df = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    return reports_df.withColumnRenamed("sheet_kind", "backlog_indicator").drop(
        "urgency"
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report row's creation timestamp and derive its day and month."""
    reports_df = read_report_rows(spark, data_dir)
    return reports_df.withColumn(
        "created", times.parse_timestamp("creation_tstamp")
    ).select(
        "sheet_kind",
        *ORIGIN.names,
        "creation_tstamp",
        "created",
        times.truncate_to_day("created").alias("clean_date"),
        times.truncate_to_month("created").alias("month_year"),
    )


def sla_met(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA threshold, resolution hours and outcome for valid closed and backlog rows."""
    return reports.score_incidents(
        read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    ).select(
        "backlog_indicator",
        *ORIGIN.names,
        "incident_code",
        sla.priority_rank("priority").alias("priority_rank"),
        sla.priority_label("priority").alias("priority_label"),
        "sla_threshold",
        "time_to_resolution",
        "sla_met",
        sla.sla_label("sla_met").alias("sla_indicator"),
    )


def split_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed and backlog rows per ``client_dept`` and split it into description and code."""
    reports_df = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    dept_counts_df = reports_df.groupBy("client_dept").agg(
        count("*").alias("row_count")
    )
    return dept_counts_df.withColumns(department_parts("client_dept"))


def lookup_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the department name for each distinct ``client_dept`` value."""
    dept_counts_df = split_department(spark, data_dir)
    enriched_df = with_department_name(dept_counts_df, departments(spark, data_dir))
    return enriched_df.select(*dept_counts_df.columns, "department_name")


def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the incident table after an upsert, with the source sheet row for each change."""
    target_df = stored_incidents(spark, data_dir)
    updates_df = ingest.incident_fact(spark, data_dir)
    merged_df = upsert(target_df, updates_df, INCIDENT_KEY, LATEST_STATE)
    return merged_df.select(*INCIDENTS.names, *ORIGIN.names)


def upsert_raised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the daily rollup after an upsert, with the source upload for each change."""
    target_df = stored_raised(spark, data_dir)
    updates_df = ingest.raised_daily(spark, data_dir)
    merged_df = upsert(target_df, updates_df, RAISED_KEY, LATEST_UPLOAD)
    return merged_df.select(*RAISED_ROLLUP.names, *UPLOAD_KEY)


def request_incidents(
    spark: SparkSession, data_dir: str, request: Request = dashboard.EXAMPLE_REQUEST
) -> DataFrame:
    """Return the closed incidents used in a request's compliance and resolution-time charts."""
    predicate = (
        sla.is_closed() & request.in_months("month_year_closed") & request.in_groups()
    )
    return stored_incidents(spark, data_dir).filter(predicate)


def calendar_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign daily incident counts to their day, week and month buckets."""
    incidents_df = stored_incidents(spark, data_dir)
    daily_df = incidents_df.groupBy("clean_date").agg(count("*").alias("incidents"))
    exploded_df = daily_df.withColumn(
        "granularity", explode(lit(["day", "week", "month"]))
    )
    return calendar.calendar_bucket(
        exploded_df, read_table(spark, data_dir, "calendar_table")
    )


def closed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed incidents per saved request and priority (the compliance chart denominators)."""
    requests_df = read_table(spark, data_dir, "dashboard_requests")
    closed_df = charts.closed_by_priority(
        stored_incidents(spark, data_dir), requests_df
    )
    return closed_df.select("request_id", "priority", "total_incidents")


def payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response for each saved request, ready to be cached for the front end."""
    return payload.payload_json(dashboard.dashboard_payload(spark, data_dir))
