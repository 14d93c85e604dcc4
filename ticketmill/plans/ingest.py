"""Ingestion queries that load workbooks, grids and sheet rows into the two summary tables.

The sheet tables are about as large as the stored data, so loading them rewrites the summaries in
full. Grids and workbooks cover a small subset, so they are loaded incrementally and only changed
rows are written.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ticketmill.jobs import load, maintain, publish, withdraw
from ticketmill.jobs.summarise import summarise_workbooks
from ticketmill.operators import grids, reports, uploads
from ticketmill.plans.inputs import (
    compare_daily_counts,
    departments,
    read_incident_table,
    open_database,
    open_warehouse,
    read_raised_table,
    stored_incidents,
    stored_raised,
)
from ticketmill.policy import BACKLOG, CLOSED, RAISED
from ticketmill.schemas import ORIGIN
from ticketmill.session import ScratchDirectory, materialize
from ticketmill.sources import text_export, workbooks
from ticketmill.sources.filesystem import escape_glob
from ticketmill.sources.tables import read_report_rows, read_table

_log = logging.getLogger(__name__)


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows of all readable workbooks, with cell values as strings.

    Unreadable files produce no rows. Their count is published to query listeners as the observed
    metric ``workbook_scan.unreadable_files``, and :func:`unreadable_workbooks` lists them.
    """
    decoded = workbooks.decode_workbooks(read_table(spark, data_dir, "workbook_files"))
    observed = decoded.observe(
        "workbook_scan", count("error").alias("unreadable_files")
    )
    return workbooks.cell_rows(observed)


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uploaded files that cannot be decoded as complete workbooks, with their errors."""
    decoded = workbooks.decode_workbooks(read_table(spark, data_dir, "workbook_files"))
    return workbooks.unreadable_files(decoded)


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file and report the error that prevents loading it, if any."""
    decoded = load.decode_uploads(read_table(spark, data_dir, "workbook_files"))
    return uploads.inspect_workbooks(decoded).select(
        "file_path", "problem", "sheet_count"
    )


def upload_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uploads, flagging each service desk's latest file and duplicates of earlier files."""
    return uploads.upload_inventory(read_table(spark, data_dir, "workbook_files"))


def grid_incident_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract data rows from the sheet grids, assigning column names by position.

    Uploads with an invalid layout produce no rows and are quarantined in ``rejected_uploads`` with
    their validation error.
    """
    sheet_grids = read_table(spark, data_dir, "sheet_grids")
    validation_results = materialize(grids.inspect_grids(sheet_grids))
    load.quarantine_uploads(
        validation_results, open_warehouse(spark, data_dir, warehouse_dir, stored=[])
    )
    return grids.report_rows(sheet_grids, validation_results)


def skipped_grid_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grid uploads that fail layout validation, with their errors."""
    validation_results = grids.inspect_grids(read_table(spark, data_dir, "sheet_grids"))
    return validation_results.select("file_path", "modified_at", "problem").filter(
        "problem IS NOT NULL"
    )


def incident_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive dates, resolution hours, SLA outcome and department for valid closed and backlog rows."""
    report_rows = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    return reports.incident_fact(report_rows, departments(spark, data_dir))


def raised_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raised incidents by upload, day, customer group and priority."""
    return reports.aggregate_raised_daily(read_report_rows(spark, data_dir, RAISED))


def incident_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid report rows and return them with their rejection reason and source."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=[])
    load.quarantine_rows(read_report_rows(spark, data_dir), warehouse)
    rejected = warehouse.rejected_rows.read()
    return rejected.select(
        "sheet_kind", *ORIGIN.names, "incident_code", "reason", "bad_value"
    )


def ingest_incidents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all closed and backlog rows by incident code, and return the incident table."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=["incidents"])
    report_rows = read_report_rows(spark, data_dir, CLOSED, BACKLOG)
    load.load_incidents(
        report_rows, departments(spark, data_dir), warehouse, rewrite=True
    )
    return read_incident_table(warehouse)


def ingest_raised(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the daily counts of all raised rows, and return the rollup."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=["raised"])
    load.load_raised(read_report_rows(spark, data_dir, RAISED), warehouse, rewrite=True)
    return read_raised_table(warehouse)


def ingest_sheet_grids(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sheet grids into both tables, and compare their counts by day and customer group."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    sheet_grids = read_table(spark, data_dir, "sheet_grids")
    load.load_grids(sheet_grids, departments(spark, data_dir), warehouse)
    return compare_daily_counts(warehouse)


def ingest_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all valid workbooks into both tables, and return the incident table."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    files = read_table(spark, data_dir, "workbook_files")
    load.load_workbooks(files, departments(spark, data_dir), warehouse)
    return read_incident_table(warehouse)


def ingest_latest_workbook(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest upload into both tables if it is valid, and return the incident table."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    latest_file = uploads.only_latest_file(
        read_table(spark, data_dir, "workbook_files")
    )
    load.load_workbooks(latest_file, departments(spark, data_dir), warehouse)
    return read_incident_table(warehouse)


def summarise_local_workbooks(
    spark: SparkSession, data_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Strictly validate each workbook and return counts for its two summaries, without loading it.

    The summaries are written to ``summary_dir``, which defaults to a session-scoped temporary
    directory.
    """
    files = read_table(spark, data_dir, "workbook_files")
    summaries = summarise_workbooks(files, departments(spark, data_dir))
    output_dir = summary_dir or ScratchDirectory(spark).path
    summaries.write(output_dir)
    _log.info("Wrote the summaries to %s", output_dir)
    return spark.read.parquet(escape_glob(f"{output_dir}/overview"))


def department_remap(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update all stored incidents with current department names, and return the changed rows."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir, stored=["incidents"])
    return maintain.remap_departments(departments(spark, data_dir), warehouse)


def incident_text_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the incident table as CSV partitioned by month, and read the export back."""
    output_dir = export_dir or ScratchDirectory(spark).path
    text_export.export_incidents(stored_incidents(spark, data_dir), output_dir)
    return text_export.read_export(spark, output_dir)


def database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sheet rows into a database, and return monthly totals for each summary table.

    Missing summary tables are first seeded from the stored tables.
    """
    stored_summaries = stored_incidents(spark, data_dir), stored_raised(spark, data_dir)
    report_rows = read_report_rows(spark, data_dir)
    with open_database(spark) as database:
        publish.seed_summaries(*stored_summaries, database)
        publish.publish_reports(report_rows, departments(spark, data_dir), database)
        return materialize(publish.monthly_contents(database))


def withdraw_stale_uploads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sheet rows, roll back stale re-uploads, and return the affected incidents."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    load_inputs = read_report_rows(spark, data_dir), departments(spark, data_dir)
    stored_summaries = stored_incidents(spark, data_dir), stored_raised(spark, data_dir)
    load.load_report_rows(*load_inputs, warehouse, rewrite=True)
    return withdraw.roll_back_uploads(
        warehouse, *load_inputs, *stored_summaries
    ).incidents
