"""Load reports into the warehouse.

Every write is an upsert in which the latest upload wins. Loads are idempotent, so no cross-table
transaction is needed: after a failure at any point, rerunning the load completes every table.

Set ``rewrite`` for a backfill, which fully rewrites both summary tables. Otherwise only changed
rows are written. ``skip_rows`` is for service desks whose report banner is wide enough to be
mistaken for a header. If ``database`` is given, changes are published to it right after the load.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from ticketmill.jobs.publish import publish_uploads
from ticketmill.operators import grids, reports
from ticketmill.operators.uploads import (
    has_workbook_name,
    inspect_workbooks,
    latest_file,
)
from ticketmill.schemas import UPLOAD_KEY
from ticketmill.session import run_concurrently, scratch_space
from ticketmill.sources.database import Database
from ticketmill.sources.department_map import read_departments
from ticketmill.sources.uploads import list_uploads, with_contents
from ticketmill.sources.warehouse import Warehouse
from ticketmill.sources.workbooks import decode_workbooks


def load_latest_upload(
    upload_folder: str,
    department_map: str,
    warehouse: Warehouse,
    *,
    skip_rows: int = 0,
    database: Database | None = None,
) -> None:
    """Handle an upload by loading the latest file, with no fallback if that file is invalid."""
    _load_selected_uploads(
        latest_file, upload_folder, department_map, warehouse, skip_rows
    )
    publish_uploads(warehouse, database)


def load_upload_folder(
    upload_folder: str,
    department_map: str,
    warehouse: Warehouse,
    *,
    skip_rows: int = 0,
    database: Database | None = None,
) -> None:
    """Backfill from every file in the folder. Equivalent to loading the files one at a time."""
    _load_selected_uploads(
        lambda listing: listing, upload_folder, department_map, warehouse, skip_rows
    )
    publish_uploads(warehouse, database)


def load_new_uploads(
    upload_folder: str,
    department_map: str,
    warehouse: Warehouse,
    *,
    skip_rows: int = 0,
    database: Database | None = None,
) -> None:
    """Incrementally load new or modified files. Files already processed are not opened."""

    def filter_unprocessed(listing: DataFrame) -> DataFrame:
        return listing.join(warehouse.seen_uploads(), list(UPLOAD_KEY), "anti")

    _load_selected_uploads(
        filter_unprocessed, upload_folder, department_map, warehouse, skip_rows
    )
    publish_uploads(warehouse, database)


def decode_uploads(files: DataFrame, dealt_out: bool = False) -> DataFrame:
    """Decode files for loading. Files without a valid workbook name are not opened."""
    content = when(has_workbook_name(), col("file_bytes"))
    return decode_workbooks(
        files.withColumn("file_bytes", content), dealt_out=dealt_out
    )


def load_workbooks(
    files: DataFrame,
    departments: DataFrame,
    warehouse: Warehouse,
    *,
    rewrite: bool = False,
    skip_rows: int = 0,
    dealt_out: bool = False,
) -> None:
    """Load the valid workbooks in ``files`` and quarantine the rest. Each is decoded once."""
    with scratch_space(warehouse.spark) as scratch:
        decoded = scratch.save(decode_uploads(files, dealt_out))
        uploads = scratch.save(inspect_workbooks(decoded, skip_rows=skip_rows))
        _load_inspected_uploads(decoded, uploads, departments, warehouse, rewrite)


def load_grids(
    grid: DataFrame,
    departments: DataFrame,
    warehouse: Warehouse,
    *,
    rewrite: bool = False,
    skip_rows: int = 0,
) -> None:
    """Load the valid uploads in a cell grid and quarantine the rest."""
    with scratch_space(warehouse.spark) as scratch:
        inspected = scratch.save(grids.inspect_grids(grid, skip_rows=skip_rows))
        _load_inspected_uploads(grid, inspected, departments, warehouse, rewrite)


def load_report_rows(
    rows: DataFrame,
    departments: DataFrame,
    warehouse: Warehouse,
    *,
    rewrite: bool = False,
) -> None:
    """Load raised, closed and backlog rows into the two summary tables."""
    incidents = reports.incident_fact(rows, departments)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rows(rows, warehouse),
        lambda: warehouse.raised.upsert(
            reports.aggregate_raised_daily(rows), rewrite=rewrite
        ),
        lambda: warehouse.incidents.upsert(incidents, rewrite=rewrite),
    )


def load_incidents(
    rows: DataFrame,
    departments: DataFrame,
    warehouse: Warehouse,
    *,
    rewrite: bool = False,
) -> None:
    """Load closed and backlog rows into the incident table."""
    incidents = reports.incident_fact(rows, departments)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rows(rows, warehouse),
        lambda: warehouse.incidents.upsert(incidents, rewrite=rewrite),
    )


def load_raised(
    rows: DataFrame, warehouse: Warehouse, *, rewrite: bool = False
) -> None:
    """Load the raised rows of complete uploads into the daily rollup, replacing earlier counts."""
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_rows(rows, warehouse),
        lambda: warehouse.raised.upsert(
            reports.aggregate_raised_daily(rows), rewrite=rewrite
        ),
    )


def quarantine_rows(rows: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine invalid report rows with all their cell values and a rejection reason."""
    warehouse.rejected_rows.put(reports.rejected_rows(rows))


def quarantine_uploads(uploads: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine uploads that failed validation. Only workbook inputs have an ``error`` column."""
    rejected = uploads.filter(col("problem").isNotNull())
    if "error" not in rejected.columns:
        rejected = rejected.withColumn("error", lit(None))
    warehouse.rejected_uploads.put(rejected)


def _load_selected_uploads(
    select_uploads: Callable[[DataFrame], DataFrame],
    upload_folder: str,
    department_map: str,
    warehouse: Warehouse,
    skip_rows: int,
) -> None:
    with scratch_space(warehouse.spark) as scratch:
        selected = scratch.save(select_uploads(list_uploads(upload_folder, scratch)))
        if not selected.isEmpty():
            departments = read_departments(warehouse.spark, department_map, scratch)
            files = with_contents(selected)
            load_workbooks(
                files, departments, warehouse, skip_rows=skip_rows, dealt_out=True
            )


def _load_inspected_uploads(
    grid: DataFrame,
    uploads: DataFrame,
    departments: DataFrame,
    warehouse: Warehouse,
    rewrite: bool,
) -> None:
    rows = grids.report_rows(grid, uploads)
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_uploads(uploads, warehouse),
        lambda: load_report_rows(rows, departments, warehouse, rewrite=rewrite),
    )
    # Write this last, so an upload is marked as loaded only after all its rows are written.
    warehouse.loaded_uploads.put(uploads.filter(col("problem").isNull()))
