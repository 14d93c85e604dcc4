"""Dashboard queries: chart data for all saved requests and the response for a single request."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.jobs import publish
from ticketmill.jobs.load import load_report_rows
from ticketmill.operators import charts, comparison, payload
from ticketmill.operators.charts import CAUSE, DEPARTMENT
from ticketmill.operators.requests import Request
from ticketmill.plans.inputs import departments, open_database, open_warehouse
from ticketmill.session import materialize
from ticketmill.sources.tables import read_report_rows, read_table, read_tables

EXAMPLE_REQUEST = Request(
    "2021-10-01",
    "2022-03-01",
    ("GRUPO ALVORETH", "BRISQUENA CARGA", "O'DRAVEK HANDLING"),
    "week",
)


def raised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raised incidents, overall and by priority."""
    return charts.raised_totals(*_read_raised_and_requests(spark, data_dir))


def raised_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raised incidents by priority per day, week or month."""
    return charts.raised_series(
        *_read_raised_and_requests(spark, data_dir), _read_calendar(spark, data_dir)
    )


def mttr_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to resolution (MTTR) by priority and SLA outcome."""
    return charts.mttr_by_priority(*_read_incidents_and_requests(spark, data_dir))


def mttr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the MTTR chart matrix of four priorities by two SLA outcomes."""
    return charts.mttr_matrix(*_read_incidents_and_requests(spark, data_dir))


def sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of closed incidents that met or breached their SLA, by priority."""
    return charts.sla_compliance(*_read_incidents_and_requests(spark, data_dir))


def department_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened incidents by department and priority per day, week or month."""
    incidents, requests = _read_incidents_and_requests(spark, data_dir)
    return charts.breakdown_series(
        incidents, requests, DEPARTMENT, _read_calendar(spark, data_dir)
    )


def department_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one zero-filled time series per department for the trend chart."""
    incidents, requests = _read_incidents_and_requests(spark, data_dir)
    return charts.breakdown_pivot(
        incidents, requests, DEPARTMENT, _read_calendar(spark, data_dir)
    )


def department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by incidents opened, with counts by priority."""
    return charts.breakdown_totals(
        *_read_incidents_and_requests(spark, data_dir), DEPARTMENT
    )


def cause_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened incidents by cause and priority per day, week or month."""
    incidents, requests = _read_incidents_and_requests(spark, data_dir)
    return charts.breakdown_series(
        incidents, requests, CAUSE, _read_calendar(spark, data_dir)
    )


def cause_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one zero-filled time series per cause for the trend chart."""
    incidents, requests = _read_incidents_and_requests(spark, data_dir)
    return charts.breakdown_pivot(
        incidents, requests, CAUSE, _read_calendar(spark, data_dir)
    )


def cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank non-null causes by incidents opened, with counts by priority."""
    return charts.breakdown_totals(
        *_read_incidents_and_requests(spark, data_dir), CAUSE
    )


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all eight chart datasets as nested columns, with one row per saved request."""
    table_names = (
        "stored_raised",
        "stored_incidents",
        "dashboard_requests",
        "calendar_table",
    )
    return payload.dashboard_payload(*read_tables(spark, data_dir, *table_names))


def dashboard_response_json(
    spark: SparkSession, data_dir: str, request: Request = EXAMPLE_REQUEST
) -> DataFrame:
    """Return the JSON response for a request, with one row for each of its eight sections."""
    raised, incidents = read_tables(
        spark, data_dir, "stored_raised", "stored_incidents"
    )
    results = payload.dashboard_payload(
        raised, incidents, request, _read_calendar(spark, data_dir)
    )
    return payload.result_bodies(results).drop("request_id")


def dashboard_after_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all sheet rows into the warehouse, then build each saved request's payload from it."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    report_rows = read_report_rows(spark, data_dir)
    load_report_rows(report_rows, departments(spark, data_dir), warehouse, rewrite=True)
    raised = warehouse.raised.read()
    incidents = warehouse.incidents.read()
    requests = read_table(spark, data_dir, "dashboard_requests")
    return payload.dashboard_payload(
        raised, incidents, requests, _read_calendar(spark, data_dir)
    )


def dashboard_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each saved request's payload from the database's summary and calendar tables.

    Only tables missing from the database are seeded from ``data_dir``.
    """
    stored_summaries = read_tables(spark, data_dir, "stored_incidents", "stored_raised")
    requests = read_table(spark, data_dir, "dashboard_requests")
    with open_database(spark) as database:
        publish.seed_summaries(*stored_summaries, database)
        publish.seed_calendar(_read_calendar(spark, data_dir), database)
        summaries = publish.read_summaries(database)
        calendar = publish.read_calendar(database)
        return materialize(
            payload.dashboard_payload(*summaries, requests, materialize(calendar))
        )


def period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved request's volume, SLA compliance and MTTR with the previous period."""
    tables = read_tables(
        spark, data_dir, "stored_raised", "stored_incidents", "dashboard_requests"
    )
    return comparison.period_comparison(*tables)


def _read_raised_and_requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stored_raised", "dashboard_requests")


def _read_incidents_and_requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stored_incidents", "dashboard_requests")


def _read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calendar_table")
