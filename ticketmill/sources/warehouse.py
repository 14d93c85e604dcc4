"""Warehouse tables maintained by the jobs, stored under a single root folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.precedence import EARLIEST_ROW, LATEST_STATE, LATEST_UPLOAD
from ticketmill.schemas import (
    DATE,
    BOOLEAN,
    GROUP,
    INCIDENT_KEY,
    INCIDENTS,
    INT,
    LONG,
    ORIGIN,
    RAISED_KEY,
    RAISED_ROLLUP,
    REPORT_COLUMNS,
    TEXT,
    TIMESTAMP,
    UPLOAD,
    UPLOAD_KEY,
    schema,
)
from ticketmill.sources.filesystem import HadoopPath
from ticketmill.sources.keyed_table import KeyedTable, TableSpec

# Charts filter by opening month or by closing month, and always by customer group. The first uses
# partition pruning; sorting by the other two enables row group skipping via Parquet statistics.
_INCIDENTS_SPEC = TableSpec(
    schema(INCIDENTS, ORIGIN),
    INCIDENT_KEY,
    LATEST_STATE,
    partition_by=("month_year_opened",),
    sort_by=("month_year_closed", GROUP),
)
_RAISED_SPEC = TableSpec(
    schema(RAISED_ROLLUP, UPLOAD),
    RAISED_KEY,
    LATEST_UPLOAD,
    partition_by=("month_year",),
    sort_by=(GROUP, "clean_date"),
)
_RAISED_BY_UPLOAD_SPEC = replace(
    _RAISED_SPEC, key=(*RAISED_KEY, *UPLOAD_KEY), precedence={}
)
_UPLOADS_SPEC = TableSpec(UPLOAD, UPLOAD_KEY)
_REJECTED_UPLOADS_SPEC = TableSpec(schema(UPLOAD, problem=TEXT, error=TEXT), UPLOAD_KEY)
_REJECTED_ROWS_SPEC = TableSpec(
    schema(
        ORIGIN,
        sheet_kind=TEXT,
        reason=TEXT,
        bad_value=TEXT,
        **dict.fromkeys(REPORT_COLUMNS, TEXT),
    ),
    (*ORIGIN.names, "sheet_kind"),
)
_HISTORY_SPEC = TableSpec(
    schema(
        incident_code=TEXT,
        version_no=INT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        backlog_indicator=TEXT,
        priority=TEXT,
        support_group=TEXT,
        inc_type=TEXT,
    ),
    ("incident_code", "version_no"),
)
_OUTCOMES_SPEC = TableSpec(
    schema(
        ORIGIN,
        incident_code=TEXT,
        backlog_indicator=TEXT,
        customer_company_group=TEXT,
        month_year_closed=DATE,
        sla_met=BOOLEAN,
    ),
    INCIDENT_KEY,
    LATEST_STATE,
    sort_by=INCIDENT_KEY,
)
_COMPLIANCE_SPEC = TableSpec(
    schema(
        customer_company_group=TEXT,
        month_year_closed=DATE,
        closed_incidents=LONG,
        met_incidents=LONG,
    ),
    ("month_year_closed", GROUP),
    partition_by=("month_year_closed",),
)
_ALERTS_SPEC = TableSpec(
    schema(
        ORIGIN,
        incident_code=TEXT,
        customer_company_group=TEXT,
        support_group=TEXT,
        priority=TEXT,
        hours_over=LONG,
    ),
    INCIDENT_KEY,
    EARLIEST_ROW,
)


class Warehouse:
    """The tables under ``root``, which may be any URI that Spark can write to.

    Rows record their source upload, so applying uploads is idempotent and order-independent.

    Attributes:
        incidents: the current state of every incident.
        raised: raised incident counts per day and customer group.
        loaded_uploads: files whose rows have been written to all tables.
        withdrawn_uploads: files whose rows have been rolled back from both summary tables.
        rejected_uploads: files that were not loaded, with the rejection reason.
        rejected_rows: report rows that were not loaded, with all cell values and the reason.
        history: the versions of each incident, with validity periods.
        compliance: live counts of closed and SLA-compliant incidents per customer group and month.
        outcomes: each incident's current contribution to ``compliance``.
        alerts: the first backlog row that showed each ticket as overdue.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.tables: dict[str, KeyedTable] = {}
        self.incidents = self._table("incidents", _INCIDENTS_SPEC)
        self.raised = self._table("raised", _RAISED_SPEC)
        self.loaded_uploads = self._table("loaded_uploads", _UPLOADS_SPEC)
        self.withdrawn_uploads = self._table("withdrawn_uploads", _UPLOADS_SPEC)
        self.rejected_uploads = self._table("rejected_uploads", _REJECTED_UPLOADS_SPEC)
        self.rejected_rows = self._table("rejected_rows", _REJECTED_ROWS_SPEC)
        self.history = self._table("history", _HISTORY_SPEC)
        self.compliance = self._table("compliance", _COMPLIANCE_SPEC)
        self.outcomes = self._table("outcomes", _OUTCOMES_SPEC)
        self.alerts = self._table("alerts", _ALERTS_SPEC)

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse, requiring ``root`` to exist so a mistyped path is not read as empty."""
        HadoopPath(spark, str(root)).require()
        return cls(spark, root)

    def seen_uploads(self) -> DataFrame:
        """Return the uploads that have already been loaded or rejected."""
        return (
            self.rejected_uploads.read()
            .select(*UPLOAD_KEY)
            .union(self.loaded_uploads.read())
        )

    def checkpoint(self, feed: str) -> str:
        """Return a feed's checkpoint path, colocated with the tables whose state it must match."""
        return f"{self.root}/checkpoints/{feed}"

    def raised_so_far(self, feed: str) -> KeyedTable:
        """Return a feed's state table of running raised counts per upload, day and customer group.

        It is stored under the checkpoint, so deleting the checkpoint also deletes the table.
        """
        return KeyedTable(
            self.spark, f"{self.checkpoint(feed)}/counted", _RAISED_BY_UPLOAD_SPEC
        )

    def _table(self, name: str, spec: TableSpec) -> KeyedTable:
        self.tables[name] = KeyedTable(self.spark, f"{self.root}/{name}", spec)
        return self.tables[name]
