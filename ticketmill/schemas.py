"""Schemas for the report sheets and all input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ticketmill.policy import BACKLOG, CLOSED, PRIORITY_COUNTS, RAISED

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()


def schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


GROUP = "customer_company_group"
SITE = "client_loc"

# Columns of the raised sheet, in order. The other two sheets omit only "urgency".
REPORT_COLUMNS = (
    "incident_code",
    "customer_company_group",
    "customer_company",
    "creation_tstamp",
    "resolution_tstamp",
    "incident_status",
    "incident_description",
    "support_group",
    "tower_group",
    "domain_group",
    "priority",
    "urgency",
    "resolution_description",
    "assigned_organization",
    "inc_category",
    "last_mod_date",
    "inc_type",
    "inc_element",
    "aging_days",
    "client_loc",
    "client_dept",
)
_COLUMNS_WITHOUT_URGENCY = tuple(name for name in REPORT_COLUMNS if name != "urgency")
SHEET_COLUMNS = {
    CLOSED: _COLUMNS_WITHOUT_URGENCY,
    BACKLOG: _COLUMNS_WITHOUT_URGENCY,
    RAISED: REPORT_COLUMNS,
}

# Lineage columns: UPLOAD identifies a file version, and ORIGIN adds the row number in a sheet.
UPLOAD = schema(file_path=TEXT, modified_at=TIMESTAMP)
ORIGIN = schema(UPLOAD, row_no=LONG)
UPLOAD_KEY = tuple(UPLOAD.names)

WORKBOOK_FILES = schema(UPLOAD, file_size=LONG, file_bytes=BinaryType())
SHEET_GRID = schema(UPLOAD, sheet_name=TEXT, row_no=LONG, cells=ArrayType(TEXT))

INCIDENTS = schema(
    incident_code=TEXT,
    clean_date=DATE,
    month_year_opened=DATE,
    month_year_closed=DATE,
    customer_company_group=TEXT,
    department_name=TEXT,
    department_code=TEXT,
    department_desc=TEXT,
    creation_tstamp=TIMESTAMP,
    resolution_tstamp=TIMESTAMP,
    priority=TEXT,
    inc_type=TEXT,
    time_to_resolution=LONG,
    sla_threshold=INT,
    sla_met=BOOLEAN,
    backlog_indicator=TEXT,
)
INCIDENT_KEY = ("incident_code",)

RAISED_COUNTS = ("total_raised", *PRIORITY_COUNTS)
RAISED_ROLLUP = schema(
    month_year=DATE,
    clean_date=DATE,
    customer_company_group=TEXT,
    **dict.fromkeys(RAISED_COUNTS, LONG),
)
RAISED_KEY = ("clean_date", GROUP)

ORG_MAP = schema(
    row_no=LONG,
    departamento_codigo=TEXT,
    departamento_desc=TEXT,
    ruta_departamentos_desc_2=TEXT,
)
CALENDAR = schema(cal_date=DATE, week_date=DATE, month_date=DATE)
REQUESTS = schema(
    request_id=LONG,
    start_date=TEXT,
    end_date=TEXT,
    customer_group=ArrayType(TEXT),
    granularity=TEXT,
)
# Monday is weekday 1, and minutes count from midnight. A holiday with no site applies to all sites.
SITE_HOURS = schema(
    period_id=LONG, client_loc=TEXT, weekday_no=INT, opens_minute=INT, closes_minute=INT
)
SITE_HOLIDAYS = schema(
    holiday_id=LONG, client_loc=TEXT, holiday_date=DATE, holiday_name=TEXT
)


def sheet_schema(sheet_kind: str) -> StructType:
    """Return the schema for a sheet kind: its columns as strings, then the lineage columns."""
    return schema(schema(**dict.fromkeys(SHEET_COLUMNS[sheet_kind], TEXT)), ORIGIN)


TABLES = {
    "closed_sheet": sheet_schema(CLOSED),
    "backlog_sheet": sheet_schema(BACKLOG),
    "raised_sheet": sheet_schema(RAISED),
    "sheet_grids": SHEET_GRID,
    "workbook_files": WORKBOOK_FILES,
    "stored_incidents": INCIDENTS,
    "stored_raised": RAISED_ROLLUP,
    "org_map": ORG_MAP,
    "calendar_table": CALENDAR,
    "dashboard_requests": REQUESTS,
    "site_hours": SITE_HOURS,
    "site_holidays": SITE_HOLIDAYS,
}
