"""Shared DuckDB SQL fragments used to build the reference queries."""

SLA_THRESHOLD = (
    "CASE priority WHEN 'Crítica' THEN 4 WHEN 'Alta' THEN 8"
    " WHEN 'Media' THEN 120 WHEN 'Baja' THEN 360 END"
)
PRIORITY_RANK = "list_position(['Crítica', 'Alta', 'Media', 'Baja'], priority)"
PRIORITY_LABEL = f"['Critical', 'High', 'Medium', 'Low'][{PRIORITY_RANK}]"
PRIORITY_COUNTS = """
    count(*) FILTER (priority = 'Crítica') AS p1_raised,
    count(*) FILTER (priority = 'Alta') AS p2_raised,
    count(*) FILTER (priority = 'Media') AS p3_raised,
    count(*) FILTER (priority = 'Baja') AS p4_raised"""
SLA_METRICS = """
    count(*) AS closed_incidents,
    count(*) FILTER (sla_met) AS met_incidents,
    100.0::DOUBLE * count(*) FILTER (sla_met) / count(*) AS met_pct"""
LATEST_STATE = "modified_at DESC, file_path, backlog_indicator = 'backlog', row_no DESC"


def try_parse_timestamp(expr: str) -> str:
    """Return SQL that parses a day-first string as a timestamp, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match(
            {expr}, '[ 0-9]?[0-9]/[0-9]{{1,2}}/[0-9]{{4}}[\s\v]+([01]?[0-9]|2[0-3]):[0-5]?[0-9]')
        AND NOT contains({expr}, '/0000')
        THEN try_strptime(regexp_replace(trim({expr}), '[\s\v]+', ' '), '%d/%m/%Y %H:%M') END"""


def try_parse_date(expr: str) -> str:
    """Return SQL that parses a day-first string as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[ 0-9]?[0-9]/[0-9]{{1,2}}/[0-9]{{4}}')
        AND NOT contains({expr}, '/0000') THEN try_strptime(trim({expr}), '%d/%m/%Y')::DATE END"""


def hours(start: str, end: str) -> str:
    """Return SQL for the whole hours between two timestamps, rounded down."""
    return f"floor((epoch({end}) - epoch({start})) / 3600)::BIGINT"


def month(expr: str) -> str:
    """Return SQL that truncates a date or timestamp to the first day of its month."""
    return f"date_trunc('month', {expr})::DATE"


def extract_department_part(index: int) -> str:
    """Return SQL that extracts the description (index 1) or code (index 2) from ``client_dept``."""
    return f"string_split(replace(client_dept, ')', ' ('), ' (')[{index}]"


def latest_tickets(sheet: str) -> str:
    """Return SQL that selects the latest row per incident code from one sheet."""
    return f"""(
        SELECT *, '{sheet}' AS sheet_kind FROM {sheet}_sheet WHERE incident_code IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY incident_code ORDER BY modified_at DESC, file_path, row_no DESC) = 1)"""


REPORT_ROWS = """(
    SELECT *, 'closed' AS sheet_kind FROM closed_sheet
    UNION ALL BY NAME SELECT *, 'backlog' AS sheet_kind FROM backlog_sheet
    UNION ALL BY NAME SELECT *, 'raised' AS sheet_kind FROM raised_sheet)"""

DEPARTMENTS = """(
    SELECT departamento_codigo AS department_code, ruta_departamentos_desc_2 AS department_name
    FROM org_map WHERE departamento_codigo IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY departamento_codigo))"""


def timed(relation: str = REPORT_ROWS) -> str:
    """Return SQL that adds the parsed ``created`` and ``resolved`` timestamps to report rows."""
    return f"""(
        SELECT *, {try_parse_timestamp("creation_tstamp")} AS created,
            {try_parse_timestamp("resolution_tstamp")} AS resolved
        FROM {relation})"""


def scored_incidents(relation: str = REPORT_ROWS) -> str:
    """Return SQL for the valid closed and backlog rows, with resolution time and SLA outcome."""
    return f"""(
        SELECT *, sheet_kind AS backlog_indicator, {month("resolved")} AS month_year_closed,
            {hours("created", "resolved")} AS time_to_resolution, {SLA_THRESHOLD} AS sla_threshold,
            time_to_resolution <= sla_threshold AS sla_met
        FROM {timed(relation)}
        WHERE sheet_kind <> 'raised' AND incident_code IS NOT NULL AND created IS NOT NULL
            AND {SLA_THRESHOLD} IS NOT NULL)"""


# Valid rows, deduplicated to the highest-precedence row per incident and upload time.
INCIDENT_STATES = f"""(
    SELECT * FROM {scored_incidents()}
    QUALIFY row_number() OVER (
        PARTITION BY incident_code, modified_at ORDER BY {LATEST_STATE}) = 1)"""

# The most frequent opening month among each upload's valid rows.
REPORT_MONTHS = f"""(
    SELECT file_path, modified_at, {month("created")} AS report_month FROM {scored_incidents()}
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY file_path, modified_at ORDER BY count(*) DESC, report_month DESC) = 1)"""


def incident_fact(relation: str = REPORT_ROWS) -> str:
    """Return SQL that selects the incident fact and lineage columns for every valid row."""
    return f"""(
        SELECT incident_code, created::DATE AS clean_date, {month("created")} AS month_year_opened,
            month_year_closed, customer_company_group, d.department_name,
            {extract_department_part(2)} AS department_code, {extract_department_part(1)} AS department_desc,
            created AS creation_tstamp, resolved AS resolution_tstamp, priority, inc_type,
            time_to_resolution, sla_threshold, sla_met, backlog_indicator,
            file_path, modified_at, row_no
        FROM {scored_incidents(relation)}
        LEFT JOIN {DEPARTMENTS} d ON d.department_code = {extract_department_part(2)})"""


def raised_daily(relation: str = REPORT_ROWS) -> str:
    """Return SQL that counts raised incidents per upload, day and customer group."""
    return f"""(
        SELECT file_path, modified_at, {month("created")} AS month_year,
            created::DATE AS clean_date,
            customer_company_group, count(incident_code) AS total_raised, {PRIORITY_COUNTS}
        FROM {timed(relation)}
        WHERE sheet_kind = 'raised' AND created IS NOT NULL AND customer_company_group IS NOT NULL
        GROUP BY ALL)"""


def deduplicate_incidents(relation: str) -> str:
    """Return SQL that keeps the latest row per incident code, ordered by ``LATEST_STATE``."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY incident_code ORDER BY {LATEST_STATE}) = 1)"""


def loaded_incidents(relation: str = REPORT_ROWS) -> str:
    """Return SQL for the incident table after upserting the report rows."""
    return f"""
        WITH won AS {deduplicate_incidents(incident_fact(relation))}
        SELECT * EXCLUDE (modified_at, row_no) FROM won
        UNION ALL SELECT *, NULL FROM stored_incidents ANTI JOIN won USING (incident_code)"""


def loaded_raised(relation: str = REPORT_ROWS) -> str:
    """Return SQL for the daily rollup after upserting the counts from the report rows."""
    return f"""
        WITH won AS (
            SELECT * FROM {raised_daily(relation)}
            QUALIFY row_number() OVER (
                PARTITION BY clean_date, customer_company_group
                ORDER BY modified_at DESC, file_path) = 1)
        SELECT * EXCLUDE (file_path, modified_at), file_path FROM won
        UNION ALL
        SELECT *, NULL FROM stored_raised
        ANTI JOIN won USING (clean_date, customer_company_group)"""


def try_parse_iso_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


def in_months(month_column: str) -> str:
    """Return a SQL predicate that checks whether a month is within a request's date range."""
    return f"{month_column} BETWEEN {try_parse_iso_date('start_date')} AND {try_parse_iso_date('end_date')}"


def join_requests(table: str, month_column: str) -> str:
    """Return SQL that joins saved requests to matching rows and adds each row's date bucket."""
    return f"""(
        SELECT request_id, t.*,
            CASE granularity WHEN 'week' THEN week_date WHEN 'month' THEN month_date
                ELSE cal_date END AS bucket_date
        FROM dashboard_requests
        JOIN {table} t
            ON list_contains(customer_group, customer_company_group) AND {in_months(month_column)}
        LEFT JOIN calendar_table ON cal_date = clean_date)"""


REQUESTED_RAISED = join_requests("stored_raised", "month_year")
REQUESTED_OPENED = join_requests("stored_incidents", "month_year_opened")
REQUESTED_CLOSED = join_requests(
    "(SELECT * FROM stored_incidents WHERE backlog_indicator = 'closed')",
    "month_year_closed",
)
