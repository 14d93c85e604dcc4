"""DuckDB reference SQL for the individual load and chart steps."""

from ticketmill.plans import shared_sql as shared
from ticketmill.plans.ingest_sql import GRID_DATA_ROWS

LATEST_FILE = """
    SELECT file_path, modified_at, file_size FROM workbook_files
    ORDER BY modified_at DESC, file_path LIMIT 1"""

PROMOTE_HEADER = GRID_DATA_ROWS

UNION_INCIDENTS = """
    SELECT *, 'closed' AS backlog_indicator FROM closed_sheet
    UNION ALL SELECT *, 'backlog' FROM backlog_sheet"""

PARSE_TIMESTAMP = f"""
    SELECT sheet_kind, file_path, modified_at, row_no, creation_tstamp, created,
        created::DATE AS clean_date, {shared.month("created")} AS month_year
    FROM {shared.timed()}"""

SLA_MET = f"""
    SELECT backlog_indicator, file_path, modified_at, row_no, incident_code,
        {shared.PRIORITY_RANK} AS priority_rank, {shared.PRIORITY_LABEL} AS priority_label,
        sla_threshold, time_to_resolution, sla_met,
        CASE sla_met WHEN true THEN 'SLA met' WHEN false THEN 'SLA not met' END AS sla_indicator
    FROM {shared.scored_incidents()}"""

SPLIT_DEPARTMENT = f"""
    SELECT client_dept, count(*) AS row_count, {shared.extract_department_part(1)} AS department_desc,
        {shared.extract_department_part(2)} AS department_code
    FROM ({UNION_INCIDENTS}) GROUP BY client_dept"""

LOOKUP_DEPARTMENT = f"""
    SELECT * FROM ({SPLIT_DEPARTMENT}) LEFT JOIN {shared.DEPARTMENTS} USING (department_code)"""

UPSERT_INCIDENTS = f"""
    WITH won AS {shared.deduplicate_incidents(shared.incident_fact())}
    SELECT * FROM won
    UNION ALL BY NAME SELECT * FROM stored_incidents ANTI JOIN won USING (incident_code)"""

UPSERT_RAISED = f"""
    SELECT * FROM (SELECT * FROM stored_raised UNION ALL BY NAME SELECT * FROM {shared.raised_daily()})
    QUALIFY row_number() OVER (
        PARTITION BY clean_date, customer_company_group
        ORDER BY modified_at DESC NULLS LAST, file_path) = 1"""

REQUEST_INCIDENTS = """
    SELECT * FROM stored_incidents
    WHERE backlog_indicator = 'closed'
        AND month_year_closed BETWEEN DATE '2021-10-01' AND DATE '2022-03-01'
        AND customer_company_group IN ('GRUPO ALVORETH', 'BRISQUENA CARGA', 'O''DRAVEK HANDLING')"""

CALENDAR_BUCKET = """
    SELECT clean_date, count(*) AS incidents, unnest(['day', 'week', 'month']) AS granularity,
        unnest([cal_date, week_date, month_date]) AS bucket_date
    FROM stored_incidents LEFT JOIN calendar_table ON cal_date = clean_date
    GROUP BY clean_date, cal_date, week_date, month_date"""

CLOSED_COUNTS = f"""
    SELECT request_id, priority, count(DISTINCT incident_code) AS total_incidents
    FROM {shared.REQUESTED_CLOSED} GROUP BY ALL"""
