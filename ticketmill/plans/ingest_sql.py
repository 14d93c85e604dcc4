"""DuckDB SQL equivalents of the ingestion queries."""

from ticketmill.plans import shared_sql as shared
from ticketmill.schemas import REPORT_COLUMNS

_SHEET_LAYOUTS = """(
    SELECT file_path, modified_at, sheet_name,
        min(row_no) FILTER (cells[4] IS NOT NULL) AS header_no,
        max(list_max(list_transform(cells, lambda c, i: if(c IS NULL, 0, i))))
            = if(sheet_name LIKE '%RAISED', 21, 20) AS right_width
    FROM sheet_grids
    WHERE sheet_name IN (
        'MONTHLY INCIDENTS CLOSED', 'MONTHLY INCIDENTS BACKLOG', 'MONTHLY INCIDENTS RAISED')
    GROUP BY file_path, modified_at, sheet_name)"""

SKIPPED_GRID_UPLOADS = f"""
    SELECT file_path, modified_at,
        CASE WHEN count(sheet_name) < 3 THEN 'missing_sheet'
            WHEN count(header_no) < 3 THEN 'no_header'
            WHEN NOT bool_and(right_width) THEN 'wrong_width' END AS problem
    FROM (SELECT DISTINCT file_path, modified_at FROM sheet_grids)
    LEFT JOIN {_SHEET_LAYOUTS} USING (file_path, modified_at)
    GROUP BY file_path, modified_at HAVING problem IS NOT NULL"""

GRID_DATA_ROWS = f"""
    SELECT g.* FROM sheet_grids g
    JOIN {_SHEET_LAYOUTS} USING (file_path, modified_at, sheet_name)
    ANTI JOIN ({SKIPPED_GRID_UPLOADS}) USING (file_path, modified_at)
    WHERE row_no > header_no"""

GRID_INCIDENT_ROWS = f"""
    SELECT file_path, modified_at, sheet_kind, row_no,
        {", ".join(f"aligned[{position}] AS {name}" for position, name in enumerate(REPORT_COLUMNS, 1))}
    FROM (
        SELECT *, lower(split_part(sheet_name, ' ', 3)) AS sheet_kind,
            if(sheet_kind = 'raised', cells, list_resize(cells[:11], 12) || cells[12:]) AS aligned
        FROM ({GRID_DATA_ROWS}))"""

INGEST_SHEET_GRIDS = f"""
    WITH grid_rows AS ({GRID_INCIDENT_ROWS}),
    rolled AS ({shared.loaded_raised("grid_rows")}),
    counted AS (
        SELECT clean_date, customer_company_group, count(*) AS incidents,
            count(*) FILTER (backlog_indicator = 'closed') AS closed_incidents,
            count(*) FILTER (sla_met) AS met_incidents, sum(time_to_resolution) AS total_hours
        FROM ({shared.loaded_incidents("grid_rows")}) GROUP BY ALL)
    SELECT clean_date, customer_company_group,
        total_raised, p1_raised, p2_raised, p3_raised, p4_raised,
        coalesce(incidents, 0) AS incidents, coalesce(closed_incidents, 0) AS closed_incidents,
        coalesce(met_incidents, 0) AS met_incidents, coalesce(total_hours, 0)::BIGINT AS total_hours
    FROM rolled FULL JOIN counted USING (clean_date, customer_company_group)"""

INCIDENT_FACT = f"SELECT * FROM {shared.incident_fact()}"
RAISED_DAILY = f"SELECT * FROM {shared.raised_daily()}"
INGEST_INCIDENTS = shared.loaded_incidents()
INGEST_RAISED = shared.loaded_raised()

INCIDENT_REJECTS = f"""
    SELECT sheet_kind, file_path, modified_at, row_no, incident_code,
        CASE WHEN sheet_kind = 'raised' THEN
            CASE WHEN created IS NULL THEN 'bad_creation_time'
                WHEN customer_company_group IS NULL THEN 'missing_group' END
            WHEN incident_code IS NULL THEN 'missing_code'
            WHEN created IS NULL THEN 'bad_creation_time'
            WHEN {shared.SLA_THRESHOLD} IS NULL THEN 'unknown_priority' END AS reason,
        CASE reason WHEN 'bad_creation_time' THEN creation_tstamp
            WHEN 'unknown_priority' THEN priority END AS bad_value
    FROM {shared.timed()} WHERE reason IS NOT NULL"""

UPLOAD_INVENTORY = """
    SELECT file_path, modified_at, file_size, folder,
        row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_path) = 1
            AS is_newest,
        CASE WHEN file_size > 0 THEN nullif(
            first_value(file_path) OVER (PARTITION BY file_bytes ORDER BY modified_at, file_path),
            file_path) END AS copy_of
    FROM (SELECT *, regexp_replace(file_path, '/?[^/]*$', '') AS folder FROM workbook_files)"""

DEPARTMENT_REMAP = f"""
    SELECT incident_code, s.department_code,
        s.department_name AS old_name, d.department_name AS new_name
    FROM stored_incidents s LEFT JOIN {shared.DEPARTMENTS} d USING (department_code)
    WHERE old_name IS DISTINCT FROM new_name"""

INCIDENT_TEXT_EXPORT = """
    SELECT * REPLACE (
        strftime(clean_date, '%Y-%m-%d') AS clean_date,
        strftime(month_year_opened, '%Y-%m-%d') AS month_year_opened,
        strftime(month_year_closed, '%Y-%m-%d') AS month_year_closed,
        strftime(creation_tstamp, '%Y-%m-%d %H:%M:%S') AS creation_tstamp,
        strftime(resolution_tstamp, '%Y-%m-%d %H:%M:%S') AS resolution_tstamp)
    FROM stored_incidents"""

DATABASE_UPSERT = f"""
    SELECT table_name, month_year, count(*) AS row_count,
        count(DISTINCT customer_company_group) AS customer_groups,
        coalesce(sum(measure), 0)::BIGINT AS measure_sum
    FROM (
        SELECT 'summary_all_incidents' AS table_name, month_year_opened AS month_year,
            customer_company_group, time_to_resolution AS measure
        FROM ({INGEST_INCIDENTS})
        UNION ALL
        SELECT 'summary_raised', month_year, customer_company_group, total_raised
        FROM ({INGEST_RAISED}))
    GROUP BY ALL"""

_STALE_UPLOADS = f"""(
    SELECT file_path, modified_at FROM {shared.REPORT_MONTHS} own
    WHERE EXISTS (
        SELECT 1 FROM {shared.REPORT_MONTHS} other
        WHERE other.modified_at < own.modified_at AND other.report_month > own.report_month))"""
_NON_STALE_ROWS = f"""(
    SELECT * FROM {shared.REPORT_ROWS} ANTI JOIN stale USING (file_path, modified_at))"""

WITHDRAW_STALE_UPLOADS = f"""
    WITH stale AS MATERIALIZED {_STALE_UPLOADS}
    SELECT incident_code, if(heir.priority IS NULL, 'removed', 'restored') AS action,
        lost.file_path AS withdrawn_path, heir.* EXCLUDE (incident_code)
    FROM (
        SELECT * FROM {shared.deduplicate_incidents(shared.incident_fact())}
        SEMI JOIN stale USING (file_path, modified_at)) lost
    LEFT JOIN ({shared.loaded_incidents(_NON_STALE_ROWS)}) heir USING (incident_code)"""
