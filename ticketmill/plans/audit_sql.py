"""DuckDB SQL equivalents of the audit queries."""

from ticketmill.plans import shared_sql as shared
from ticketmill.schemas import INCIDENTS

UPSERT_CHANGE_LOG = f"""
    WITH versions AS (
        SELECT * FROM {shared.incident_fact()}
        QUALIFY row_number() OVER (
            PARTITION BY incident_code, file_path, modified_at ORDER BY {shared.LATEST_STATE}) = 1
        UNION ALL BY NAME SELECT * FROM stored_incidents),
    steps AS (
        SELECT file_path, modified_at, struct_pack({", ".join(INCIDENTS.names)}) AS is_now,
            lag(is_now) OVER (
                PARTITION BY incident_code ORDER BY modified_at NULLS FIRST, file_path DESC) AS was
        FROM versions)
    SELECT file_path, modified_at,
        count(*) FILTER (was IS NULL) AS inserted,
        count(*) FILTER (was.backlog_indicator < is_now.backlog_indicator) AS newly_closed,
        count(*) FILTER (was.backlog_indicator > is_now.backlog_indicator) AS reopened,
        count(*) FILTER (
            was.backlog_indicator = is_now.backlog_indicator AND was IS DISTINCT FROM is_now
        ) AS corrected,
        count(*) FILTER (was IS NOT DISTINCT FROM is_now) AS unchanged
    FROM steps WHERE file_path IS NOT NULL GROUP BY ALL"""

INCIDENT_HISTORY = f"""
    WITH reported AS (
        SELECT *, [backlog_indicator, priority, support_group, inc_type] AS tracked
        FROM {shared.INCIDENT_STATES}),
    changes AS (
        SELECT * FROM reported
        QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY incident_code ORDER BY modified_at))
    SELECT incident_code, (row_number() OVER timeline)::INTEGER AS version_no,
        modified_at AS valid_from, lead(modified_at) OVER timeline AS valid_to,
        backlog_indicator, priority, support_group, inc_type
    FROM changes WINDOW timeline AS (PARTITION BY incident_code ORDER BY modified_at)"""

SLA_AS_REPORTED = f"""
    WITH usable AS {shared.scored_incidents()},
    states AS (
        SELECT * FROM (SELECT DISTINCT modified_at AS as_of FROM usable)
        JOIN usable ON modified_at <= as_of
        QUALIFY row_number() OVER (
            PARTITION BY as_of, incident_code ORDER BY {shared.LATEST_STATE}) = 1)
    SELECT as_of, month_year_closed, {shared.SLA_METRICS}
    FROM states WHERE backlog_indicator = 'closed' AND resolved IS NOT NULL GROUP BY ALL"""

REVERTED_CLOSURES = f"""
    WITH usable AS {shared.scored_incidents()}
    SELECT incident_code, file_path, modified_at, last_closed_upload
    FROM {shared.deduplicate_incidents("usable")}
    LEFT JOIN (
        SELECT incident_code, max(modified_at) AS last_closed_upload
        FROM usable WHERE backlog_indicator = 'closed' GROUP BY ALL) USING (incident_code)
    WHERE backlog_indicator = 'backlog' AND (last_closed_upload IS NOT NULL OR incident_code IN (
        SELECT incident_code FROM stored_incidents WHERE backlog_indicator = 'closed'))"""

RAISED_RESTATEMENTS = f"""
    SELECT clean_date, customer_company_group, file_path, modified_at,
        lag(file_path) OVER timeline AS previous_file_path,
        lag(total_raised) OVER timeline AS previous_total, total_raised AS new_total
    FROM (SELECT * FROM {shared.raised_daily()} UNION ALL BY NAME SELECT * FROM stored_raised)
    WINDOW timeline AS (
        PARTITION BY clean_date, customer_company_group
        ORDER BY modified_at NULLS FIRST, file_path DESC)
    QUALIFY previous_total <> new_total"""

SHEET_QUALITY_REPORT = f"""
    SELECT sheet_kind, file_path, modified_at, count(*) AS row_count,
        count(*) - count(incident_code) AS missing_codes,
        count(*) - count(customer_company_group) AS missing_groups,
        count(incident_code) - count(DISTINCT incident_code) AS repeated_codes,
        count(*) - count(created) AS bad_creation_times,
        count(resolution_tstamp) FILTER (resolved IS NULL) AS bad_resolution_times,
        count(*) - count({shared.SLA_THRESHOLD}) AS unknown_priorities,
        count(*) FILTER (resolved < created) AS negative_durations
    FROM {shared.timed()} GROUP BY ALL"""

HEADER_DRIFT = """
    WITH headers AS (
        SELECT * FROM sheet_grids
        WHERE cells[4] IS NOT NULL AND sheet_name IN (
            'MONTHLY INCIDENTS CLOSED', 'MONTHLY INCIDENTS BACKLOG', 'MONTHLY INCIDENTS RAISED')
        QUALIFY row_no = min(row_no) OVER (PARTITION BY file_path, modified_at, sheet_name)),
    headings AS (
        SELECT file_path, modified_at, sheet_name, n::INTEGER AS column_no, cells[n] AS heading
        FROM headers JOIN range(1, 22) t(n) ON n <= if(sheet_name LIKE '%RAISED', 21, 20)),
    usual AS (
        SELECT sheet_name, column_no, heading AS usual_heading
        FROM headings WHERE heading IS NOT NULL GROUP BY sheet_name, column_no, heading
        QUALIFY row_number() OVER (
            PARTITION BY sheet_name, column_no ORDER BY count(*) DESC, heading) = 1)
    SELECT * FROM headings LEFT JOIN usual USING (sheet_name, column_no)
    WHERE heading IS DISTINCT FROM usual_heading"""

RAISED_RECONCILIATION = """
    SELECT coalesce(r.month_year, i.month_year_opened) AS month_year,
        coalesce(r.customer_company_group, i.customer_company_group) AS customer_company_group,
        coalesce(r.n, 0)::BIGINT AS rollup_total, coalesce(i.n, 0) AS incident_total,
        rollup_total - incident_total AS difference,
        CASE WHEN i.n IS NULL THEN 'rollup' WHEN r.n IS NULL THEN 'incidents' ELSE 'both' END
            AS found_in
    FROM (
        SELECT month_year, customer_company_group, sum(total_raised) AS n
        FROM stored_raised GROUP BY ALL) r
    FULL JOIN (
        SELECT month_year_opened, customer_company_group, count(*) AS n
        FROM stored_incidents GROUP BY ALL) i
        ON r.month_year = i.month_year_opened
            AND r.customer_company_group = i.customer_company_group
    WHERE difference <> 0"""

UNTRACKED_INCIDENTS = f"""
    SELECT incident_code,
        CASE WHEN bool_and(sheet_kind = 'raised') THEN 'raised_only'
            WHEN bool_and(sheet_kind <> 'raised') THEN 'never_raised' END AS finding,
        count(*) AS row_count, min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM {shared.REPORT_ROWS} ANTI JOIN stored_incidents USING (incident_code)
    WHERE incident_code IS NOT NULL GROUP BY incident_code HAVING finding IS NOT NULL"""

VANISHED_BACKLOG = """
    SELECT incident_code, customer_company_group, support_group, modified_at AS last_seen,
        count(DISTINCT (file_path, modified_at)) OVER (PARTITION BY incident_code) AS uploads
    FROM backlog_sheet ANTI JOIN closed_sheet USING (incident_code)
    WHERE incident_code IS NOT NULL
    QUALIFY row_number() OVER (
            PARTITION BY incident_code ORDER BY modified_at DESC, file_path, row_no DESC) = 1
        AND modified_at < (SELECT max(modified_at) FROM backlog_sheet)"""

UNMAPPED_DEPARTMENTS = f"""
    WITH cells AS (
        SELECT incident_code, client_dept, {shared.extract_department_part(2)} AS code,
            count(*) OVER (PARTITION BY client_dept) AS uses
        FROM {shared.REPORT_ROWS} WHERE sheet_kind <> 'raised' AND client_dept IS NOT NULL)
    SELECT code AS department_code,
        CASE WHEN code IS NULL THEN 'no_code' WHEN d.department_code IS NULL THEN 'not_in_map'
            ELSE 'no_name' END AS reason,
        count(*) AS row_count, count(DISTINCT incident_code) AS incidents,
        first(client_dept ORDER BY uses DESC, client_dept) AS common_text
    FROM cells LEFT JOIN {shared.DEPARTMENTS} d ON d.department_code = code
    WHERE department_name IS NULL GROUP BY code, reason"""

CALENDAR_GAPS = """
    WITH days AS (
        SELECT unnest(generate_series(min(clean_date), max(clean_date), INTERVAL 1 DAY))::DATE
            AS cal_date
        FROM (SELECT clean_date FROM stored_incidents UNION SELECT clean_date FROM stored_raised))
    SELECT cal_date, date_trunc('week', cal_date)::DATE AS week_date,
        date_trunc('month', cal_date)::DATE AS month_date,
        (SELECT count(*) FROM stored_incidents WHERE clean_date = cal_date) AS incidents,
        (SELECT coalesce(sum(total_raised), 0)::BIGINT FROM stored_raised
            WHERE clean_date = cal_date)
            AS total_raised
    FROM days ANTI JOIN calendar_table USING (cal_date)"""
