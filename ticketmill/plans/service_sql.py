"""DuckDB reference SQL for the service-review queries."""

from ticketmill.plans import shared_sql as shared

_SLA_AND_MTTR_METRICS = f"{shared.SLA_METRICS}, avg(time_to_resolution) AS mttr"
_AGE_HOURS = shared.hours("creation_tstamp", "TIMESTAMP '2022-04-01'")
_SLA_EVALUATED_INCIDENTS = """(
    SELECT * REPLACE (coalesce(department_name, 'No Department Specified') AS department_name)
    FROM stored_incidents
    WHERE backlog_indicator = 'closed' AND month_year_closed IS NOT NULL
        AND time_to_resolution IS NOT NULL AND sla_met IS NOT NULL)"""
_PERCENTILES = ", ".join(
    f"list_sort(list(time_to_resolution))[({p} * count(*) + 99) // 100] AS p{p}_hours"
    for p in (50, 90, 99)
)

REPORTS_TO_SLA_COMPLIANCE = f"""
    SELECT month_year_closed, priority, {_SLA_AND_MTTR_METRICS} FROM ({shared.loaded_incidents()})
    WHERE backlog_indicator = 'closed' AND resolution_tstamp IS NOT NULL GROUP BY ALL"""

GROUP_MONTH_SCORECARD = f"""
    SELECT customer_company_group, month_year,
        coalesce(total_raised, 0) AS total_raised, coalesce(p1_raised, 0) AS p1_raised,
        coalesce(opened, 0) AS opened_incidents, coalesce(closed_incidents, 0) AS closed_incidents,
        coalesce(met_incidents, 0) AS met_incidents, met_pct, mttr
    FROM (
        SELECT customer_company_group, month_year, sum(total_raised)::BIGINT AS total_raised,
            sum(p1_raised)::BIGINT AS p1_raised
        FROM stored_raised GROUP BY ALL)
    FULL JOIN (
        SELECT customer_company_group, month_year_opened AS month_year, count(*) AS opened
        FROM stored_incidents GROUP BY ALL) USING (customer_company_group, month_year)
    FULL JOIN (
        SELECT customer_company_group, month_year_closed AS month_year, {_SLA_AND_MTTR_METRICS}
        FROM stored_incidents WHERE backlog_indicator = 'closed' GROUP BY ALL
    ) USING (customer_company_group, month_year)
    WHERE customer_company_group IS NOT NULL AND month_year IS NOT NULL"""

SLA_CUBE = f"""
    SELECT grouping(month_year_closed, priority, department_name, inc_type)::INTEGER AS rolled_up,
        month_year_closed, priority, department_name, inc_type, {_SLA_AND_MTTR_METRICS}
    FROM {_SLA_EVALUATED_INCIDENTS} GROUP BY CUBE (month_year_closed, priority, department_name, inc_type)
    HAVING count(*) > 0"""

SLA_TREND = f"""
    WITH monthly AS (
        SELECT customer_company_group, month_year_closed, {shared.SLA_METRICS}
        FROM {_SLA_EVALUATED_INCIDENTS} GROUP BY ALL)
    SELECT m.customer_company_group, m.month_year_closed, m.closed_incidents, m.met_pct,
        max(q.met_pct) FILTER (q.month_year_closed = m.month_year_closed - INTERVAL 1 MONTH)
            AS previous_pct,
        100.0::DOUBLE * sum(q.met_incidents) / sum(q.closed_incidents) AS quarter_pct
    FROM monthly m JOIN monthly q ON q.customer_company_group = m.customer_company_group
        AND date_diff('month', q.month_year_closed, m.month_year_closed) BETWEEN 0 AND 2
    GROUP BY 1, 2, 3, 4"""

SLA_THRESHOLD_SCENARIOS = """
    SELECT priority, limit_pct, count(*) AS closed_incidents,
        count(*) FILTER (time_to_resolution <= sla_threshold * limit_pct / 100) AS met_whole_hours,
        count(*) FILTER (
            epoch(resolution_tstamp) - epoch(creation_tstamp) <= sla_threshold * limit_pct * 36
        ) AS met_exact_time
    FROM (SELECT *, unnest([50, 75, 100, 150, 200]) AS limit_pct FROM stored_incidents)
    WHERE backlog_indicator = 'closed' AND resolution_tstamp IS NOT NULL
        AND time_to_resolution IS NOT NULL
    GROUP BY priority, limit_pct"""

OFFICE_HOURS_COMPLIANCE = f"""
    WITH days AS (
        SELECT *, least(creation_tstamp, resolution_tstamp) AS earlier,
            greatest(creation_tstamp, resolution_tstamp) AS later,
            unnest(generate_series(earlier::DATE, later::DATE, INTERVAL 1 DAY)) AS midnight
        FROM {_SLA_EVALUATED_INCIDENTS} WHERE resolution_tstamp IS NOT NULL),
    timed AS (
        SELECT incident_code, month_year_closed, priority, sla_threshold, sla_met,
            time_to_resolution,
            floor(sum(
                (isodow(midnight) <= 5)::INTEGER * if(earlier = creation_tstamp, 1, -1) * greatest(
                    0, epoch(least(later, midnight + INTERVAL 18 HOUR))
                        - epoch(greatest(earlier, midnight + INTERVAL 8 HOUR)))
            ) / 3600) AS office_hours
        FROM days GROUP BY ALL)
    SELECT month_year_closed, priority, count(*) AS closed_incidents,
        100 * avg(sla_met::INTEGER) AS met_pct, avg(time_to_resolution) AS mttr,
        100 * avg((office_hours <= sla_threshold)::INTEGER) AS office_met_pct,
        avg(office_hours) AS office_mttr
    FROM timed GROUP BY ALL"""

_TICKET_LIFECYCLE_CTES = f"""
    WITH states AS (
        SELECT *, row_number() OVER (
            PARTITION BY incident_code ORDER BY report_month, first_reported) AS step
        FROM (
            SELECT incident_code, report_month, backlog_indicator, priority, support_group,
                time_to_resolution, sla_met, min(modified_at) AS first_reported
            FROM {shared.INCIDENT_STATES} JOIN {shared.REPORT_MONTHS} USING (file_path, modified_at)
            GROUP BY ALL)),
    late AS (SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY incident_code))"""

PRIORITY_CHANGES = f"""{_TICKET_LIFECYCLE_CTES}
    SELECT early.priority AS first_priority, late.priority AS last_priority, count(*) AS incidents,
        count(late.sla_met) FILTER (late.backlog_indicator = 'closed') AS closed_incidents,
        count(*) FILTER (late.backlog_indicator = 'closed' AND late.sla_met
            AND late.time_to_resolution > early.sla_threshold) AS breaches_avoided,
        count(*) FILTER (late.backlog_indicator = 'closed' AND NOT late.sla_met
            AND late.time_to_resolution <= early.sla_threshold) AS breaches_caused
    FROM (
        SELECT *, {shared.SLA_THRESHOLD} AS sla_threshold
        FROM (
            SELECT incident_code, coalesce(s.priority, states.priority) AS priority
            FROM states LEFT JOIN stored_incidents s USING (incident_code) WHERE step = 1)) early
    JOIN late USING (incident_code)
    WHERE early.priority <> late.priority GROUP BY ALL"""

TEAM_HANDOFFS = f"""{_TICKET_LIFECYCLE_CTES}
    SELECT from_group, to_group, count(*) AS handoffs, count(outcome) AS closed_handoffs,
        count(*) FILTER (outcome) AS met_handoffs, 100 * avg(outcome::INTEGER) AS met_pct
    FROM (
        SELECT incident_code, support_group AS to_group,
            lag(support_group) OVER (PARTITION BY incident_code ORDER BY step) AS from_group
        FROM states WHERE support_group IS NOT NULL)
    JOIN (
        SELECT incident_code, if(backlog_indicator = 'closed', sla_met, NULL) AS outcome
        FROM late) USING (incident_code)
    WHERE from_group <> to_group GROUP BY ALL"""

WORST_BREACHES = """
    SELECT customer_company_group, priority,
        row_number() OVER (
            PARTITION BY customer_company_group, priority
            ORDER BY time_to_resolution - sla_threshold DESC, incident_code)::INTEGER
            AS breach_rank,
        incident_code, inc_type, time_to_resolution - sla_threshold AS hours_over,
        count(*) OVER (PARTITION BY customer_company_group, priority) AS breaches
    FROM stored_incidents
    WHERE backlog_indicator = 'closed' AND NOT sla_met AND time_to_resolution IS NOT NULL
    QUALIFY breach_rank <= 5"""

SUPPORT_TEAM_ROLLUP = f"""
    SELECT (3 - grouping(tower_group) - grouping(domain_group) - grouping(support_group))::INTEGER
            AS depth,
        tower_group, domain_group, support_group, {_SLA_AND_MTTR_METRICS}
    FROM {shared.scored_incidents(shared.latest_tickets("closed"))} WHERE resolved IS NOT NULL
    GROUP BY ROLLUP (tower_group, domain_group, support_group) HAVING count(*) > 0"""

CAUSE_PARETO = """
    SELECT *, (row_number() OVER ranking)::INTEGER AS cause_rank,
        100.0::DOUBLE * breaches / sum(breaches) OVER department AS share_pct,
        100.0::DOUBLE * sum(breaches) OVER ranking / sum(breaches) OVER department AS cumulative_pct
    FROM (
        SELECT coalesce(department_name, 'No Department Specified') AS department_name,
            coalesce(inc_type, 'No Cause Specified') AS inc_type, count(*) AS breaches
        FROM stored_incidents WHERE backlog_indicator = 'closed' AND NOT sla_met GROUP BY 1, 2)
    WINDOW department AS (PARTITION BY department_name),
        ranking AS (PARTITION BY department_name ORDER BY breaches DESC, inc_type)"""

RESOLUTION_PERCENTILES = f"""
    SELECT month_year_closed, priority, count(*) AS closed_incidents, {_PERCENTILES},
        max(time_to_resolution) AS max_hours
    FROM {_SLA_EVALUATED_INCIDENTS} GROUP BY month_year_closed, priority"""

RESOLUTION_QUANTILES_APPROX = f"""
    SELECT request_id, priority, count(*) AS closed_incidents, {_PERCENTILES}
    FROM {shared.REQUESTED_CLOSED} WHERE time_to_resolution IS NOT NULL
    GROUP BY request_id, priority"""

RESOLUTION_SURVIVAL = f"""
    WITH observed AS (
        SELECT priority, greatest(coalesce(time_to_resolution, {_AGE_HOURS}), 0) AS elapsed_hours,
            count(*) AS incidents, count(time_to_resolution) AS resolved
        FROM stored_incidents WHERE time_to_resolution IS NOT NULL OR backlog_indicator = 'backlog'
        GROUP BY ALL),
    steps AS (
        SELECT priority, elapsed_hours, (
                SELECT sum(incidents)::BIGINT FROM observed later
                WHERE later.priority = o.priority AND later.elapsed_hours >= o.elapsed_hours
            ) AS at_risk, resolved
        FROM observed o WHERE resolved > 0)
    SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY priority ORDER BY elapsed_hours)
        AS open_share
    FROM steps"""

BACKLOG_DAILY = f"""
    SELECT customer_company_group, day::DATE AS report_date, count(*) AS open_incidents,
        count(*) FILTER ({shared.hours("creation_tstamp", "day + INTERVAL 1 DAY")} > sla_threshold)
            AS overdue_incidents
    FROM stored_incidents
    JOIN generate_series(DATE '2021-01-01', DATE '2022-03-31', INTERVAL 1 DAY) days(day)
        ON clean_date <= day::DATE
        AND coalesce(resolution_tstamp::DATE, DATE '9999-12-31') > day::DATE
    WHERE customer_company_group IS NOT NULL
        AND (resolution_tstamp IS NOT NULL OR backlog_indicator = 'backlog')
    GROUP BY 1, 2"""

BACKLOG_AGING = f"""
    SELECT customer_company_group, priority, count(*) AS open_incidents,
        count(*) FILTER (age > sla_threshold) AS overdue_incidents,
        count(*) FILTER (age < 168) AS under_week,
        count(*) FILTER (age BETWEEN 168 AND 719) AS under_month,
        count(*) FILTER (age >= 720) AS older,
        first(incident_code ORDER BY creation_tstamp, incident_code) AS oldest_code,
        first(age ORDER BY creation_tstamp, incident_code) AS oldest_hours
    FROM (SELECT *, {_AGE_HOURS} AS age FROM stored_incidents)
    WHERE backlog_indicator = 'backlog' AND resolution_tstamp IS NULL GROUP BY 1, 2"""

BACKLOG_IDLE_DAYS = f"""
    SELECT file_path, modified_at, row_no, incident_code, support_group,
        {shared.try_parse_date("last_mod_date")} AS last_mod_day,
        (modified_at::DATE - last_mod_day)::INTEGER AS idle_days
    FROM backlog_sheet"""

CLOSURE_COHORTS = """
    SELECT month_year_opened, priority,
        date_diff('month', month_year_opened, month_year_closed)::INTEGER AS months_later,
        cohort_size, count(*) AS closed_incidents,
        100.0::DOUBLE * sum(count(*)) OVER (
            PARTITION BY month_year_opened, priority ORDER BY months_later) / cohort_size
            AS cumulative_pct
    FROM (
        SELECT *, count(*) OVER (PARTITION BY month_year_opened, priority) AS cohort_size
        FROM stored_incidents)
    WHERE backlog_indicator = 'closed' AND month_year_closed IS NOT NULL GROUP BY 1, 2, 3, 4"""
