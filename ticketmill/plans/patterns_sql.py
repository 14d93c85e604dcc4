"""DuckDB reference SQL for the problem-management queries."""

from ticketmill.plans import shared_sql as shared

_FAULT_TICKETS = f"""(
    SELECT * FROM {shared.timed(shared.latest_tickets("raised"))}
    WHERE created IS NOT NULL AND customer_company_group IS NOT NULL AND inc_element IS NOT NULL)"""

RAISED_SPIKES = """
    WITH baselines AS (
        SELECT d.customer_company_group, d.clean_date, d.total_raised,
            coalesce(sum(b.total_raised), 0) AS total,
            28 * coalesce(sum(b.total_raised::HUGEINT * b.total_raised), 0) - total * total
                AS spread
        FROM stored_raised d
        LEFT JOIN stored_raised b ON b.customer_company_group = d.customer_company_group
            AND b.clean_date BETWEEN d.clean_date - 28 AND d.clean_date - 1
        WHERE d.clean_date - 28 >= (
            SELECT min(clean_date) FROM stored_raised
            WHERE customer_company_group = d.customer_company_group)
        GROUP BY 1, 2, 3)
    SELECT customer_company_group, clean_date, total_raised,
        total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev
    FROM baselines
    WHERE total_raised >= 3 AND 28 * total_raised > total
        AND (28 * total_raised - total) * (28 * total_raised - total) > 9 * spread"""

RECURRING_INCIDENTS = f"""
    WITH tickets AS {_FAULT_TICKETS}
    SELECT t.incident_code, customer_company_group, inc_element, t.created AS creation_tstamp,
        count(*) AS forerunners,
        min(date_diff('minute', earlier.created, t.created)) AS minutes_since_last
    FROM tickets t JOIN tickets earlier USING (customer_company_group, inc_element)
    WHERE earlier.created < t.created AND earlier.created >= t.created - INTERVAL 168 HOUR
    GROUP BY 1, 2, 3, 4"""

INCIDENT_STORMS = f"""
    WITH gaps AS (
        SELECT *, coalesce(created - lag(created) OVER (
                PARTITION BY customer_company_group, inc_element ORDER BY created
            ) > INTERVAL 30 MINUTE, true) AS starts
        FROM {_FAULT_TICKETS}),
    runs AS (
        SELECT *, max(if(starts, created, NULL)) OVER (
            PARTITION BY customer_company_group, inc_element ORDER BY created) AS storm_start
        FROM gaps)
    SELECT customer_company_group, inc_element, storm_start, max(created) AS storm_end,
        count(*) AS incidents, count(*) FILTER (priority = 'Crítica') AS critical_incidents,
        first(incident_code ORDER BY created, incident_code) AS first_code
    FROM runs GROUP BY 1, 2, 3 HAVING count(*) >= 3"""

CRITICAL_DOWNTIME = """
    WITH spans AS (
        SELECT customer_company_group, creation_tstamp AS opens, resolution_tstamp AS ends
        FROM stored_incidents
        WHERE priority = 'Crítica' AND customer_company_group IS NOT NULL AND ends > opens),
    seen AS (
        SELECT *,
            (SELECT count(*) FROM spans o WHERE o.customer_company_group = s.customer_company_group
                AND o.opens <= s.opens AND o.ends > s.opens) AS open_then,
            NOT EXISTS (
                SELECT 1 FROM spans o WHERE o.customer_company_group = s.customer_company_group
                    AND o.opens < s.opens AND o.ends >= s.opens) AS starts
        FROM spans s),
    outages AS (
        SELECT *, max(if(starts, opens, NULL)) OVER (
            PARTITION BY customer_company_group ORDER BY opens) AS outage_start
        FROM seen)
    SELECT customer_company_group, outage_start, max(ends) AS outage_end,
        date_diff('minute', outage_start, outage_end) AS outage_minutes,
        count(*) AS incidents, max(open_then) AS peak_open
    FROM outages GROUP BY 1, 2"""

DUPLICATE_CHAIN_ROOTS = f"""
    WITH RECURSIVE links AS (
        SELECT incident_code, regexp_extract(
            resolution_description, '(?i:duplicado de )(INC[0-9]{{12}})([^0-9]|$)', 1)
            AS parent_code
        FROM {shared.latest_tickets("closed")} WHERE parent_code <> ''),
    rooted(code, root_code, hops) AS (
        SELECT incident_code, parent_code, 1::BIGINT FROM links
        WHERE parent_code NOT IN (SELECT incident_code FROM links)
        UNION ALL
        SELECT incident_code, root_code, hops + 1 FROM links JOIN rooted ON parent_code = code)
    SELECT incident_code, parent_code, root_code, hops
    FROM links LEFT JOIN rooted ON code = incident_code"""

RELATED_INCIDENT_CLUSTERS = f"""
    WITH RECURSIVE mentions AS (
        SELECT incident_code AS a, unnest(regexp_extract_all(
            concat(incident_description, '|', resolution_description), 'INC[0-9]+')) AS b
        FROM {shared.REPORT_ROWS}),
    links AS (SELECT a, b FROM mentions WHERE length(b) = 15 AND a <> b),
    edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reached(code, other) AS (
        SELECT a, a FROM edges
        UNION SELECT b, other FROM reached JOIN edges ON a = code WHERE other < b)
    SELECT code AS incident_code, min(other) AS cluster_code,
        count(*) OVER (PARTITION BY min(other)) AS cluster_size
    FROM reached GROUP BY code"""
