"""DuckDB reference SQL for the opening-hours queries, based on enumerating all open intervals."""

from ticketmill.plans import shared_sql as shared

_LATEST_INCIDENTS = shared.deduplicate_incidents(shared.scored_incidents())
_HAS_HOURS = "EXISTS (FROM periods p WHERE p.client_loc = t.client_loc) AS has_hours"

# The date range extends far enough past the last ticket and holiday to cover the longest SLA.
_OPEN_INTERVAL_CTES = f"""
    minutes AS (
        SELECT DISTINCT client_loc, weekday_no, unnest(range(opens_minute, closes_minute)) AS m
        FROM site_hours
        WHERE client_loc IS NOT NULL AND weekday_no BETWEEN 1 AND 7
            AND 0 <= opens_minute AND opens_minute < closes_minute AND closes_minute <= 1440),
    runs AS (
        SELECT *, m - row_number() OVER (PARTITION BY client_loc, weekday_no ORDER BY m) AS run
        FROM minutes),
    periods AS (
        SELECT client_loc, weekday_no, run, min(m) AS opens, max(m) + 1 AS closes
        FROM runs GROUP BY ALL),
    dates AS (
        SELECT unnest([created, resolved, modified_at])::DATE AS d FROM {shared.timed()}
        UNION SELECT holiday_date FROM site_holidays),
    days AS (
        SELECT client_loc, unnest(generate_series(
            (SELECT min(d) FROM dates),
            (SELECT max(d) FROM dates) + (7 * (361 * 60 // count(*) + 2))::INT,
            INTERVAL 1 DAY)) AS d
        FROM minutes GROUP BY client_loc),
    usual AS (
        SELECT client_loc, d + to_minutes(opens) AS opens, d + to_minutes(closes) AS closes,
            EXISTS (FROM site_holidays h WHERE holiday_date = d
                AND coalesce(h.client_loc = days.client_loc, true)) AS is_holiday
        FROM days JOIN periods USING (client_loc) WHERE isodow(d) = weekday_no),
    spans AS (FROM usual WHERE NOT is_holiday)"""
_SITE_OPEN_INTERVALS = "spans s WHERE s.client_loc = t.client_loc"


def _business_minutes(end_column: str) -> str:
    return f"""CASE WHEN has_hours THEN (
            SELECT coalesce(sum(date_diff('minute', least(greatest(created, opens), closes),
                least(greatest({end_column}, opens), closes))), 0)::BIGINT
            FROM {_SITE_OPEN_INTERVALS})
        ELSE date_diff('minute', created, {end_column}) END"""


SITE_COMPLIANCE = f"""
    WITH {_OPEN_INTERVAL_CTES},
    tickets AS (
        SELECT *, {_HAS_HOURS} FROM {_LATEST_INCIDENTS} t
        WHERE backlog_indicator = 'closed' AND resolved IS NOT NULL),
    timed AS (SELECT *, floor({_business_minutes("resolved")} / 60) AS open_hours FROM tickets t)
    SELECT client_loc, has_hours, month_year_closed, priority, count(*) AS closed_incidents,
        100 * avg(sla_met::INT) AS met_pct, avg(time_to_resolution) AS mttr,
        100 * avg((open_hours <= sla_threshold)::INT) AS site_met_pct, avg(open_hours) AS site_mttr,
        count(*) FILTER (open_hours <= sla_threshold AND NOT sla_met) AS breaches_excused
    FROM timed GROUP BY ALL"""

SITE_DEADLINES = f"""
    WITH {_OPEN_INTERVAL_CTES},
    tickets AS (
        SELECT *, {_HAS_HOURS}, (sla_threshold + 1) * 60 AS allowed FROM {_LATEST_INCIDENTS} t
        WHERE backlog_indicator = 'backlog' AND resolved IS NULL)
    SELECT incident_code, client_loc, has_hours, priority, created AS creation_tstamp,
        modified_at AS reported_at, created + to_minutes(allowed) AS breaches_at,
        CASE WHEN has_hours THEN (
            SELECT min(closes - to_minutes(used::BIGINT - t.allowed)) FROM (
                SELECT closes, sum(date_diff('minute', greatest(created, opens), closes))
                    OVER (ORDER BY opens) AS used
                FROM {_SITE_OPEN_INTERVALS} AND closes > created)
            WHERE used >= t.allowed)
        ELSE created + to_minutes(allowed) END AS site_breaches_at,
        allowed - {_business_minutes("modified_at")} AS open_minutes_left
    FROM tickets t"""

OUT_OF_HOURS_DEMAND = f"""
    WITH {_OPEN_INTERVAL_CTES},
    tickets AS (
        SELECT *, {_HAS_HOURS},
            coalesce((
                SELECT min(date_diff('minute', created, greatest(created, opens)))
                FROM {_SITE_OPEN_INTERVALS} AND closes > created), 0) AS wait,
            EXISTS (FROM usual u WHERE u.client_loc = t.client_loc AND is_holiday
                AND opens <= created AND created < closes) AS on_holiday
        FROM {shared.timed(shared.latest_tickets("raised"))} t WHERE created IS NOT NULL)
    SELECT client_loc, has_hours, {shared.month("created")} AS month_year,
        count(*) AS raised_incidents, count(*) FILTER (wait > 0) AS out_of_hours,
        count(*) FILTER (wait > 0 AND priority = 'Crítica') AS critical_out_of_hours,
        count(*) FILTER (on_holiday) AS due_to_holidays,
        avg(wait) FILTER (wait > 0) AS mean_wait_minutes, max(wait) AS max_wait_minutes
    FROM tickets GROUP BY ALL"""
