"""DuckDB SQL equivalents of the streaming jobs' final output."""

from ticketmill.plans import shared_sql as shared

STREAM_INCIDENT_UPSERT = shared.loaded_incidents()
STREAM_RAISED_UPSERT = shared.loaded_raised()

STREAM_SLA_COMPLIANCE = f"""
    SELECT customer_company_group, month_year_closed, {shared.SLA_METRICS}
    FROM {shared.deduplicate_incidents(shared.scored_incidents())}
    WHERE backlog_indicator = 'closed' AND resolved IS NOT NULL GROUP BY ALL"""

STREAM_OVERDUE_ALERTS = f"""
    SELECT incident_code, customer_company_group, support_group, priority,
        modified_at AS alerted_at,
        {shared.hours("created", "modified_at")} - sla_threshold AS hours_over
    FROM {shared.scored_incidents()}
    WHERE backlog_indicator = 'backlog' AND resolved IS NULL AND hours_over > 0
    QUALIFY row_number() OVER (
        PARTITION BY incident_code ORDER BY modified_at, file_path, row_no DESC) = 1"""
