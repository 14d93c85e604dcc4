"""DuckDB SQL equivalents of the dashboard queries."""

from ticketmill.plans.shared_sql import (
    PRIORITY_LABEL,
    PRIORITY_COUNTS,
    PRIORITY_RANK,
    REQUESTED_CLOSED,
    REQUESTED_OPENED,
    REQUESTED_RAISED,
    loaded_incidents,
    loaded_raised,
    try_parse_iso_date,
)

_DEPARTMENT = "coalesce(department_name, 'No Department Specified')"
_CAUSE = "coalesce(inc_type, 'No Cause Specified')"


def divide_half_up(numerator: str, denominator: str, decimal_places: int) -> str:
    """Build SQL that divides integers, rounding half away from zero without floating-point error."""
    scale = 10**decimal_places
    return (
        f"(sign({numerator}) * ((2 * {scale} * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)))"
        f"::DOUBLE / {scale}"
    )


def _mean_hours(condition: str = "true") -> str:
    return divide_half_up(
        f"sum(time_to_resolution) FILTER ({condition})",
        f"count(time_to_resolution) FILTER ({condition})",
        2,
    )


def _series(dimension: str) -> str:
    return f"""
        SELECT request_id, bucket_date, strftime(bucket_date, '%d-%m-%Y') AS clean_date,
            {dimension} AS name, count(DISTINCT incident_code) AS total_incidents, {PRIORITY_COUNTS},
            row_number() OVER (
                PARTITION BY request_id ORDER BY bucket_date NULLS FIRST, name NULLS FIRST
            )::INTEGER AS sort_order
        FROM {REQUESTED_OPENED} GROUP BY request_id, bucket_date, name"""


def _totals(dimension: str) -> str:
    return f"""
        SELECT request_id, {dimension} AS name, count(DISTINCT incident_code) AS total_incidents,
            {PRIORITY_COUNTS},
            row_number() OVER (
                PARTITION BY request_id ORDER BY total_incidents DESC, name)::INTEGER AS sort_order
        FROM {REQUESTED_OPENED} WHERE name IS NOT NULL GROUP BY request_id, name"""


def _pivot(dimension: str) -> str:
    return f"""
        WITH cells AS ({_series(dimension)})
        SELECT n.request_id, n.name,
            list(b.clean_date ORDER BY b.bucket_date NULLS FIRST) AS clean_date,
            list(coalesce(c.total_incidents, 0) ORDER BY b.bucket_date NULLS FIRST) AS counts
        FROM (SELECT DISTINCT request_id, name FROM cells) n
        JOIN (SELECT DISTINCT request_id, bucket_date, clean_date FROM cells) b USING (request_id)
        LEFT JOIN cells c ON c.request_id = n.request_id AND c.name = n.name
            AND c.bucket_date IS NOT DISTINCT FROM b.bucket_date
        GROUP BY n.request_id, n.name"""


RAISED_TOTALS = f"""
    SELECT request_id, unnest([1, 2, 3, 4, 5]) AS sort_order,
        unnest(['total_raised', 'P1_raised', 'P2_raised', 'P3_raised', 'P4_raised']) AS key,
        unnest([sum(total_raised), sum(p1_raised), sum(p2_raised), sum(p3_raised), sum(p4_raised)])
            ::BIGINT AS value
    FROM dashboard_requests LEFT JOIN {REQUESTED_RAISED} USING (request_id) GROUP BY request_id"""

RAISED_SERIES = f"""
    SELECT request_id, bucket_date, strftime(bucket_date, '%d-%m-%Y') AS clean_date,
        sum(p1_raised)::BIGINT AS p1_raised, sum(p2_raised)::BIGINT AS p2_raised,
        sum(p3_raised)::BIGINT AS p3_raised, sum(p4_raised)::BIGINT AS p4_raised,
        row_number() OVER (
            PARTITION BY request_id ORDER BY bucket_date NULLS FIRST)::INTEGER AS sort_order
    FROM {REQUESTED_RAISED} GROUP BY request_id, bucket_date"""

MTTR_BY_PRIORITY = f"""
    SELECT request_id, priority, {PRIORITY_LABEL} AS priority_label, {PRIORITY_RANK} AS priority_rank,
        CASE sla_met WHEN true THEN 'SLA met' WHEN false THEN 'SLA not met' END AS sla_indicator,
        coalesce({_mean_hours()}, 0) AS mttr
    FROM {REQUESTED_CLOSED} GROUP BY request_id, priority, sla_met"""

MTTR_MATRIX = f"""
    SELECT r.request_id, priority_label, sort_order, {_mean_hours("sla_met")} AS sla_met_vals,
        coalesce({_mean_hours("NOT sla_met")}, if(sort_order = 1, 0, NULL)) AS sla_not_met_vals
    FROM (
        SELECT request_id, unnest(['Critical', 'High', 'Medium', 'Low']) AS priority_label,
            unnest([1, 2, 3, 4]) AS sort_order
        FROM dashboard_requests) r
    LEFT JOIN {REQUESTED_CLOSED} c ON c.request_id = r.request_id AND {PRIORITY_RANK} = sort_order
    GROUP BY r.request_id, priority_label, sort_order"""

SLA_COMPLIANCE = f"""
    SELECT request_id, priority, {PRIORITY_LABEL} AS priority_label, total_incidents,
        {divide_half_up("100 * nullif(met, 0)", "total_incidents", 4)} AS sla_met_vals,
        {divide_half_up("100 * breached", "total_incidents", 4)} AS sla_not_met_vals,
        row_number() OVER (
            PARTITION BY request_id ORDER BY total_incidents, {PRIORITY_RANK}, priority
        )::INTEGER AS sort_order
    FROM (
        SELECT request_id, priority, count(DISTINCT incident_code) AS total_incidents,
            count(*) FILTER (sla_met) AS met, count(*) FILTER (NOT sla_met) AS breached
        FROM {REQUESTED_CLOSED} GROUP BY ALL)"""

DEPARTMENT_SERIES = _series(_DEPARTMENT)
DEPARTMENT_PIVOT = _pivot(_DEPARTMENT)
DEPARTMENT_TOTALS = _totals(_DEPARTMENT)
CAUSE_SERIES = _series("inc_type")
CAUSE_PIVOT = _pivot(_CAUSE)
CAUSE_TOTALS = _totals("inc_type")


def _list_subquery(chart: str, value_expr: str, order_by: str = "sort_order") -> str:
    return f"""(
        SELECT coalesce(list({value_expr} ORDER BY {order_by}), []) FROM {chart}
        WHERE request_id = r.request_id)"""


def _struct_of_lists(chart: str, *fields: str, **aliases: str) -> str:
    columns = aliases | {name: name for name in fields}
    return (
        "{"
        + ", ".join(
            f"{name}: {_list_subquery(chart, c)}" for name, c in columns.items()
        )
        + "}"
    )


def _trend_struct(chart: str) -> str:
    return f"""{{
        clean_date: coalesce({_list_subquery(chart, "clean_date", "name")}[1], []),
        series: {_list_subquery(chart, "struct_pack(name, counts)", "name")}}}"""


_TOTALS_STRUCT = (
    "struct_pack(name, total_incidents, p1_raised, p2_raised, p3_raised, p4_raised)"
)
_SLA_OUTCOME_COLUMNS = ("sla_met_vals", "sla_not_met_vals")

DASHBOARD_PAYLOAD = f"""
    WITH headline AS ({RAISED_TOTALS}), series AS ({RAISED_SERIES}),
        matrix AS ({MTTR_MATRIX}), compliance AS ({SLA_COMPLIANCE}),
        department_lines AS ({DEPARTMENT_PIVOT}), department_ranking AS ({DEPARTMENT_TOTALS}),
        cause_lines AS ({CAUSE_PIVOT}), cause_ranking AS ({CAUSE_TOTALS})
    SELECT request_id,
        {_list_subquery("headline", "struct_pack(key, value)")} AS summary_data,
        {_struct_of_lists("series", "clean_date", "p1_raised", "p2_raised", "p3_raised", "p4_raised")}
            AS raised_ts_prio,
        {_struct_of_lists("matrix", *_SLA_OUTCOME_COLUMNS, labels="priority_label")} AS mttr_data,
        {_struct_of_lists("compliance", *_SLA_OUTCOME_COLUMNS, priority="priority_label")} AS mttr_perc,
        {_trend_struct("department_lines")} AS department_raised_ts,
        {_list_subquery("department_ranking", _TOTALS_STRUCT)} AS department_raised_total,
        {_trend_struct("cause_lines")} AS cause_raised_ts,
        {_list_subquery("cause_ranking", _TOTALS_STRUCT)} AS cause_raised_total
    FROM dashboard_requests r"""

DASHBOARD_FROM_DATABASE = DASHBOARD_PAYLOAD

DASHBOARD_AFTER_LOAD = f"""
    WITH loaded_incidents AS ({loaded_incidents()}), loaded_raised AS ({loaded_raised()})
    SELECT * FROM ({DASHBOARD_PAYLOAD.replace("stored_", "loaded_")})"""


def _period_metrics(prefix: str, start_month: str, end_month: str) -> str:
    def build_subquery(table: str, month_column: str, measure: str) -> str:
        return f"""(
            SELECT {measure} FROM {table}
            WHERE list_contains(customer_group, customer_company_group)
                AND year({month_column}) * 12 + month({month_column}) BETWEEN {start_month} AND {end_month})"""

    raised = ("stored_raised", "month_year")
    closed = (
        "(FROM stored_incidents WHERE backlog_indicator = 'closed')",
        "month_year_closed",
    )
    return f"""
        {build_subquery(*raised, "coalesce(sum(total_raised), 0)::BIGINT")} AS {prefix}total_raised,
        {build_subquery(*closed, "count(*)")} AS {prefix}closed_incidents,
        {build_subquery(*closed, "100 * avg((sla_met IS TRUE)::INTEGER)")} AS {prefix}met_pct,
        {build_subquery(*closed, "avg(time_to_resolution)")} AS {prefix}mttr"""


PERIOD_COMPARISON = f"""
    SELECT request_id, {_period_metrics("", "first_no", "last_no")},
        {_period_metrics("previous_", "2 * first_no - last_no - 1", "first_no - 1")}
    FROM (
        SELECT *, {try_parse_iso_date("start_date")} AS starts, {try_parse_iso_date("end_date")} AS ends,
            year(starts) * 12 + month(starts) + (day(starts) > 1)::INTEGER AS first_no,
            year(ends) * 12 + month(ends) AS last_no
        FROM dashboard_requests)"""
