"""Test service reports on synthetic tickets against hand-computed values."""

from datetime import date, datetime

from tests.builders import make_dataframe, ticket
from tests.comparison import collect_sorted_tuples
from ticketmill.operators import handling, reports
from ticketmill.operators.comparison import period_comparison
from ticketmill.schemas import INCIDENTS, RAISED_ROLLUP, REQUESTS


def make_reported_ticket(month, code, kind, **cells):
    return ticket(code, kind, modified_at=datetime(2022, month, 1), **cells)


def test_handoff_is_detected_across_report_with_null_team(spark):
    rows = [
        make_reported_ticket(2, "I1", "backlog", support_group="Desk"),
        make_reported_ticket(3, "I1", "backlog"),
        make_reported_ticket(4, "I1", "backlog", support_group="Network"),
        make_reported_ticket(5, "I1", "closed", support_group="Desk"),
        make_reported_ticket(2, "I2", "closed", support_group="Desk"),
        make_reported_ticket(3, "I2", "backlog", support_group="Network"),
    ]
    assert collect_sorted_tuples(
        handling.team_handoffs(make_dataframe(spark, rows))
    ) == [
        ("Desk", "Network", 2, 1, 1, 100.0),
        ("Network", "Desk", 1, 1, 1, 100.0),
    ]


def test_priority_change_can_flip_sla_outcome_in_both_directions(spark):
    resolved_next_day = {"resolution_tstamp": "04/01/2022 08:00"}
    rows = [
        make_reported_ticket(2, "lowered", "backlog", priority="Alta"),
        make_reported_ticket(
            3, "lowered", "closed", priority="Baja", **resolved_next_day
        ),
        make_reported_ticket(2, "still open", "backlog", priority="Alta"),
        make_reported_ticket(3, "still open", "backlog", priority="Baja"),
        make_reported_ticket(2, "raised", "backlog", priority="Media"),
        make_reported_ticket(
            3, "raised", "closed", priority="Alta", **resolved_next_day
        ),
        make_reported_ticket(3, "unchanged", "closed", **resolved_next_day),
    ]
    changes_df = handling.priority_changes(
        make_dataframe(spark, rows), make_dataframe(spark, [], INCIDENTS)
    )
    assert collect_sorted_tuples(changes_df) == [
        ("Alta", "Baja", 2, 1, 1, 0),
        ("Media", "Alta", 1, 1, 0, 1),
    ]


def test_previous_period_has_same_month_count_as_request(spark):
    rollup = [
        {
            "month_year": date(2022, n, 1),
            "customer_company_group": "A",
            "total_raised": 10**n,
        }
        for n in range(1, 6)
    ]
    start_dates = ["2022-04-01", "2022-04-02", "2022-05-02", "0001-01-01", "April"]
    requests = [
        {
            "request_id": n,
            "start_date": start,
            "end_date": "2022-05-20",
            "customer_group": ["A"],
        }
        for n, start in enumerate(start_dates)
    ]
    comparison_df = period_comparison(
        make_dataframe(spark, rollup, RAISED_ROLLUP),
        make_dataframe(spark, [], INCIDENTS),
        make_dataframe(spark, requests, REQUESTS),
    )
    assert collect_sorted_tuples(
        comparison_df, "request_id", "total_raised", "previous_total_raised"
    ) == [
        (0, 110_000, 1_100),
        (1, 100_000, 10_000),
        (2, 0, 0),
        (3, 111_110, 0),
        (4, 0, 0),
    ]
