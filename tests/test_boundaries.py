"""Report boundary conditions, tested on synthetic tickets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from tests.builders import MONDAY, make_upload_metadata, stored, ticket


def make_weekly_request():
    bounds = {"start_date": "2022-01-01", "end_date": "2022-01-01"}
    return [
        {"request_id": 1, "customer_group": ["A", "A"], "granularity": "week", **bounds}
    ]


def minute(offset):
    return MONDAY + timedelta(minutes=offset)


def make_raised_tickets(*minute_offsets):
    return [
        ticket(
            f"I{n}",
            "raised",
            inc_element="APP",
            creation_tstamp=f"{minute(m):%d/%m/%Y %H:%M}",
        )
        for n, m in enumerate(minute_offsets)
    ]


def test_mttr_rounds_half_away_from_zero_and_defaults_to_zero(run):
    rows = [
        stored(f"I{n}", time_to_resolution=-(n == 0), sla_met=True) for n in range(8)
    ]
    rows += [stored("open"), stored("late", backlog_indicator="backlog", sla_met=False)]
    assert run(
        "mttr_by_priority",
        stored_incidents=rows,
        dashboard_requests=make_weekly_request(),
    ) == [
        (1, "Alta", "High", 2, None, 0),
        (1, "Alta", "High", 2, "SLA met", -0.13),
    ]


def test_series_bucket_by_calendar_table_and_fill_null_department_but_not_cause(run):
    tables = {
        "stored_incidents": [
            stored(
                "listed",
                department_name="IT",
                inc_type="IT",
                backlog_indicator="backlog",
            ),
            stored("unlisted", datetime(2022, 1, 31), priority="Baja"),
            stored("too late", datetime(2022, 2, 1)),
        ],
        "calendar_table": [{"cal_date": MONDAY.date(), "week_date": date(2022, 1, 2)}],
        "dashboard_requests": make_weekly_request(),
    }
    for chart, null_label in (
        ("department", "No Department Specified"),
        ("cause", None),
    ):
        assert run(f"{chart}_series", **tables) == [
            (1, None, None, null_label, 1, 0, 0, 0, 1, 1),
            (1, date(2022, 1, 2), "02-01-2022", "IT", 1, 0, 1, 0, 0, 2),
        ]


def test_incident_storms_allow_gaps_of_at_most_thirty_minutes(run):
    storms = run("incident_storms", raised_sheet=make_raised_tickets(0, 0, 30, 61, 62))
    assert storms == [("A", "APP", minute(0), minute(30), 3, 0, "I0")]


def test_recurrence_counts_strictly_earlier_incidents_within_one_week(run):
    assert run(
        "recurring_incidents", raised_sheet=make_raised_tickets(0, 0, 10080, 10081)
    ) == [
        ("I2", "A", "APP", minute(10080), 2, 10080),
        ("I3", "A", "APP", minute(10081), 1, 1),
    ]


def test_adjacent_outages_merge_without_counting_as_concurrent(run):
    rows = [
        stored(
            f"I{start}",
            minute(start),
            priority="Crítica",
            resolution_tstamp=minute(end),
        )
        for start, end in ((0, 10), (10, 20), (21, 30), (25, 26), (40, 40))
    ]
    assert run("critical_downtime", stored_incidents=rows) == [
        ("A", minute(0), minute(20), 20, 2, 1),
        ("A", minute(21), minute(30), 9, 2, 2),
    ]


def test_backlog_age_is_bucketed_by_whole_hours(run):
    rows = [
        stored(
            f"{age}",
            datetime(2022, 4, 1) - timedelta(hours=age),
            backlog_indicator="backlog",
        )
        for age in (-1, 8.5, 9, 167.5, 168, 719.5, 720)
    ]
    assert run("backlog_aging", stored_incidents=rows) == [
        ("A", "Alta", 7, 5, 4, 2, 1, "720", 720)
    ]


def test_only_later_backlog_row_reverts_closure(run):
    backlog = [
        ticket(code, "backlog", **make_upload_metadata(3))
        for code in ("reverted", "same", "stored", "new")
    ]
    closed = [
        ticket("reverted", **make_upload_metadata(2)),
        ticket("same", **make_upload_metadata(3)),
    ]
    tables = {"backlog_sheet": backlog, "closed_sheet": closed}
    assert run("reverted_closures", stored_incidents=[stored("stored")], **tables) == [
        ("reverted", "3.xlsx", datetime(2022, 3, 1), datetime(2022, 2, 1)),
        ("stored", "3.xlsx", datetime(2022, 3, 1), None),
    ]


def test_restatement_is_reported_only_when_count_changes(run):
    rows = [
        ticket("I1", "raised", row_no=n, **make_upload_metadata(month))
        for n, month in enumerate((2, 3, 4, 4))
    ]
    assert run("raised_restatements", raised_sheet=rows) == [
        (MONDAY.date(), "A", "4.xlsx", datetime(2022, 4, 1), "3.xlsx", 1, 2)
    ]


@pytest.mark.parametrize("january_sent_in", [(2,), (2, 4)])
def test_reuploading_old_report_adds_no_handoff_or_priority_change(
    run, january_sent_in
):
    closure_fields = {
        "resolution_tstamp": "04/01/2022 08:00",
        "priority": "Baja",
        **make_upload_metadata(3),
    }
    tables = {
        "stored_incidents": [stored("I2", priority="Crítica")],
        "backlog_sheet": [
            ticket("I1", "backlog", support_group="desk", **make_upload_metadata(n))
            for n in january_sent_in
        ],
        "closed_sheet": [
            ticket("I1", support_group="network", **closure_fields),
            ticket("I2", **closure_fields),
            *(
                ticket(code, creation_tstamp="1/2/2022 0:00", **make_upload_metadata(3))
                for code in ("F1", "F2")
            ),
        ],
    }
    assert run("team_handoffs", **tables) == [("desk", "network", 1, 1, 1, 100)]
    assert run("priority_changes", **tables) == [
        ("Alta", "Baja", 1, 1, 1, 0),
        ("Crítica", "Baja", 1, 1, 1, 0),
    ]
