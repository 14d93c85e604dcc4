"""Dashboard response tests against hand-calculated values."""

import json

import pytest

from tests import builders
from tests.awkward import generate_edge_case_tables
from tests.builders import make_dataframe, ticket
from tests.comparison import connect_duckdb, records, collect_sorted_tuples
from tests.example_month import TICKETS
from ticketmill.jobs.dashboard import build_dashboard_response
from ticketmill.jobs.load import load_report_rows
from ticketmill.operators.requests import Request
from ticketmill.plans import dashboard, dashboard_sql, steps
from ticketmill.sources.warehouse import Warehouse

# Synthetic group name that would cause SQL injection if interpolated into a query.
SQL_INJECTION_PAYLOAD = "O'Hare\") OR 1=1; --"


@pytest.fixture(scope="module")
def respond(spark, departments, tmp_path_factory):
    injection_tickets = [
        ticket(f"H{n}", customer_company_group=SQL_INJECTION_PAYLOAD, inc_type=cause)
        for n, cause in enumerate(["a.b", "A.B", 'say "%s"\n', "clean_date"])
    ]
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("dashboard"))
    load_report_rows(
        make_dataframe(spark, TICKETS + injection_tickets), departments, warehouse
    )
    tables = warehouse.raised.read(), warehouse.incidents.read()
    return lambda *request: json.loads(build_dashboard_response(*tables, *request))


def ranked(name, total, *priority_counts):
    counts = {f"P{rank}_raised": count for rank, count in enumerate(priority_counts, 1)}
    return {"name": name, "total_incidents": total, **counts}


def test_response_contains_all_eight_results(respond):
    months = ["01-01-2022", "01-02-2022"]
    labels = ["Critical", "High", "Medium", "Low"]
    assert respond("2022-01-01", "2022-02-01", ["A", "B", "A"], "month") == {
        "summary_data": [
            {"key": "total_raised", "value": 10},
            {"key": "P1_raised", "value": 2},
            {"key": "P2_raised", "value": 3},
            {"key": "P3_raised", "value": 2},
            {"key": "P4_raised", "value": 3},
        ],
        "raised_TS_prio": {
            "clean_date": months,
            "P1_raised": [1, 1],
            "P2_raised": [2, 1],
            "P3_raised": [2, 0],
            "P4_raised": [0, 3],
        },
        "mttr_data": {
            "labels": labels,
            "SLA_met_vals": [4, 8, 48, 4.5],
            "SLA_not_met_vals": [0, 9, 144, 384],
        },
        "mttr_perc": {
            "priority": labels,
            "SLA_met_vals": [100, 50, 50, 66.6667],
            "SLA_not_met_vals": [0, 50, 50, 33.3333],
        },
        "department_raised_TS": {
            "clean_date": months,
            "Finance": [1, 1],
            "IT": [2, 3],
            "No Department Specified": [2, 1],
        },
        "department_raised_total": [
            ranked("IT", 5, 2, 2, 0, 1),
            ranked("No Department Specified", 3, 0, 0, 2, 1),
            ranked("Finance", 2, 0, 1, 0, 1),
        ],
        "cause_raised_TS": {
            "clean_date": months,
            "Failure": [3, 3],
            "Request": [2, 1],
            "No Cause Specified": [0, 1],
        },
        "cause_raised_total": [
            ranked("Failure", 6, 2, 2, 1, 1),
            ranked("Request", 3, 0, 1, 1, 1),
        ],
    }


def test_empty_weeks_are_omitted(respond):
    series = respond("2022-01-01", "2022-02-01", ["A", "B"], "week")["raised_TS_prio"]
    assert series["clean_date"] == ["03-01-2022", "10-01-2022", "31-01-2022"]
    assert series["P4_raised"] == [0, 0, 3]


def test_unknown_granularity_defaults_to_daily_in_date_order(respond):
    trend = respond("2022-01-01", "2022-02-01", ["A"], "year")["cause_raised_TS"]
    assert trend["clean_date"] == [
        "03-01-2022",
        "10-01-2022",
        "31-01-2022",
        "01-02-2022",
        "02-02-2022",
    ]


def test_date_range_filters_on_month_start(respond):
    response = respond("2022-01-15", "2022-02-01", ["A", "B"], "month")
    assert response["raised_TS_prio"]["clean_date"] == ["01-02-2022"]
    assert response["summary_data"][0]["value"] == 5


def test_missing_sla_outcomes_default_to_null_or_zero_per_chart(respond):
    response = respond("2022-01-01", "2022-02-01", ["B"], "month")
    assert response["mttr_perc"] == {
        "priority": ["High", "Low"],
        "SLA_met_vals": [None, 100],
        "SLA_not_met_vals": [100, 0],
    }
    assert response["mttr_data"]["SLA_met_vals"] == [None, None, None, -1]
    assert response["mttr_data"]["SLA_not_met_vals"] == [0, 9, None, None]


@pytest.mark.parametrize(
    ("start", "groups"),
    [
        ("2022-01-01", []),
        ("2022-01-01", ["a", None]),
        ("' OR ''='", ["A"]),
        (None, None),
    ],
)
def test_request_with_no_matches_returns_all_result_keys(respond, start, groups):
    response = respond(start, "2022-02-01", groups, None)
    assert len(response) == 8
    assert [entry["value"] for entry in response["summary_data"]] == [None] * 5
    assert response["mttr_data"]["SLA_not_met_vals"] == [0, None, None, None]
    assert response["cause_raised_TS"] == {"clean_date": []}
    assert response["department_raised_total"] == []


def test_request_values_and_series_names_are_treated_as_literals(respond):
    response = respond("2022-01-01", "2022-01-01", [SQL_INJECTION_PAYLOAD], "month")
    assert response["cause_raised_TS"] == {
        "clean_date": ["01-01-2022"],
        "a.b": [1],
        "A.B": [1],
        'say "%s"\n': [1],
    }
    assert len(response["cause_raised_total"]) == 4


def test_request_rejects_string_as_group_list():
    with pytest.raises(TypeError):
        Request("2022-01-01", "2022-01-01", "AB")


def to_frontend_format(value):
    """Rename a nested SQL result's fields for the frontend and flatten each series into its own key."""
    if isinstance(value, list):
        return [to_frontend_format(item) for item in value]
    if not isinstance(value, dict):
        return value
    if "series" in value:
        return {series["name"]: series["counts"] for series in value["series"]} | {
            "clean_date": value["clean_date"]
        }
    rename_map = {
        name: name.replace("sla_", "SLA_").replace("_ts", "_TS") for name in value
    }
    rename_map |= {name: name.capitalize() for name in value if name[1].isdigit()}
    return {rename_map[name]: to_frontend_format(item) for name, item in value.items()}


def expected_responses_from_sql(data_dir):
    with connect_duckdb(data_dir) as connection:
        rows = (
            connection.sql(dashboard_sql.DASHBOARD_PAYLOAD).to_arrow_table().to_pylist()
        )
    return {row.pop("request_id"): to_frontend_format(row) for row in rows}


def test_saved_request_payloads_match_reference_sql(spark, data_dir):
    payloads = {
        key: json.loads(text)
        for key, text in collect_sorted_tuples(steps.payload_json(spark, data_dir))
    }
    assert payloads == expected_responses_from_sql(data_dir)


def test_single_request_response_matches_saved_request(spark, tmp_path):
    saved_requests = records(dashboard.EXAMPLE_REQUEST.as_table(spark))
    data_dir = builders.write_tables(
        tmp_path,
        **generate_edge_case_tables(seed=2) | {"dashboard_requests": saved_requests},
    )
    sections = collect_sorted_tuples(dashboard.dashboard_response_json(spark, data_dir))

    assert {
        key: json.loads(body) for key, _, body in sections
    } == expected_responses_from_sql(data_dir)[0]
    for _, entry_count, body in sections:
        result = json.loads(body)
        arrays = result.values() if isinstance(result, dict) else [result]
        assert entry_count > 0 and {len(values) for values in arrays} == {entry_count}
