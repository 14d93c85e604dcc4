"""Generate a small dataset with a high concentration of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from short lists
to produce duplicate keys, tied upload times, adjacent intervals and durations exactly on
thresholds. The data is skewed: one incident code and one customer group each account for about a
third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.builders import (
    code,
    make_file_row,
    holidays,
    make_opening_periods,
    make_report_sheets,
    make_workbook,
)

_CUSTOMER_GROUPS = ["GRUPO ALVORETH"] * 3 + [
    "O'DRAVEK HANDLING",
    "b",
    "B",
    "B ",
    "",
    None,
]
_SLA_LIMIT_HOURS = {"Crítica": 4, "Alta": 8, "Media": 120, "Baja": 360}
_PRIORITIES = [*_SLA_LIMIT_HOURS] * 5 + ["Urgente", "alta", "Cri\u0301tica", None]
_CAUSES = [
    "Red",
    "red",
    "B.D.",
    "No Cause Specified",
    "clean_date",
    "\uff21",
    "😀",
    "",
    None,
]
_DEPARTMENT_NAMES = [
    "IT",
    "it",
    "R.H.",
    "No Department Specified",
    ' a,"b"\\\n',
    "",
    None,
]
_DEPARTMENT_CELLS = [
    "Sys (OPS)",
    "Pay (101)",
    "X (GONE)",
    "X (LAW)",
    "Y (LAW)",
    "Sys(OPS)",
]
_DEPARTMENT_CELLS += ["A (N) (OPS)", "Plain", "X ( OPS )", " (", "", None]
_SITES = ["Office", "Night", "Always", "office", "Unsound", "Unlisted", None, "Office"]
_INVALID_TIMESTAMPS = [
    "31/02/2022 10:00",
    "05/03/22 09:07",
    "05/03/2022 09:07:30",
    "05/03/2022 24:00",
]
_INVALID_TIMESTAMPS += [
    "2022-03-05 09:07",
    "05/03/2022 09:07 ",
    "1/1/0000 0:0",
    "05/03/2022",
    "",
    None,
]
_UPLOADS = [
    ("desk/a.xlsx", datetime(2022, 3, 27, 2, 30)),
    ("desk/b.xlsx", datetime(2022, 3, 27, 2, 30)),
    ("desk/B.xlsx", datetime(2022, 3, 27, 3, 10)),
    ("desk/a.xlsx", datetime(2022, 4, 5, 0, 0, 0, 1)),
    ("desk/c.xlsx", datetime(2022, 4, 5)),
    ("d.xlsx", datetime(2022, 10, 30, 2, 30)),
]
# Timestamps just before year, month, four-week block and daylight saving time boundaries.
_BASE_TIMESTAMPS = [
    datetime(2020, 12, 31, 23),
    datetime(2021, 12, 31, 23),
    datetime(2022, 1, 19, 23),
    datetime(2022, 2, 2, 23),
    datetime(2022, 2, 28, 23),
    datetime(2022, 3, 27, 1, 30),
    datetime(2022, 3, 31, 23),
]
_OFFSET_MINUTES = [
    0,
    0,
    1,
    30,
    31,
    60,
    61,
    90,
    120,
    1200,
    7 * 1440,
    7 * 1440 + 1,
    7 * 1440 + 61,
]
_DURATION_MINUTES = [
    -1500,
    -30,
    0,
    1,
    30,
    60,
    240,
    299,
    300,
    480,
    540,
    7200,
    7260,
    21660,
    100_000,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    reports = _generate_reports(rng)
    return {
        **{
            f"{kind}_sheet": _sheet(rng, kind)
            for kind in ("closed", "backlog", "raised")
        },
        "sheet_grids": [row for report in reports for row in _build_grid_rows(*report)],
        "workbook_files": _files(reports),
        "stored_incidents": [
            _generate_stored_incident(rng, number) for number in range(100, 400)
        ],
        "stored_raised": _generate_stored_raised(rng),
        "org_map": _build_org_map(),
        "calendar_table": _generate_calendar(rng),
        "dashboard_requests": _generate_requests(rng),
        "site_hours": _build_site_hours(),
        "site_holidays": _build_site_holidays(),
    }


def _random_creation_time(rng: random.Random) -> datetime:
    return rng.choice(_BASE_TIMESTAMPS) + timedelta(minutes=rng.choice(_OFFSET_MINUTES))


def _random_timestamp_string(rng: random.Random, ts: datetime) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_INVALID_TIMESTAMPS)
    loose_format = f"{ts.day:2}/{ts.month}/{ts.year}\t {ts.hour}:{ts.minute}"
    return rng.choice([ts.strftime("%d/%m/%Y %H:%M"), loose_format])


def _generate_ticket(rng: random.Random, kind: str) -> dict:
    number = rng.randrange(500 if kind == "raised" else 250)
    related_code = code(max(number + rng.choice([-1, -1, -1, -2, 0, 1]), 0))
    created = _random_creation_time(rng)
    resolved = _random_timestamp_string(
        rng, created + timedelta(minutes=rng.choice(_DURATION_MINUTES))
    )
    malformed_codes = [code(number).lower(), code(number) + " ", None]
    return {
        "sheet_kind": kind,
        "incident_code": rng.choice(
            [code(number)] * 17 + [code(7)] * 10 + malformed_codes
        ),
        "customer_company_group": rng.choice(_CUSTOMER_GROUPS),
        "creation_tstamp": _random_timestamp_string(rng, created),
        "resolution_tstamp": (
            resolved if kind == "closed" or rng.random() < 0.2 else None
        ),
        "priority": rng.choice(_PRIORITIES),
        "urgency": "high",
        "inc_type": rng.choice(_CAUSES),
        "inc_element": rng.choice(["APP", "APP", "APP", "app", "", None]),
        "tower_group": rng.choice(["T", None]),
        "domain_group": rng.choice(["D", "d", None]),
        "support_group": rng.choice(["North", "South", None]),
        "client_loc": _SITES[number % len(_SITES)],
        "client_dept": rng.choice(_DEPARTMENT_CELLS),
        "last_mod_date": rng.choice(
            ["1/2/2022", " 1/02/2023", " 11/2/2022", "1/2/2022 ", None]
        ),
        "incident_description": rng.choice(
            [f"see x{related_code}", f"{related_code}1", *["broken", None] * 12]
        ),
        "resolution_description": rng.choice(
            [
                f"DUPLICADO de {related_code}.",
                f"duplicado de {related_code}0, Duplicado de {code(number + 1)}",
            ]
            + [f"duplicado de {related_code.lower()}", None]
            if kind == "closed"
            else [None]
        ),
    }


def _sheet(rng: random.Random, kind: str) -> list[dict]:
    tickets = [
        _generate_ticket(rng, kind) for _ in range(900 if kind == "raised" else 400)
    ]
    return [
        cells
        | dict(zip(("file_path", "modified_at"), rng.choice(_UPLOADS)), row_no=row_no)
        for row_no, cells in enumerate(tickets + rng.sample(tickets, 150))
    ]


def _generate_reports(rng: random.Random) -> list[tuple[str, datetime, dict]]:
    reports = []
    for report_no in range(16):
        tickets = [
            _generate_ticket(rng, rng.choice(["closed", "backlog", "raised"]))
            for _ in range(30)
        ]
        sheets = make_report_sheets(
            tickets if report_no else [], banner_rows=report_no % 6
        )
        sheet_name = rng.choice(list(sheets))
        match report_no:
            case 1:
                sheets[sheet_name.title()] = sheets.pop(sheet_name)
            case 2:
                sheets[sheet_name] = [row[:3] for row in sheets[sheet_name]]
            case 3:
                sheets[sheet_name] = [row[:-1] for row in sheets[sheet_name]]
            case 4:
                sheets[sheet_name][0] += [None] * 20 + ["a note in the margin"]
            case 5:
                sheets["Notes"] = [["a", "b", "c", "d"], ["e"]]
            case 6:
                sheets[sheet_name] += [[], ["End of report"]]
        reports.append(
            (
                f"desk {report_no % 3}/[{report_no}].xlsx",
                rng.choice(_UPLOADS)[1],
                sheets,
            )
        )
    return reports


def _build_grid_rows(path: str, modified_at: datetime, sheets: dict) -> list[dict]:
    return [
        {
            "file_path": path,
            "modified_at": modified_at,
            "sheet_name": sheet_name,
            "row_no": row_no,
            "cells": row,
        }
        for sheet_name, rows in sheets.items()
        for row_no, row in enumerate(rows, 1)
    ]


def _files(reports: list) -> list[dict]:
    files = [
        make_file_row(
            path, make_workbook(sheets, shared=bool(report_no % 2)), modified_at
        )
        for report_no, (path, modified_at, sheets) in enumerate(reports)
    ]
    valid_bytes = files[-1]["file_bytes"]
    return files + [
        make_file_row("empty.xlsx", b""),
        make_file_row("desk 0/empty.csv", b""),
        make_file_row("desk 0/cut.xlsx", valid_bytes[: len(valid_bytes) // 2]),
        make_file_row("desk 1/copy.XLSX", valid_bytes),
        make_file_row("desk 1/copy.xlsx.bak", valid_bytes, datetime(2023, 1, 1)),
    ]


def _generate_stored_incident(rng: random.Random, number: int) -> dict:
    created = _random_creation_time(rng)
    minutes = rng.choice(_DURATION_MINUTES)
    resolved = created + timedelta(minutes=minutes)
    priority = rng.choice(["Crítica", *_SLA_LIMIT_HOURS])
    resolution_fields = {
        "month_year_closed": resolved.date().replace(day=1),
        "resolution_tstamp": resolved,
        "time_to_resolution": minutes // 60,
        "sla_met": minutes // 60 <= _SLA_LIMIT_HOURS[priority],
    }
    is_open = rng.random() < 0.2
    return {
        "incident_code": code(number),
        "clean_date": created.date(),
        "month_year_opened": created.date().replace(day=1),
        "customer_company_group": rng.choice(_CUSTOMER_GROUPS),
        "department_name": rng.choice(_DEPARTMENT_NAMES),
        "department_code": rng.choice(["OPS", "101", "GONE", "LAW", "", None]),
        "department_desc": rng.choice(_DEPARTMENT_NAMES),
        "creation_tstamp": created,
        "priority": priority,
        "inc_type": rng.choice(_CAUSES),
        "sla_threshold": _SLA_LIMIT_HOURS[priority],
        "backlog_indicator": (
            "backlog" if rng.random() < (0.8 if is_open else 0.1) else "closed"
        ),
        **{
            name: value
            for name, value in resolution_fields.items()
            if not is_open and rng.random() > 0.05
        },
    }


def _generate_stored_raised(rng: random.Random) -> list[dict]:
    days = [date(2021, 12, 1) + timedelta(days=n) for n in range(130)]
    return [
        {
            "month_year": day.replace(day=1),
            "clean_date": day,
            "customer_company_group": group,
            "total_raised": rng.choice([0, 1, 2, 3, 3, 3, 3, 3, 4, 30]),
            **{f"p{rank}_raised": rng.randrange(3) for rank in (1, 2, 3, 4)},
        }
        for group, density in {
            "GRUPO ALVORETH": 0.95,
            "B": 0.3,
            "B ": 0.03,
            "": 0.1,
        }.items()
        for day in days
        if rng.random() < density
    ]


def _build_org_map() -> list[dict]:
    entries = [("OPS", "Old"), ("101", "R.H."), ("GONE", "Gone"), (None, "Nobody")]
    entries += [("OPS", "IT"), ("GONE", None), ("OPS ", "Padded")]
    return [
        {
            "row_no": row_no,
            "departamento_codigo": dept_code,
            "ruta_departamentos_desc_2": name,
        }
        for row_no, (dept_code, name) in enumerate(entries, 2)
    ]


def _generate_calendar(rng: random.Random) -> list[dict]:
    days = [date(2021, 1, 1) + timedelta(days=n) for n in range(460)]
    return [
        {
            "cal_date": day,
            "week_date": (
                day - timedelta(days=day.weekday()) if rng.random() > 0.05 else None
            ),
            "month_date": day.replace(day=1),
        }
        for day in days
        if rng.random() > 0.1
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    start_dates = ["2020-01-01", "2022-01-01", "2022-01-15", "2022-03-01"] * 3 + [
        "2022-1-1",
        None,
    ]
    end_dates = ["2022-03-01", "2022-02-10", "9999-12-31"] * 4 + [
        "2022-02-30",
        "2022-03-01 00:00",
    ]
    return [
        {
            "request_id": request_id,
            "start_date": rng.choice(start_dates),
            "end_date": rng.choice(end_dates),
            "customer_group": (
                rng.choices(_CUSTOMER_GROUPS, k=request_id % 5) if request_id else None
            ),
            "granularity": rng.choice(["day", "week", "month", "Month", None]),
        }
        for request_id in range(40)
    ]


def _build_site_hours() -> list[dict]:
    office_hours = [
        (480, 780),
        (480, 780),
        (500, 510),
        (700, 840),
        (900, 1140),
        (1140, 1141),
    ]
    invalid_periods = [
        (0, 0, 60),
        (8, 0, 60),
        (None, 0, 60),
        (1, 60, 60),
        (1, 90, 60),
        (1, -1, 60),
    ]
    invalid_periods += [(1, 0, 1441), (1, None, 60), (1, 0, None)]
    return make_opening_periods(
        *(
            ("Office", day, *interval)
            for day in range(1, 6)
            for interval in office_hours
        ),
        *(
            ("Night", day, *interval)
            for day in (1, 4, 7)
            for interval in ((0, 30), (1381, 1440))
        ),
        *(("Always", day, 0, 1440) for day in range(1, 8)),
        *(
            (site, *period)
            for site in ("Office", "Unsound")
            for period in invalid_periods
        ),
        (None, 1, 0, 60),
    )


def _build_site_holidays() -> list[dict]:
    return holidays(
        *((site, date(2022, 1, 1)) for site in (None, None, "Always", "Unsound")),
        *(("Office", date(2022, 1, 20) + timedelta(days=n)) for n in range(14)),
        ("Night", date(2022, 3, 31)),
        (None, date(2022, 3, 27)),
        ("Office ", date(2022, 3, 1)),
        ("Office", None),
    )
