"""Test site calendars against brute force and reports against hand-computed values.

All sites are synthetic.
"""

import bisect
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    JANUARY,
    MONDAY,
    make_dataframe,
    holidays,
    make_opening_periods,
    make_upload_metadata,
    ticket,
)
from tests.comparison import collect_sorted_tuples
from ticketmill.operators import joins, site_clocks
from ticketmill.schemas import LONG, SITE_HOLIDAYS, SITE_HOURS, TEXT, TIMESTAMP, schema

# Open Monday to Friday from 9:00 to 17:00, with a holiday on Monday, 10 January.
OFFICE_TABLES = {
    "site_hours": make_opening_periods(
        *(("Office", day, 540, 1020) for day in range(1, 6))
    ),
    "site_holidays": holidays((None, date(2022, 1, 10))),
}


def make_office_ticket(code, kind, created, **cells):
    return ticket(
        code, kind, **{"client_loc": "Office", "creation_tstamp": created} | cells
    )


@pytest.mark.parametrize(
    ("monday", "lookup_limit"),
    [(datetime(2022, 3, 14), 2**20), (datetime(1969, 12, 15), -1)],
)
def test_business_minutes_match_brute_force(spark, monkeypatch, monday, lookup_limit):
    monkeypatch.setattr(joins, "LOOKUP_LIMIT_BYTES", lookup_limit)
    rng, sites = random.Random(monday.year), "abcde"
    hours = [
        (site, rng.randint(1, 7), *sorted(rng.sample(range(0, 1441, 240), 2)))
        for site, count in zip(sites, (1, 3, 8, 20, 200))
        for _ in range(count)
    ]
    closures = [(rng.choice([*sites, None]), rng.randrange(28)) for _ in range(30)]

    def to_timestamp(minute):
        return monday + timedelta(minutes=minute)

    cases, expected = [], []
    for site in sites:
        days = [
            day for day in range(140) if not {(site, day), (None, day)} & set(closures)
        ]
        periods = [
            (day, *row[2:])
            for day in days
            for row in hours
            if row[:2] == (site, day % 7 + 1)
        ]
        open_minutes = sorted(
            {day * 1440 + n for day, *period in periods for n in range(*period)}
        )
        for _ in range(300):
            start, end, minutes_to_add = (
                240 * rng.randint(1, max_steps) + rng.randint(-1, 1)
                for max_steps in (168, 168, 12)
            )
            start_idx = bisect.bisect_left(open_minutes, start)
            end_idx = bisect.bisect_left(open_minutes, end)
            deadline = to_timestamp(open_minutes[start_idx + minutes_to_add - 1] + 1)
            expected.append(
                (
                    len(cases),
                    end_idx - start_idx,
                    deadline,
                    open_minutes[start_idx] - start,
                )
            )
            cases.append(
                (
                    len(cases),
                    site,
                    to_timestamp(start),
                    to_timestamp(end),
                    minutes_to_add,
                )
            )

    case_schema = schema(
        number=LONG, client_loc=TEXT, start=TIMESTAMP, end=TIMESTAMP, more=LONG
    )
    calendars = site_clocks.build_site_calendars(
        make_dataframe(spark, make_opening_periods(*hours), SITE_HOURS),
        make_dataframe(
            spark,
            holidays(*((site, to_timestamp(n * 1440).date()) for site, n in closures)),
            SITE_HOLIDAYS,
        ),
    )
    cases_df = make_dataframe(
        spark, [dict(zip(case_schema.names, case)) for case in cases], case_schema
    )
    actual_df = site_clocks.with_site_calendar(cases_df, calendars).select(
        "number",
        site_clocks.business_minutes_between("start", "end").alias("minutes"),
        site_clocks.add_business_minutes("start", col("more")).alias("deadline"),
        site_clocks.minutes_until_open("start").alias("wait"),
    )
    assert collect_sorted_tuples(actual_df) == expected


def test_long_weekend_pauses_sla_only_for_sites_with_opening_hours(run):
    friday_args = "closed", "07/01/2022 15:00"
    rows = [
        make_office_ticket(
            "8 h 59 min", *friday_args, resolution_tstamp="11/01/2022 15:59"
        ),
        make_office_ticket("9 h", *friday_args, resolution_tstamp="11/01/2022 16:00"),
        make_office_ticket(
            "elsewhere",
            *friday_args,
            resolution_tstamp="11/01/2022 15:59",
            client_loc=None,
        ),
        make_office_ticket("no resolution", *friday_args, resolution_tstamp=None),
    ]
    assert run("site_compliance", closed_sheet=rows, **OFFICE_TABLES) == [
        (None, False, JANUARY, "Alta", 1, 0, 96, 0, 96, 0),
        ("Office", True, JANUARY, "Alta", 2, 0, 96.5, 50, 8.5, 1),
    ]


def test_deadline_rolls_over_to_next_opening_only_after_closing_time(run):
    def january_timestamp(day, hour, minute=0):
        return MONDAY.replace(day=day, hour=hour, minute=minute)

    overrides = {"modified_at": january_timestamp(9, 12), "priority": "Crítica"}
    tables = {
        "backlog_sheet": [
            make_office_ticket(code, "backlog", f"07/01/2022 12:0{n}", **overrides)
            for n, code in enumerate(("I0", "I1", "closed since"))
        ],
        "closed_sheet": [ticket("closed since", **make_upload_metadata(2))],
    }
    assert [
        (row[0], *row[-3:]) for row in run("site_deadlines", **tables, **OFFICE_TABLES)
    ] == [
        ("I0", january_timestamp(7, 17), january_timestamp(7, 17), 0),
        ("I1", january_timestamp(7, 17, 1), january_timestamp(11, 9, 1), 1),
    ]


def test_opening_time_is_inclusive_and_closing_time_is_exclusive(run):
    times = (
        "7/1/2022 9:00",
        "7/1/2022 16:59",
        "7/1/2022 17:00",
        "10/1/2022 9:00",
        "never",
    )
    rows = [make_office_ticket(f"I{n}", "raised", time) for n, time in enumerate(times)]
    rows.append(
        make_office_ticket(
            "I3", "raised", times[3], priority="Crítica", **make_upload_metadata(3)
        )
    )
    assert run("out_of_hours_demand", raised_sheet=rows, **OFFICE_TABLES) == [
        ("Office", True, JANUARY, 4, 2, 1, 1, (88 + 24) * 60 / 2, 88 * 60)
    ]
