"""Test that the CSV export is lossless, using synthetic edge-case strings."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_sorted_tuples
from ticketmill.schemas import INCIDENTS
from ticketmill.sources.text_export import export_incidents, read_export

TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'a"b',
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\t",
    "a\\",
]
TEXTS += [
    '\\"',
    "\\N",
    "NULL",
    "null",
    "#note",
    "ñ😀",
    "\ufeffa",
    "a\x00b",
    "\uffff",
    "incident_code",
]


def make_incident(code, month=3, **overrides):
    created = datetime(2022, month, 27, 2, 30)
    dates = {"creation_tstamp": created, "month_year_opened": date(2022, month, 1)}
    return {"incident_code": code, **dates, **overrides}


def test_strings_round_trip_in_first_middle_and_last_columns(spark, tmp_path):
    rows = [
        make_incident(text, inc_type=text, backlog_indicator=text) for text in TEXTS
    ]
    export_incidents(make_dataframe(spark, rows, INCIDENTS), str(tmp_path))
    columns = ("incident_code", "inc_type", "backlog_indicator", "creation_tstamp")
    expected = [(text, text, text, "2022-03-27 02:30:00") for text in TEXTS]
    assert_same_rows(
        collect_sorted_tuples(read_export(spark, str(tmp_path)), *columns), expected
    )


def test_new_export_replaces_previous_export(spark, tmp_path):
    first_export_path = export_incidents(
        make_dataframe(
            spark, [make_incident("A", 1), make_incident("B", 2)], INCIDENTS
        ),
        str(tmp_path),
    )
    partitions = sorted(
        path.name for path in Path(first_export_path).iterdir() if path.is_dir()
    )
    assert partitions == ["opened_month=2022-01", "opened_month=2022-02"]

    export_incidents(
        make_dataframe(spark, [make_incident("C", 2)], INCIDENTS), str(tmp_path)
    )
    assert collect_sorted_tuples(
        read_export(spark, str(tmp_path)), "incident_code"
    ) == [("C",)]


def test_read_export_raises_without_complete_export(spark, tmp_path):
    (tmp_path / "00000000-export").mkdir()
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path))
