"""End-to-end CLI tests, from upload to dashboard response."""

import json
from datetime import datetime

import pytest

from tests.builders import make_report, write_upload
from tests.example_month import TICKETS
from ticketmill.cli import main
from ticketmill.plans.catalog import discover_queries
from ticketmill.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, session=spark):
        main([str(arg) for arg in args], session)
        return capsys.readouterr().out

    return run_cli


def test_adopt_registers_existing_tables(spark, run, awkward_dir, tmp_path):
    incidents_path, raised_path = (
        f"{awkward_dir}/stored_{name}.parquet" for name in ("incidents", "raised")
    )
    run(
        "adopt",
        "--incidents",
        incidents_path,
        "--raised",
        raised_path,
        "--warehouse",
        tmp_path,
    )
    assert Warehouse(spark, tmp_path).incidents.read().count() == 300


def test_check_writes_workbook_summaries(spark, run, map_file, tmp_path):
    path = write_upload(tmp_path / "a.xlsx", make_report(TICKETS), datetime(2022, 3, 1))
    run("check", path, "--departments", map_file, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out" / "incidents")).count() == 11


def test_queries_are_listed_and_run_by_name(run, awkward_dir):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )
    assert "copy.xlsx.bak" in run("run", "latest_file", "--data", awkward_dir)


def test_query_accepts_parameters_and_persists_tables(
    spark, run, awkward_dir, tmp_path
):
    data_args = ("--data", awkward_dir)
    period_args = ("--set", "first_day=2022-03-01", "--set", "last_day=2022-03-01")
    run("run", "backlog_daily", *data_args, *period_args, "--output", tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .select("report_date")
        .distinct()
        .count()
        == 1
    )
    with pytest.raises(SystemExit, match="first_day, last_day"):
        run("run", "backlog_daily", *data_args, "--set", "day=2022-03-01")

    request = {
        "start_date": "2020-01-01",
        "end_date": "2023-01-01",
        "customer_group": ["b"],
    }
    output = run(
        "run",
        "request_incidents",
        *data_args,
        "--set",
        f"request={json.dumps(request)}",
    )
    assert " b|" in output and "ALVORETH" not in output

    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run("run", "grid_incident_rows", *data_args, *warehouse_args)
    assert "wrong_width" in run("show", "rejected_uploads", *warehouse_args)


def test_all_feeds_run_concurrently(spark, run, awkward_dir, map_file, tmp_path):
    run(
        "feed",
        "--data",
        awkward_dir,
        "--departments",
        map_file,
        "--warehouse",
        tmp_path,
    )
    tables = Warehouse(spark, tmp_path).tables
    for name in ("incidents", "raised", "rejected_rows", "compliance", "alerts"):
        assert not tables[name].read().isEmpty()


def test_missing_path_exits_with_error(run, map_file, tmp_path):
    missing_path = tmp_path / "nowhere"
    with pytest.raises(SystemExit, match="nowhere does not exist"):
        run("show", "incidents", "--warehouse", missing_path)
    with pytest.raises(SystemExit, match="nowhere does not exist"):
        run(
            "backfill",
            "--uploads",
            missing_path,
            "--departments",
            map_file,
            "--warehouse",
            tmp_path,
        )
