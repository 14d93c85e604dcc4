"""Test upload folder handling: hidden files, incremental polling and rollback."""

import logging
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import (
    make_file_row,
    make_dataframe,
    make_report,
    ticket,
    write_upload,
    write_tables,
)
from tests.comparison import collect_sorted_tuples
from ticketmill import session
from ticketmill.jobs import load
from ticketmill.jobs.summarise import summarise_paths
from ticketmill.jobs.withdraw import roll_back_uploads
from ticketmill.plans import ingest
from ticketmill.schemas import INCIDENTS, RAISED_ROLLUP

FILE_NAMES = ("_april.xlsx", ".a.xlsx", "_desk/may.xlsx")


@pytest.fixture
def folder(tmp_path):
    for day, name in enumerate(FILE_NAMES, 1):
        write_upload(
            tmp_path / "in" / name, make_report([ticket(name)]), datetime(2022, 3, day)
        )
    return tmp_path / "in"


@pytest.mark.parametrize(
    ("job", "loaded"),
    [
        (load.load_upload_folder, FILE_NAMES),
        (load.load_new_uploads, FILE_NAMES),
        (load.load_latest_upload, FILE_NAMES[-1:]),
    ],
)
def test_hidden_files_are_loaded(warehouse, map_file, folder, job, loaded):
    job(str(folder), map_file, warehouse)
    assert collect_sorted_tuples(warehouse.incidents.read(), "incident_code") == sorted(
        zip(loaded)
    )


def test_hidden_files_are_summarised(spark, map_file, folder):
    summaries = summarise_paths(
        spark, [str(folder / name) for name in FILE_NAMES], map_file
    )
    assert collect_sorted_tuples(summaries.incidents, "incident_code") == sorted(
        zip(FILE_NAMES)
    )


def test_poll_reads_only_new_files_and_cleans_up_scratch_tables(
    warehouse, map_file, folder, tmp_path, monkeypatch
):
    file_counts = []
    original_with_contents = load.with_contents

    def spy_with_contents(listing_df):
        file_counts.append(listing_df.count())
        return original_with_contents(listing_df)

    monkeypatch.setattr(load, "with_contents", spy_with_contents)
    monkeypatch.setattr(
        session, "_shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    load.load_new_uploads(str(folder), map_file, warehouse)
    write_upload(folder / "new.xlsx", b"", datetime(2022, 1, 1))
    for _ in range(2):
        load.load_new_uploads(str(folder), map_file, warehouse)
    assert file_counts == [3, 1]
    assert not list((tmp_path / "scratch").iterdir())


def test_dry_run_writes_both_summaries_by_default(spark, tmp_path, caplog):
    files = [
        make_file_row("a.xlsx", make_report([ticket("I1"), ticket("I1", "raised")]))
    ]
    with caplog.at_level(logging.INFO, ingest.__name__):
        ingest.summarise_local_workbooks(
            spark, write_tables(tmp_path, workbook_files=files)
        )
    (output_dir,) = (
        Path(*record.args)
        for record in caplog.records
        if record.name == ingest.__name__
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "incidents")), "incident_code"
    ) == [("I1",)]
    assert collect_sorted_tuples(
        spark.read.parquet(str(output_dir / "raised")), "total_raised"
    ) == [(1,)]


def test_stale_upload_rollback_recovers_from_partial_failure(
    spark, departments, warehouse, monkeypatch
):
    february_upload = {
        "file_path": "february.xlsx",
        "modified_at": datetime(2022, 3, 1),
    }
    stale_upload = {"file_path": "resent.xlsx", "modified_at": datetime(2022, 4, 1)}
    rows = [ticket("I1", "backlog"), ticket("I1", "raised")]
    rows += [
        ticket("I1", **february_upload),
        ticket("I2", creation_tstamp="1/2/2022 0:00", **february_upload),
    ]
    rows += [
        ticket(code, kind, **stale_upload)
        for code in ("I1", "I3")
        for kind in ("backlog", "raised")
    ]
    report_inputs = make_dataframe(spark, rows), departments
    stored_tables = make_dataframe(spark, [], INCIDENTS), make_dataframe(
        spark, [], RAISED_ROLLUP
    )
    load.load_report_rows(*report_inputs, warehouse)

    def fail_rewrite(transform):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse.incidents, "rewrite", fail_rewrite)
        roll_back_uploads(warehouse, *report_inputs, *stored_tables)
    result = roll_back_uploads(warehouse, *report_inputs, *stored_tables)
    assert collect_sorted_tuples(result.uploads, "file_path") == [("resent.xlsx",)]
    assert collect_sorted_tuples(
        result.incidents, "incident_code", "action", "file_path"
    ) == [
        ("I1", "restored", "february.xlsx"),
        ("I3", "removed", None),
    ]
    assert (
        collect_sorted_tuples(warehouse.incidents.read(), "file_path")
        == [("february.xlsx",)] * 2
    )
    assert collect_sorted_tuples(
        warehouse.raised.read(), "total_raised", "file_path"
    ) == [(1, "january.xlsx")]
