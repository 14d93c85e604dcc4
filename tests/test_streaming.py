"""Test that streaming loads match batch loads regardless of arrival order or interruptions."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from tests.builders import make_report, ticket, write_upload, write_tables
from tests.comparison import collect_sorted_tuples
from ticketmill.jobs.load import load_new_uploads, load_raised, load_upload_folder

NUM_BATCHES = 4


def inject_failure_after_upsert(table, patch) -> None:
    original_upsert = table.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    patch.setattr(table, "upsert", upsert_then_fail)


def test_incremental_load_ingests_late_files_without_overwriting_newer_data(
    warehouse, map_file, tmp_path, monkeypatch
):
    folder = tmp_path / "up loads [x]"

    def run_incremental_load():
        load_new_uploads(str(folder), map_file, warehouse)

    write_upload(
        folder / "a" / "may.xlsx",
        make_report([ticket("I1"), ticket("I1", "raised")]),
        datetime(2022, 5, 1),
    )
    write_upload(folder / "a" / "junk.xlsx", b"made-up junk", datetime(2022, 5, 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_upsert(warehouse.raised, patch)
        run_incremental_load()
    run_incremental_load()
    late_rows = [
        ticket("I1", "backlog"),
        ticket("I2", "backlog"),
        *[ticket("I2", "raised")] * 3,
    ]
    write_upload(
        folder / "b" / "february.xlsx", make_report(late_rows), datetime(2022, 2, 1)
    )
    write_upload(folder / "b" / "empty.xlsx", b"", datetime(2022, 2, 1))
    run_incremental_load()

    states = collect_sorted_tuples(
        warehouse.incidents.read(), "incident_code", "backlog_indicator"
    )
    assert states == [("I1", "closed"), ("I2", "backlog")]
    assert collect_sorted_tuples(warehouse.raised.read(), "total_raised") == [(1,)]
    assert collect_sorted_tuples(warehouse.rejected_uploads.read(), "problem") == [
        ("empty",),
        ("unreadable",),
    ]


def test_overwritten_file_is_reloaded_once(warehouse, map_file, tmp_path):
    def run_incremental_load():
        load_new_uploads(str(tmp_path / "in"), map_file, warehouse)

    write_upload(
        tmp_path / "in" / "a.xlsx",
        make_report([ticket("I1", "backlog")]),
        datetime(2022, 3, 1),
    )
    run_incremental_load()
    # This timestamp falls in the ambiguous hour when DST ends in the session time zone.
    corrected_at = datetime(2022, 10, 30, 0, 30)
    write_upload(tmp_path / "in" / "a.xlsx", make_report([ticket("I1")]), corrected_at)
    run_incremental_load()
    states = collect_sorted_tuples(
        warehouse.incidents.read(), "backlog_indicator", "modified_at"
    )
    assert states == [("closed", corrected_at)]

    version = warehouse.incidents.version()
    run_incremental_load()
    assert warehouse.incidents.version() == version


def test_incremental_load_skips_backfilled_files(warehouse, map_file, tmp_path):
    write_upload(
        tmp_path / "in" / "a.xlsx", make_report([ticket("I1")]), datetime(2022, 3, 1)
    )
    load_upload_folder(str(tmp_path / "in"), map_file, warehouse)
    version = warehouse.incidents.version()
    write_upload(
        tmp_path / "in" / "b.xlsx", make_report([ticket("I2")]), datetime(2022, 2, 1)
    )
    load_new_uploads(str(tmp_path / "in"), map_file, warehouse)
    assert collect_sorted_tuples(
        warehouse.incidents.read_since(version), "incident_code"
    ) == [("I2",)]
