"""Parquet upsert tests: precedence, failed writes, idempotency labels and compaction."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, collect_sorted_tuples
from ticketmill.operators.precedence import ASCENDING, DESCENDING
from ticketmill.schemas import INT, TEXT, schema
from ticketmill.sources import keyed_table
from ticketmill.sources.keyed_table import KeyedTable, TableSpec
from ticketmill.sources.versions import ConcurrentWriteError, VersionedFolder

COLUMNS = schema(key=TEXT, shelf=INT, stamp=INT, value=TEXT)
SPEC = TableSpec(COLUMNS, ("key",), {"stamp": DESCENDING}, partition_by=("shelf",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, [dict(zip(COLUMNS.names, row)) for row in values], COLUMNS
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SPEC)


@pytest.fixture
def many(spark):
    return spark.range(5000).selectExpr(
        "string(id) AS key",
        "int(id % 2) AS shelf",
        "1 AS stamp",
        "sha1(string(id)) AS value",
    )


def get_write_types(tmp_path: Path) -> list[str]:
    return [path.name.split("-")[1] for path in sorted((tmp_path / "table").glob("0*"))]


def test_new_table_is_empty_with_expected_schema(table):
    assert table.read().dtypes == [(c.name, c.dataType.simpleString()) for c in COLUMNS]
    assert table.read().isEmpty()
    assert table.superseded() == []


def test_small_upsert_writes_only_changed_rows(spark, table, rows, many, tmp_path):
    table.upsert(many)
    table.upsert(rows(("1", 7, 2, None), ("2", 0, 0, "stale"), ("new", 0, 0, "x")))
    table.upsert(rows(("new", 0, 0, "tie")))
    assert get_write_types(tmp_path) == ["snapshot", "changes", "changes"]
    assert spark.read.parquet(str(tmp_path / "table" / "00000001-changes")).count() == 2
    assert table.read().count() == 5001
    assert collect_sorted_tuples(table.read().filter("stamp != 1")) == [
        ("1", 7, 2, None),
        ("new", 0, 0, "tie"),
    ]
    assert table.read().filter("shelf = 1 AND key = '1'").isEmpty()


@pytest.mark.parametrize("direction", [DESCENDING, ASCENDING])
def test_sequential_upserts_match_reference_dict(spark, rows, tmp_path, direction):
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        TableSpec(COLUMNS, ("key",), {"stamp": direction}),
    )
    sign = 1 if direction is DESCENDING else -1
    rng, expected = random.Random(3), {}
    for batch_no in range(6):
        keys = rng.sample(["a", "A", "a ", "", None, "b"], 4)
        batch = [(key, 0, rng.randrange(3), str(batch_no)) for key in keys]
        table.upsert(rows(*batch))
        for row in batch:
            if sign * row[2] >= sign * expected.get(row[0], row)[2]:
                expected[row[0]] = row
        assert_same_rows(collect_sorted_tuples(table.read()), list(expected.values()))
    assert get_write_types(tmp_path).count("snapshot") > 1


def test_failed_write_leaves_table_unchanged(table, rows, many):
    table.upsert(rows(("a", 0, 1, "old")))
    failing_df = many.withColumn(
        "value", when(col("key") == "4000", raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 0, 1, "old")]
    table.upsert(many)
    assert table.read().count() == 5001


def test_files_without_commit_marker_are_ignored(table, rows, tmp_path):
    table.upsert(rows(("a", 0, 1, "old")))
    rows(("a", 0, 9, "half written")).write.parquet(
        str(tmp_path / "table" / "00000001-snapshot")
    )
    assert collect_sorted_tuples(table.read()) == [("a", 0, 1, "old")]
    table.upsert(rows(("a", 0, 2, "new")))
    assert collect_sorted_tuples(table.read()) == [("a", 0, 2, "new")]


def test_labelled_upsert_is_idempotent_after_compaction(table, rows):
    table.upsert(rows(("a", 0, 1, "first")), label="feed.0")
    table.upsert(rows(("a", 0, 2, "second")), label="feed.1")
    table.compact()
    table.upsert(rows(("a", 0, 3, "replayed")), label="feed.1")
    assert collect_sorted_tuples(table.read(), "value") == [("second",)]


def test_compaction_preserves_rows_and_existing_readers(table, rows, many, tmp_path):
    table.upsert(many)
    table.upsert(rows(("1", 7, 2, None)))
    pre_compaction_df = table.read()
    table.compact()
    assert get_write_types(tmp_path)[-1] == "snapshot"
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        pre_compaction_df
    )
    assert [Path(path).name for path in table.superseded()] == [
        "00000000-snapshot",
        "00000001-changes",
    ]


def test_adopt_does_not_copy_or_modify_source(spark, table, rows, many, tmp_path):
    source_path = str(tmp_path / "existing")
    many.write.partitionBy("shelf").parquet(source_path)
    table.adopt(source_path)
    assert not list((tmp_path / "table").rglob("*.parquet"))
    table.upsert(rows(("1", 1, 2, "new")))
    assert collect_sorted_tuples(table.read().filter("key = '1'")) == [
        ("1", 1, 2, "new")
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(source_path), *COLUMNS.names
    ) == collect_sorted_tuples(many)
    with pytest.raises(ValueError, match="already holds"):
        table.adopt(source_path)


def test_read_since_returns_rows_written_after_version(table, rows, many):
    assert table.version() is None
    table.upsert(many)
    table.upsert(rows(("1", 0, 2, "first")))
    table.upsert(rows(("1", 0, 3, "second"), ("2", 0, 0, "stale")))
    assert collect_sorted_tuples(table.read_since(0)) == [("1", 0, 3, "second")]
    assert table.read_since(table.version()).isEmpty()
    table.compact()
    assert table.read_since(1).count() == 5000


def test_last_batch_changes_are_readable_after_compaction(table, rows, many):
    table.upsert(many)
    table.upsert(
        rows(("1", 0, 2, "new"), ("2", 0, 0, "stale"), ("x", 0, 0, "new")),
        label="feed.0",
    )
    table.compact()
    assert table.superseded() == []
    replaced_df, written_df = table.effect_of("feed.0")
    assert collect_sorted_tuples(replaced_df, "key", "stamp") == [("1", 1)]
    assert collect_sorted_tuples(written_df, "key", "stamp") == [("1", 2), ("x", 0)]


def test_write_is_rejected_after_concurrent_commit(spark, table, rows, tmp_path):
    folder = VersionedFolder(spark, tmp_path / "table")
    with pytest.raises(ConcurrentWriteError), folder.new_version(
        "snapshot"
    ) as pending_version:
        rows(("a", 0, 1, "slow")).write.parquet(pending_version.path)
        table.upsert(rows(("b", 0, 1, "quick")))
    assert collect_sorted_tuples(table.read(), "value") == [("quick",)]


def test_small_writes_are_merged_without_new_snapshot(
    table, rows, many, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_WRITES", 2)
    table.upsert(many)
    for stamp, key in enumerate("1121", 2):
        table.upsert(rows((key, 0, stamp, "new")))
    assert get_write_types(tmp_path) == [
        "snapshot",
        *["changes"] * 3,
        "merged",
        "changes",
    ]
    assert collect_sorted_tuples(table.read().filter("stamp > 1"), "key", "stamp") == [
        ("1", 5),
        ("2", 4),
    ]
    assert table.read().count() == 5000


def test_large_write_triggers_immediate_compaction(table, many, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "LARGE_WRITE_BYTES", 1000)
    table.upsert(many)
    table.upsert(many)
    assert get_write_types(tmp_path) == ["snapshot", "changes", "snapshot"]


def test_concurrent_upsert_during_rewrite_is_not_lost(table, rows):
    def simulate_concurrent_upsert(df):
        table.upsert(rows(("b", 0, 1, "quick")))
        return df

    table.upsert(rows(("a", 0, 1, "old")))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(simulate_concurrent_upsert)
    assert collect_sorted_tuples(table.read(), "key") == [("a",), ("b",)]
