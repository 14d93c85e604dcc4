"""JDBC upsert tests against an embedded, process-local database."""

import json

import pytest

from tests.builders import make_dataframe, write_tables
from tests.comparison import collect_sorted_tuples
from ticketmill.jobs.dashboard import build_dashboard_response
from ticketmill.jobs.load import load_latest_upload, load_report_rows
from ticketmill.schemas import DATE, LONG, TEXT, schema
from ticketmill.sources.database import SqlTable, embedded_database

NOTES_TABLE = SqlTable("notes", schema(code=TEXT, note=TEXT), ("code",))


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def notes(spark, *rows):
    return make_dataframe(
        spark,
        [dict(zip(NOTES_TABLE.schema.names, row)) for row in rows],
        NOTES_TABLE.schema,
    )


def test_upsert_keys_are_case_and_whitespace_sensitive(spark, database):
    database.upsert(
        NOTES_TABLE, notes(spark, ("a", "1"), ("A", "2"), ("a ", "3"), ("", "4"))
    )
    database.upsert(NOTES_TABLE, notes(spark, ("a ", None), ("ñ😀'", "")))
    expected = [("", "4"), ("A", "2"), ("a", "1"), ("a ", None), ("ñ😀'", "")]
    assert collect_sorted_tuples(database.read(NOTES_TABLE)) == expected


def test_upsert_deduplicates_rows_staged_by_task_retry(spark, database):
    database.upsert(NOTES_TABLE, notes(spark, ("a", "1"), ("a", "1"), ("a ", "1")))
    assert collect_sorted_tuples(database.read(NOTES_TABLE)) == [
        ("a", "1"),
        ("a ", "1"),
    ]


@pytest.mark.parametrize("months", [0, 1, 3, 13])
def test_reads_all_rows_from_externally_created_table(spark, database, months):
    table = SqlTable("legacy", schema(id=LONG, opened=DATE), ("id",), "opened")
    expected_df = spark.range(months + 1).selectExpr(
        "id", "add_months(DATE '2021-01-01', int(nullif(id, 0))) AS opened"
    )
    legacy_df = expected_df.selectExpr("id AS ID", "string(opened) AS OPENED")
    legacy_df.dropna().write.option(
        "createTableColumnTypes", "OPENED VARCHAR(10)"
    ).jdbc(database.url, "legacy")
    legacy_df.filter("OPENED IS NULL").drop("OPENED").write.jdbc(
        database.url, "legacy", "append"
    )

    assert collect_sorted_tuples(database.read(table)) == collect_sorted_tuples(
        expected_df
    )


def execute(database, statement):
    connection = database.spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().executeUpdate(statement)
    connection.close()


def test_upserts_into_externally_created_table_with_primary_key(spark, database):
    execute(
        database, "CREATE TABLE notes (code VARCHAR(20) PRIMARY KEY, note VARCHAR(20))"
    )
    execute(database, "INSERT INTO notes VALUES ('a', 'old'), ('b', 'kept')")
    database.upsert(NOTES_TABLE, notes(spark, ("a", None), ("c", "new")))
    assert collect_sorted_tuples(database.read(NOTES_TABLE)) == [
        ("a", None),
        ("b", "kept"),
        ("c", "new"),
    ]


def test_seed_is_retryable_and_preserves_later_updates(spark, database):
    seed_df = notes(spark, ("a", "seed"), ("b", "seed"))
    with pytest.raises(Exception, match="stop"):
        database.seed(
            NOTES_TABLE,
            seed_df.selectExpr("code", "string(raise_error('stop')) AS note"),
        )
    assert not database.has(NOTES_TABLE)
    database.seed(NOTES_TABLE, seed_df)
    database.upsert(NOTES_TABLE, notes(spark, ("a", "newer")))
    database.seed(NOTES_TABLE, seed_df)
    assert collect_sorted_tuples(database.read(NOTES_TABLE)) == [
        ("a", "newer"),
        ("b", "seed"),
    ]
