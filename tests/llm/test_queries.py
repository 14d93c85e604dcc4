"""Tests that the exact corpus queries match their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.comparison import collect_sorted_tuples
from ticketmill.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("name", "table"),
    [("nearest_vectors", "embeddings"), ("jaccard_classes", "documents")],
)
def test_query_matches_reference_sql(spark, sample_dir, name, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper()))
        expected_columns = expected.columns
        expected_rows = sorted(expected.fetchall())
    result = getattr(queries, name)(spark, sample_dir)
    assert (
        result.columns == expected_columns
        and collect_sorted_tuples(result) == expected_rows
    )
