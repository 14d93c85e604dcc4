"""Test catalog queries against their DuckDB reference SQL, including on empty tables."""

import shutil

import pytest

from tests.comparison import assert_matches_sql, records, read_reference_sql
from ticketmill.plans.catalog import discover_queries

QUERIES = discover_queries()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if read_reference_sql(name)])
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, read_reference_sql(name), data_dir)

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("grid_incident_rows", ["sheet_grids"]),
        ("ingest_raised", ["raised_sheet", "stored_raised"]),
    ],
)
def test_write_query_requires_only_its_input_tables(
    spark, awkward_dir, tmp_path, name, tables
):
    for table in tables:
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), read_reference_sql(name), awkward_dir
    )
