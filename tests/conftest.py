"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables."""

import os

import pytest

from tests import builders, example_month
from tests.awkward import generate_edge_case_tables
from tests.comparison import collect_sorted_tuples
from ticketmill.plans.catalog import discover_queries
from ticketmill.session import build_session
from ticketmill.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose accidental time zone dependencies.
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a function that runs a catalog query on the given tables and returns sorted rows."""

    def run_query(name, **tables):
        tables_dir = builders.write_tables(tmp_path_factory.mktemp("tables"), **tables)
        return collect_sorted_tuples(discover_queries()[name](spark, tables_dir))

    return run_query


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house [1]")


@pytest.fixture(scope="session")
def departments(spark):
    values = ", ".join(map(str, example_month.DEPARTMENTS))
    return spark.sql(
        f"SELECT * FROM VALUES {values} AS map(department_code, department_name)"
    )


@pytest.fixture(scope="session")
def map_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("map") / "departments.xlsx"
    return builders.department_map(path, *example_month.DEPARTMENTS)
