"""Fixtures for the corpus operators."""

import pytest

from ticketmill.llm.queries import read


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return read(spark, sample_dir, "documents")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so query plans match those for a large corpus."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
