"""Input readers and result views shared by the query modules."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticketmill.functions.measures import sums, sums_or_zero
from ticketmill.functions.sla import is_closed
from ticketmill.operators.departments import get_latest_departments
from ticketmill.operators.frames import union_all
from ticketmill.schemas import INCIDENTS, RAISED_COUNTS, RAISED_KEY, RAISED_ROLLUP
from ticketmill.session import ScratchDirectory
from ticketmill.sources.database import Database, embedded_database
from ticketmill.sources.tables import read_table, get_table_path
from ticketmill.sources.warehouse import Warehouse


def departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name for each department code, keeping the last row of any duplicates."""
    return get_latest_departments(read_table(spark, data_dir, "org_map"))


def stored_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored incident table with its declared schema."""
    return read_table(spark, data_dir, "stored_incidents")


def stored_raised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily rollup with its declared schema."""
    return read_table(spark, data_dir, "stored_raised")


def open_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stored: Sequence[str] = ("incidents", "raised"),
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, defaulting to a session-scoped temporary directory.

    Tables listed in ``stored`` that do not exist yet are initialised from those in ``data_dir``,
    without copying or modifying the source files.
    """
    warehouse = Warehouse(spark, warehouse_dir or ScratchDirectory(spark).path)
    for table_name in stored:
        if warehouse.tables[table_name].version() is None:
            warehouse.tables[table_name].adopt(
                get_table_path(data_dir, f"stored_{table_name}")
            )
    return warehouse


def open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database configured by the session's ``spark.ticketmill.jdbc.*`` settings.

    If they are unset, fall back to a temporary embedded database, which requires a local session.
    """
    configured_database = Database.from_session(spark)
    return (
        nullcontext(configured_database)
        if configured_database
        else embedded_database(spark)
    )


def read_incident_table(warehouse: Warehouse) -> DataFrame:
    """Read all incidents with the ``file_path`` of the last upload to write each (null if none)."""
    return warehouse.incidents.read().select(*INCIDENTS.names, "file_path")


def read_raised_table(warehouse: Warehouse) -> DataFrame:
    """Read the rollup with the ``file_path`` of the last upload to write each row (null if none)."""
    return warehouse.raised.read().select(*RAISED_ROLLUP.names, "file_path")


def compare_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Compare rollup counts with incident table counts by day and customer group."""
    incidents = warehouse.incidents.read().select(
        *RAISED_KEY,
        lit(1).alias("incidents"),
        is_closed().cast("int").alias("closed_incidents"),
        col("sla_met").cast("int").alias("met_incidents"),
        col("time_to_resolution").alias("total_hours"),
    )
    return (
        union_all(warehouse.raised.read(), incidents)
        .groupBy(*RAISED_KEY)
        .agg(
            *sums(*RAISED_COUNTS), *sums_or_zero(*incidents.columns[len(RAISED_KEY) :])
        )
    )
