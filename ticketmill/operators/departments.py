"""Enrich incidents with department names.

``departments`` is always the result of :func:`get_latest_departments`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from ticketmill.operators.joins import prepare_lookup


def get_latest_departments(org_map: DataFrame) -> DataFrame:
    """Deduplicate by exact code string, keeping the last row's name even if it is null."""
    return (
        org_map.filter(col("departamento_codigo").isNotNull())
        .groupBy(col("departamento_codigo").alias("department_code"))
        .agg(max_by("ruta_departamentos_desc_2", "row_no").alias("department_name"))
    )


def lookup_department(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Set ``department_name`` by looking up ``department_code``; null for unmatched codes."""
    return df.drop("department_name").join(
        prepare_lookup(departments), "department_code", "left"
    )


def find_department_name_changes(
    incidents: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return incidents whose stored department name differs from the lookup, with both names."""
    stored = incidents.select(
        "incident_code", "department_code", col("department_name").alias("old_name")
    )
    return (
        lookup_department(stored, departments)
        .select(*stored.columns, col("department_name").alias("new_name"))
        .filter(~col("old_name").eqNullSafe(col("new_name")))
    )
