"""Upsert operations between two DataFrames, with null-safe key matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ticketmill.operators.precedence import DESCENDING, SortOrder, first_per_key


def upsert(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], precedence: SortOrder
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` and return the full resulting table.

    Keeps the entire first row per key by ``precedence``, including nulls; incoming rows win ties.
    Keys are never deleted and values are never summed. Columns missing from ``stored`` are null.
    """
    return _resolve_by_precedence(stored, incoming, key, precedence).drop("_incoming")


def get_rows_to_upsert(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], precedence: SortOrder
) -> DataFrame:
    """Return only the incoming rows that :func:`upsert` would apply as inserts or updates.

    Reads only the key and precedence columns of ``stored``, and filters out rows that rank below
    every incoming row on the leading precedence column. When uploads arrive in order no stored rows
    pass the filter, so Parquet statistics let Spark skip the whole table.
    """
    if not precedence:
        return incoming.dropDuplicates(list(key))
    leading_column, direction = next(iter(precedence.items()))
    if direction is DESCENDING:
        is_candidate = (
            col(leading_column) >= incoming.agg(F.min(leading_column)).scalar()
        )
    else:
        is_candidate = (
            col(leading_column) <= incoming.agg(F.max(leading_column)).scalar()
        )
    candidates = stored.filter(is_candidate).select(*key, *precedence)
    return (
        _resolve_by_precedence(candidates, incoming, key, precedence)
        .filter("_incoming")
        .drop("_incoming")
    )


def semi_join_on_key(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using a null-safe semi join."""
    return rows.join(
        _prefix_other_columns(other, *key), _null_safe_join_conditions(key), "semi"
    )


def drop_superseded_rows(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    partition_columns: Sequence[str],
    version_column: str,
) -> DataFrame:
    """Drop rows that have a higher version in ``other`` for the same key and partition.

    Partition columns are never null, so they use plain equality, which lets Spark propagate filters.
    """
    partition_conditions = [
        col(name) == col(f"_other_{name}") for name in partition_columns
    ]
    is_newer = col(f"_other_{version_column}") > col(version_column)
    other = _prefix_other_columns(other, *other.columns)
    return rows.join(
        other,
        [*_null_safe_join_conditions(key), *partition_conditions, is_newer],
        "anti",
    )


def _prefix_other_columns(other: DataFrame, *columns: str) -> DataFrame:
    return other.select(*[col(name).alias(f"_other_{name}") for name in columns])


def _null_safe_join_conditions(key: Sequence[str]) -> list[Column]:
    return [col(name).eqNullSafe(col(f"_other_{name}")) for name in key]


def _resolve_by_precedence(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], precedence: SortOrder
) -> DataFrame:
    combined = incoming.withColumn("_incoming", lit(True)).unionByName(
        stored.withColumn("_incoming", lit(False)), allowMissingColumns=True
    )
    return first_per_key(combined, key, {**precedence, "_incoming": DESCENDING})
