"""Column expressions. All are built from Spark built-ins and run inside the JVM."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def named(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def case_when(branches: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or null if none match."""
    first, *rest = branches
    result = when(*first)
    for branch in rest:
        result = result.when(*branch)
    return result


def first_matching_key(conditions: dict[str, Column]) -> Column:
    """Return the key of the first matching condition, or null if none match."""
    return case_when((condition, label) for label, condition in conditions.items())
