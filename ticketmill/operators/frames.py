"""Generic DataFrame helpers with no incident-specific logic."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column to an expensive expression and drop the rows where it is null.

    Predicate pushdown would copy ``expr`` into the filter and evaluate it twice. ``explode``
    prevents this, as Spark never pushes a filter below the generator that produces its column.
    """
    return df.withColumn(name, explode(array(expr))).filter(col(name).isNotNull())
