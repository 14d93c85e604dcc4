"""Joins that tolerate data skew, such as a single key holding a third of the rows.

Tables are only broadcast after a size check, and each join has a fallback for larger tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from ticketmill.session import get_broadcast_threshold, estimate_size_in_bytes

# Maximum stored size at which a manually maintained lookup table is broadcast.
LOOKUP_LIMIT_BYTES = 4 * 2**20


def is_small_lookup(table: DataFrame) -> bool:
    """Return whether a department map, calendar or request list is small enough to broadcast."""
    return estimate_size_in_bytes(table) <= LOOKUP_LIMIT_BYTES


def is_small_exploded_lookup(rows: DataFrame) -> bool:
    """Return whether a lookup is still small enough to broadcast after being exploded.

    Parquet compresses arrays of repeated names heavily, so this measures the uncompressed rows.
    """
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_sizes, lit(8 * len(rows.columns)))
    return rows.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= LOOKUP_LIMIT_BYTES


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Prepare ``table`` for a join with a much larger DataFrame.

    Small tables are broadcast. Large tables are rebalanced to discard any existing partitioning,
    because adaptive execution only splits a hot key when both sides are shuffled for the join itself.
    """
    return broadcast(table) if is_small_lookup(table) else table.hint("rebalance")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: Sequence[str],
    *,
    count: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join per-key aggregates back to ``rows``, avoiding a window's single task per key.

    ``summary`` is a materialized table with one row per key. ``count`` names its column holding
    the number of ``rows`` with that key.
    """
    counts = summary.select(*key, col(count).alias("count"))
    return join_salted(rows, summary, key, counts=counts, spread_by=spread_by, how=how)


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a materialized ``table`` with few rows per key.

    If ``table`` is within the session's broadcast threshold, ``rows`` is not shuffled. Otherwise,
    keys with more rows than an average shuffle partition are salted by hashing the ``spread_by``
    column, and the matching rows of ``table`` are replicated for each salt value. ``counts`` holds
    the row ``count`` per key and is computed if omitted.
    """
    key, spark = list(key), rows.sparkSession
    if estimate_size_in_bytes(table) <= get_broadcast_threshold(spark):
        return rows.join(table, key, how)
    if counts is None:
        counts = rows.groupBy(*key).count()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions_per_key = (
        col("count") * num_partitions / counts.agg(F.sum("count")).scalar()
    )
    # Safe to broadcast: fewer than ``num_partitions`` keys can exceed the average partition size.
    hot_keys = broadcast(
        counts.select(*key, ceil(partitions_per_key).alias("_parts")).filter(
            "_parts > 1"
        )
    )
    num_salts = coalesce("_parts", lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    salts = explode(sequence(lit(0), num_salts - 1))
    replicated = table.join(hot_keys, key, "left").withColumn("_salt", salts)
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*key, "_salt"], how)
        .drop("_salt")
    )
