"""Approximate aggregations that use mergeable sketches to avoid shuffling every distinct value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from ticketmill.functions.measures import default_zero
from ticketmill.schemas import GROUP

# 2**14 registers give a standard error of 0.8 percent; small sets are counted almost exactly.
_HLL_LG_CONFIG_K = 14
# Counters per frequent-items sketch. Keeps the count error below 0.025 percent of total rows.
_SKETCH_COUNTERS = 10_000
_MERGE_TASKS = 256


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Estimate distinct ticket and element counts in report rows, per customer group and overall.

    The overall row, flagged by ``all_groups``, merges the per-group sketches so rows are read once.
    """
    source_columns = {"incidents": "incident_code", "elements": "inc_element"}
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed_columns = {
        name: when(col(column).isNotNull(), xxhash64(column))
        for name, column in source_columns.items()
    }
    group_sketches = (
        rows.withColumns(hashed_columns)
        .groupBy(GROUP)
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name)
                for name in source_columns
            ],
        )
    )
    overall_sketches = group_sketches.agg(
        default_zero(F.sum("row_count")).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in source_columns],
    )
    combined = group_sketches.withColumn("all_groups", lit(False)).unionByName(
        overall_sketches.withColumn("all_groups", lit(True)), allowMissingColumns=True
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in source_columns]
    return combined.select("all_groups", GROUP, "row_count", *estimates)


def find_frequent_elements(rows: DataFrame, share: float = 0.005) -> DataFrame:
    """Estimate counts for elements making up at least ``share`` of non-null ``inc_element`` values.

    The threshold is 10 percent below ``share``, so sketch error cannot cause false negatives. Each
    task builds one sketch, and a two-stage merge avoids combining them all in a single task.
    """
    if not 0.0025 <= share <= 1:
        raise ValueError(
            "share must be between 0.0025 and 1 for the sketch to resolve it"
        )
    threshold = 0.9 * share
    # Combining zero sketches raises an error; group by a constant so empty input returns no rows.
    return (
        rows.filter(col("inc_element").isNotNull())
        .withColumn("merge_task", spark_partition_id() % _MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            expr(f"approx_top_k_accumulate(inc_element, {_SKETCH_COUNTERS})").alias(
                "sketch"
            ),
            count("*").alias("total_rows"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / threshold)}))"
            " AS (inc_element, estimated_rows)",
            "total_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("total_rows"))
    )
