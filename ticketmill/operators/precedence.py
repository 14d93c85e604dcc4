"""Precedence rules for deduplicating report rows that share a key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_last,
    row_number,
)

# Maps column names, most significant first, to their sort direction.
SortOrder = Mapping[str, Callable[[str], Column]]
ASCENDING = asc_nulls_last
DESCENDING = desc_nulls_last

# Prefer the latest upload, even if it covers an older month. Rows without upload metadata sort last.
LATEST_UPLOAD: SortOrder = {"modified_at": DESCENDING, "file_path": ASCENDING}
LATEST_ROW: SortOrder = {**LATEST_UPLOAD, "row_no": DESCENDING}
# Within an upload, "closed" takes precedence over "backlog".
LATEST_STATE: SortOrder = {
    **LATEST_UPLOAD,
    "backlog_indicator": DESCENDING,
    "row_no": DESCENDING,
}
EARLIEST_ROW: SortOrder = {
    "modified_at": ASCENDING,
    "file_path": ASCENDING,
    "row_no": DESCENDING,
}
# Applying uploads sequentially in this order gives the same result as LATEST_UPLOAD.
APPLY_ORDER: SortOrder = {"modified_at": asc_nulls_first, "file_path": DESCENDING}


def sort_keys(order: SortOrder) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy``."""
    return [direction(name) for name, direction in order.items()]


def first_per_key(df: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``.

    Spark runs a rank filter as a window group limit on both sides of the shuffle. Each map task
    emits one row per key, so even a hot key with a third of the input does not overload a reducer.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*sort_keys(order)))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def get_latest_tickets(report_rows: DataFrame) -> DataFrame:
    """Return the latest reported row per incident code. Expects rows from a single sheet type."""
    rows_with_code = report_rows.filter(col("incident_code").isNotNull())
    return first_per_key(rows_with_code, ["incident_code"], LATEST_ROW)
