"""Sums, means and percentages.

Aggregations keep integer sums and counts, which are exactly additive at any grain, and divide last.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from ticketmill.functions import ColumnOrName, as_column


def default_zero(measure: ColumnOrName) -> Column:
    """Replace null values of a measure with 0."""
    return coalesce(measure, lit(0))


def sums(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if there are no non-null values."""
    return [F.sum(name).alias(name) for name in columns]


def sums_or_zero(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is 0 if there are no non-null values."""
    return [default_zero(F.sum(name)).alias(name) for name in columns]


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as an unrounded percentage of ``whole``, or null if ``whole`` is 0."""
    return try_divide(as_column(part) * 100.0, whole)


def round_estimate(estimate: ColumnOrName) -> Column:
    """Round an estimate to remove floating-point noise that depends on task completion order."""
    return F.round(estimate, 6)


def _rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide integers using decimal arithmetic, so that ties always round away from zero."""
    ratio = try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(18,0)"),
    )
    return F.round(ratio, scale).cast("double")


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return a mean of whole hours to two decimal places for charts; null if ``count`` is 0."""
    return _rounded_ratio(total, count, 2)


def rounded_percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return a percentage to four decimal places for charts; null if ``whole`` is 0."""
    return _rounded_ratio(as_column(part) * 100, whole, 4)
