"""Dashboard requests and the filters and aggregations that serve them.

A request specifies a month range, customer groups and a granularity. Its bounds are compared with
month start dates, so a mid-month start excludes that month and a mid-month end includes all of it.
A request with a missing or malformed field matches no rows and does not affect other requests.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    col,
    explode,
    lit,
)

from ticketmill.functions import named
from ticketmill.functions.times import parse_iso_date
from ticketmill.operators.joins import is_small_exploded_lookup, is_small_lookup
from ticketmill.schemas import GROUP


@dataclass(frozen=True)
class Request:
    """A dashboard request with ``yyyy-MM-dd`` dates. Values become literals, never raw SQL."""

    start_date: str | None
    end_date: str | None
    customer_groups: Sequence[str] | None
    granularity: str | None = "day"

    def __post_init__(self):
        if isinstance(self.customer_groups, str):
            raise TypeError("customer_groups is a list of names, not one name")

    @classmethod
    def from_json(cls, body: str) -> "Request":
        """Parse a request from the JSON body posted by the front end."""
        payload = json.loads(body)
        return cls(
            *map(
                payload.get, ("start_date", "end_date", "customer_group", "granularity")
            )
        )

    def in_months(self, month_column: str) -> Column:
        """Return a predicate matching months in the requested range, inclusive."""
        bounds = [
            parse_iso_date(_string_literal(bound))
            for bound in (self.start_date, self.end_date)
        ]
        return col(month_column).between(*bounds)

    def in_groups(self) -> Column:
        """Return a predicate for an exact match on any requested customer group."""
        group, groups = col(GROUP), self._groups()
        # isin may be pushed down to a database that ignores case and spaces, so recheck in Spark.
        return group.isin(groups) & array_contains(
            lit(groups).cast("array<string>"), group
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Convert this request to a single-row saved requests DataFrame with ``request_id`` 0."""
        return spark.range(1, numPartitions=1).select(
            col("id").alias("request_id"),
            _string_literal(self.start_date).alias("start_date"),
            _string_literal(self.end_date).alias("end_date"),
            lit(self._groups()).cast("array<string>").alias("customer_group"),
            _string_literal(self.granularity).alias("granularity"),
        )

    def _groups(self) -> list[str]:
        return [group for group in self.customer_groups or () if group is not None]


# A single request, or a DataFrame of saved requests evaluated together in one pass.
Requests = Request | DataFrame


def get_request_ids(requests: Requests, spark: SparkSession) -> DataFrame:
    """Return every ``request_id``, including requests that match no rows."""
    requests_df = (
        requests.as_table(spark) if isinstance(requests, Request) else requests
    )
    return requests_df.select("request_id")


def explode_request_scopes(requests: DataFrame) -> DataFrame:
    """Explode each valid saved request into one row per distinct customer group."""
    return requests.select(
        "request_id",
        "granularity",
        parse_iso_date("start_date").alias("first_month"),
        parse_iso_date("end_date").alias("last_month"),
        explode(array_distinct("customer_group")).alias("requested_group"),
    ).filter(col("first_month") <= col("last_month"))


def summarise_for_requests(
    rows: DataFrame,
    requests: Requests,
    month_column: str,
    dimensions: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Aggregate additive ``measures`` by ``dimensions``, adding ``request_id`` and ``granularity``.

    A request may produce several partial aggregates for the same dimensions; the caller sums them.

    A single request becomes a filter, which prunes partitions and row groups. Saved requests
    overlap heavily, so rows are pre-aggregated by customer group and month, then joined to the
    matching requests. The table is scanned once regardless of the number of requests, and skewed
    customer groups are reduced before any shuffle.
    """
    if isinstance(requests, Request):
        filtered = rows.filter(requests.in_months(month_column) & requests.in_groups())
        labels = {
            "request_id": lit(0).cast("long"),
            "granularity": _string_literal(requests.granularity),
        }
        return (
            filtered.groupBy(month_column, *dimensions)
            .agg(*named(measures))
            .withColumns(labels)
        )
    scopes = explode_request_scopes(requests)
    join_condition = (col(GROUP) == col("requested_group")) & col(month_column).between(
        col("first_month"), col("last_month")
    )
    if is_small_lookup(requests) and is_small_exploded_lookup(scopes):
        # Pre-filtering with a semi join is only worthwhile if it needs no extra shuffle.
        scopes = broadcast(scopes)
        rows = rows.join(scopes, join_condition, "semi")
    aggregates = rows.groupBy(GROUP, month_column, *dimensions).agg(*named(measures))
    return aggregates.join(scopes, join_condition)


def _string_literal(value: str | None) -> Column:
    return lit(value).cast("string")
