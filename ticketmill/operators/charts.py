"""Dashboard chart data as flat tables, with one set of rows per request.

Headline counts come from the daily rollup and all other metrics from the incident table. The two
are loaded from different sheets, so they may not reconcile. The incident table has one row per
code, so a row count gives the distinct incident count without shuffling by code.

Window partitions and collected lists are bounded by one request's aggregated rows (buckets x names).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from ticketmill.functions import ColumnOrName, named
from ticketmill.functions.arrays import key_value_records, zero_filled
from ticketmill.functions.measures import (
    default_zero,
    rounded_mean,
    rounded_percentage,
    sums,
)
from ticketmill.functions.sla import (
    is_closed,
    priority_counts,
    priority_label,
    priority_rank,
    sla_label,
)
from ticketmill.functions.times import format_label
from ticketmill.operators.calendar import calendar_bucket
from ticketmill.operators.frames import union_all
from ticketmill.operators.requests import (
    Requests,
    get_request_ids,
    summarise_for_requests,
)
from ticketmill.policy import (
    CRITICAL,
    NO_CAUSE,
    NO_DEPARTMENT,
    PRIORITIES,
    PRIORITY_COUNTS,
    display_name,
)
from ticketmill.schemas import RAISED_COUNTS

INCIDENT_COUNTS = ("total_incidents", *PRIORITY_COUNTS)


@dataclass(frozen=True)
class Breakdown:
    """A dimension for grouping opened incidents in charts.

    Null values appear as ``placeholder`` in the trend chart. If ``ranks_missing`` is set, they
    also use the placeholder in the series and are included in the ranking.
    """

    key: str
    column: str
    placeholder: str
    ranks_missing: bool

    def line(self) -> Column:
        """Return the incident's trend line name, using the placeholder for nulls."""
        return coalesce(self.column, lit(self.placeholder))

    def name(self) -> Column:
        """Return the incident's category name, or null if it is excluded from the ranking."""
        return self.line() if self.ranks_missing else col(self.column)


DEPARTMENT = Breakdown(
    "department", "department_name", NO_DEPARTMENT, ranks_missing=True
)
CAUSE = Breakdown("cause", "inc_type", NO_CAUSE, ranks_missing=False)


def raised_by_bucket(
    raised: DataFrame, requests: Requests, calendar: DataFrame | None = None
) -> DataFrame:
    """Sum the rollup's five counts per request and bucket. Empty buckets are omitted."""
    measures = {name: F.sum(name) for name in RAISED_COUNTS}
    daily = summarise_for_requests(
        raised, requests, "month_year", ["clean_date"], measures
    )
    bucketed = calendar_bucket(daily, calendar)
    return bucketed.groupBy("request_id", "bucket_date").agg(*sums(*RAISED_COUNTS))


def collect_headline_records() -> Column:
    """Aggregate the rollup's counts into five ``(key, value)`` records; null if nothing matched."""
    return key_value_records(
        {display_name(name): F.sum(name) for name in RAISED_COUNTS}
    )


def raised_totals(raised: DataFrame, requests: Requests) -> DataFrame:
    """Return five rows per request: total raised incidents and the count for each priority."""
    measures = {name: F.sum(name) for name in RAISED_COUNTS}
    monthly = summarise_for_requests(raised, requests, "month_year", [], measures)
    return _explode_records_per_request(
        monthly, requests, collect_headline_records()
    ).select("request_id", "sort_order", "key", "value")


def raised_series(
    raised: DataFrame, requests: Requests, calendar: DataFrame | None = None
) -> DataFrame:
    """Return raised incident counts by priority per bucket, numbered in date order."""
    return raised_by_bucket(raised, requests, calendar).select(
        "request_id",
        "bucket_date",
        format_label("bucket_date").alias("clean_date"),
        *PRIORITY_COUNTS,
        _sort_order("bucket_date"),
    )


def closed_by_outcome(incidents: DataFrame, requests: Requests) -> DataFrame:
    """Partially aggregate counts and hours for the incidents closed in each request's months."""
    measures = {
        "incidents": count("*"),
        "timed": count("time_to_resolution"),
        "hours": F.sum("time_to_resolution"),
    }
    closed = incidents.filter(is_closed())
    return summarise_for_requests(
        closed, requests, "month_year_closed", ["priority", "sla_met"], measures
    )


def mttr_by_priority(incidents: DataFrame, requests: Requests) -> DataFrame:
    """Compute MTTR in hours per priority and SLA outcome; 0 if no incident has a duration."""
    return (
        closed_by_outcome(incidents, requests)
        .groupBy("request_id", "priority", "sla_met")
        .agg(default_zero(rounded_mean(F.sum("hours"), F.sum("timed"))).alias("mttr"))
        .select(
            "request_id",
            "priority",
            priority_label("priority").alias("priority_label"),
            priority_rank("priority").alias("priority_rank"),
            sla_label("sla_met").alias("sla_indicator"),
            "mttr",
        )
    )


def closed_by_priority(incidents: DataFrame, requests: Requests) -> DataFrame:
    """Compute the percentage and MTTR of each SLA outcome per request and priority.

    The front end expects a null ``met_pct`` if none met the SLA, but a ``breached_pct`` of 0 if
    none breached it.
    """

    def sum_for_outcome(measure: str, outcome: bool) -> Column:
        return F.sum(when(col("sla_met") == outcome, col(measure)))

    closed_count = F.sum("incidents")
    measures = {
        "total_incidents": closed_count,
        "met_pct": rounded_percentage(sum_for_outcome("incidents", True), closed_count),
        "breached_pct": default_zero(
            rounded_percentage(sum_for_outcome("incidents", False), closed_count)
        ),
        "met_mttr": rounded_mean(
            sum_for_outcome("hours", True), sum_for_outcome("timed", True)
        ),
        "breached_mttr": rounded_mean(
            sum_for_outcome("hours", False), sum_for_outcome("timed", False)
        ),
    }
    outcomes = closed_by_outcome(incidents, requests)
    return outcomes.groupBy("request_id", "priority").agg(*named(measures))


def compliance_sort_keys() -> list[Column]:
    """Return the compliance chart's sort keys: ascending incident count, then severity."""
    severity = coalesce(priority_rank("priority"), lit(len(PRIORITIES) + 1))
    return [col("total_incidents"), severity, col("priority")]


def sla_compliance(incidents: DataFrame, requests: Requests) -> DataFrame:
    """Return the percentages of closed incidents that met and breached their SLA, by priority."""
    return closed_by_priority(incidents, requests).select(
        "request_id",
        "priority",
        priority_label("priority").alias("priority_label"),
        "total_incidents",
        col("met_pct").alias("sla_met_vals"),
        col("breached_pct").alias("sla_not_met_vals"),
        _sort_order(*compliance_sort_keys()),
    )


def collect_mttr_records() -> Column:
    """Aggregate :func:`closed_by_priority` into one record per priority, ordered by severity.

    Cells with no incidents are null, except for critical breaches, which the chart shows as 0.
    """
    records = []
    for priority in PRIORITIES:
        matches_priority = col("priority") == priority.name
        met_mttr = F.max(when(matches_priority, col("met_mttr")))
        breached_mttr = F.max(when(matches_priority, col("breached_mttr")))
        fields = {
            "labels": lit(priority.label),
            "sla_met_vals": met_mttr,
            "sla_not_met_vals": (
                default_zero(breached_mttr) if priority is CRITICAL else breached_mttr
            ),
        }
        records.append(struct(*named(fields)))
    return array(*records)


def mttr_matrix(incidents: DataFrame, requests: Requests) -> DataFrame:
    """Return four rows per request, one per priority, with the MTTR for each SLA outcome."""
    closed = closed_by_priority(incidents, requests)
    return _explode_records_per_request(
        closed, requests, collect_mttr_records()
    ).select(
        "request_id",
        col("labels").alias("priority_label"),
        "sort_order",
        "sla_met_vals",
        "sla_not_met_vals",
    )


def breakdown_series(
    incidents: DataFrame,
    requests: Requests,
    breakdown: Breakdown,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Count opened incidents per bucket and name, split by priority, numbered by date and name."""
    daily = _summarise_opened(
        incidents.withColumn("name", breakdown.name()), requests, "clean_date", "name"
    )
    return (
        calendar_bucket(daily, calendar)
        .groupBy("request_id", "bucket_date", "name")
        .agg(*sums(*INCIDENT_COUNTS))
        .select(
            "request_id",
            "bucket_date",
            format_label("bucket_date").alias("clean_date"),
            "name",
            *INCIDENT_COUNTS,
            _sort_order("bucket_date", "name"),
        )
    )


def breakdown_totals(
    incidents: DataFrame, requests: Requests, breakdown: Breakdown
) -> DataFrame:
    """Count opened incidents per name, split by priority and ranked by descending total."""
    categorised = incidents.withColumn("name", breakdown.name()).filter(
        col("name").isNotNull()
    )
    return (
        _summarise_opened(categorised, requests, "name")
        .groupBy("request_id", "name")
        .agg(*sums(*INCIDENT_COUNTS))
        .select("*", _sort_order(desc("total_incidents"), "name"))
    )


def breakdown_trend_lines(
    incidents: DataFrame,
    requests: Requests,
    breakdowns: Sequence[Breakdown],
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Build one trend line per request, ``breakdown`` and ``name`` in a single scan.

    ``clean_date`` lists the buckets in which any line of the chart has incidents, and ``counts``
    holds this line's count for each. The remaining columns total the line's incidents that are
    included in the ranking, and are null if there are none. Lines are stored as rows rather than
    pivoted into columns, so names can be arbitrary strings of any cardinality.
    """
    breakdown_structs = [
        struct(
            lit(breakdown.key).alias("breakdown"),
            breakdown.line().alias("name"),
            breakdown.name().isNotNull().alias("ranked"),
        )
        for breakdown in breakdowns
    ]
    exploded = incidents.select("*", inline(array(*breakdown_structs)))
    daily = _summarise_opened(
        exploded, requests, "clean_date", "breakdown", "name", "ranked"
    )
    ranked_sums = {
        name: F.sum(when(col("ranked"), col(name))) for name in INCIDENT_COUNTS
    }
    chart_key = ["request_id", "breakdown"]
    # The subtotal grouping set adds a line with a null name, which supplies the shared x-axis.
    lines = (
        calendar_bucket(daily, calendar)
        .withColumnRenamed("bucket_date", "x")
        .groupingSets(
            [[*chart_key, "x", "name"], [*chart_key, "x"]], *chart_key, "x", "name"
        )
        .agg(F.sum("total_incidents").alias("y"), *named(ranked_sums))
        .repartition(*chart_key)
        .groupBy(*chart_key, "name")
        .agg(collect_list(struct("x", "y")).alias("points"), *sums(*INCIDENT_COUNTS))
    )
    dates = sort_array("points.x")
    axis = struct(dates.alias("dates"), transform(dates, format_label).alias("labels"))
    shared_axis = any_value(when(col("name").isNull(), axis), True)
    return (
        lines.withColumn("axis", shared_axis.over(Window.partitionBy(*chart_key)))
        .filter(col("name").isNotNull())
        .select(
            *chart_key,
            "name",
            col("axis.labels").alias("clean_date"),
            zero_filled("points", "axis.dates").alias("counts"),
            *INCIDENT_COUNTS,
        )
    )


def breakdown_pivot(
    incidents: DataFrame,
    requests: Requests,
    breakdown: Breakdown,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Build the trend chart: one zero-filled series of counts per name on a shared date axis."""
    lines = breakdown_trend_lines(incidents, requests, [breakdown], calendar)
    return lines.select("request_id", "name", "clean_date", "counts")


def _summarise_opened(
    incidents: DataFrame, requests: Requests, *dimensions: str
) -> DataFrame:
    measures = {"total_incidents": count("*"), **priority_counts()}
    return summarise_for_requests(
        incidents, requests, "month_year_opened", dimensions, measures
    )


def _sort_order(*sort_cols: ColumnOrName) -> Column:
    return (
        row_number()
        .over(Window.partitionBy("request_id").orderBy(*sort_cols))
        .alias("sort_order")
    )


def _explode_records_per_request(
    df: DataFrame, requests: Requests, records: Column
) -> DataFrame:
    """Explode the ``records`` aggregate into numbered rows, even for requests absent from ``df``."""
    return (
        union_all(df, get_request_ids(requests, df.sparkSession))
        .groupBy("request_id")
        .agg(records.alias("records"))
        .select("request_id", posexplode("records").alias("position", "record"))
        .select("request_id", (col("position") + 1).alias("sort_order"), "record.*")
    )
