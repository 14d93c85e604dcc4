"""Change history of incidents and counts across uploads, which the upserts do not retain.

Rows are first deduplicated by key and upload, so each subsequent window partition holds at most
one row per upload, regardless of how many duplicates the reports contain.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from ticketmill.functions import first_matching_key
from ticketmill.functions.measures import percentage
from ticketmill.functions.sla import is_backlog, is_closed
from ticketmill.functions.times import to_month_index
from ticketmill.operators import reports
from ticketmill.operators.frames import union_all
from ticketmill.operators.precedence import (
    APPLY_ORDER,
    LATEST_STATE,
    first_per_key,
    sort_keys,
)
from ticketmill.schemas import INCIDENTS, ORIGIN, RAISED_KEY, UPLOAD_KEY
from ticketmill.session import materialize

TRACKED_COLUMNS = ("backlog_indicator", "priority", "support_group", "inc_type")


def get_states_by_upload_time(report_rows: DataFrame) -> DataFrame:
    """Score closed and backlog rows, then deduplicate them by incident and upload time."""
    scored = reports.score_incidents(report_rows)
    return first_per_key(scored, ["incident_code", "modified_at"], LATEST_STATE)


def build_upsert_change_log(fact: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the incidents each upload inserted, closed, reopened, corrected or left unchanged.

    Each row is compared with its previous version, so uploads need not be replayed. Only a 64-bit
    hash of the columns is shuffled for the comparison, so a hash collision hides a correction with
    probability 1 in 2**64.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    content_hash = xxhash64(*INCIDENTS.names, *map(isnull, INCIDENTS.names)).alias(
        "content"
    )
    state_cols = ["incident_code", "backlog_indicator", content_hash]
    reported = first_per_key(
        fact.select(*state_cols, *ORIGIN.names),
        ["incident_code", *UPLOAD_KEY],
        LATEST_STATE,
    )
    versions = union_all(reported, stored.select(*state_cols))
    history_window = Window.partitionBy("incident_code").orderBy(
        *sort_keys(APPLY_ORDER)
    )
    lag_cols = {
        f"{name}_before": lag(name).over(history_window)
        for name in ("backlog_indicator", "content")
    }
    status_changed = col("backlog_indicator_before") != col("backlog_indicator")
    change_types = {
        "inserted": col("content_before").isNull(),
        "newly_closed": status_changed & is_closed(),
        "reopened": status_changed,
        "corrected": col("content_before") != col("content"),
        "unchanged": lit(True),
    }
    return (
        versions.withColumns(lag_cols)
        .filter(col("modified_at").isNotNull())
        .select(*UPLOAD_KEY, first_matching_key(change_types).alias("effect"))
        .groupBy(*UPLOAD_KEY)
        .agg(*[count_if(col("effect") == name).alias(name) for name in change_types])
    )


def build_incident_history(report_rows: DataFrame) -> DataFrame:
    """Build each incident's SCD Type 2 history of ``TRACKED_COLUMNS``, with validity intervals."""
    history_window = Window.partitionBy("incident_code").orderBy("modified_at")
    state = struct(*TRACKED_COLUMNS)
    return (
        get_states_by_upload_time(report_rows)
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(history_window)))
        .filter("changed")
        .select(
            "incident_code",
            row_number().over(history_window).alias("version_no"),
            col("modified_at").alias("valid_from"),
            lead("modified_at").over(history_window).alias("valid_to"),
            *TRACKED_COLUMNS,
        )
    )


def sla_as_reported(report_rows: DataFrame) -> DataFrame:
    """Compute each month's point-in-time SLA compliance at every upload time (``as_of``).

    Each incident version contributes +1 when reported and -1 when superseded. Running sums of
    these deltas reconstruct every historical state in a single pass over the rows.
    """
    history_window = Window.partitionBy("incident_code").orderBy("modified_at")
    versions = get_states_by_upload_time(report_rows).select(
        "modified_at",
        lead("modified_at").over(history_window).alias("replaced_at"),
        when(is_closed(), col("month_year_closed")).alias("month_year_closed"),
        "sla_met",
    )
    deltas = materialize(
        versions.select(
            "month_year_closed",
            "sla_met",
            expr("stack(2, modified_at, 1, replaced_at, -1) AS (since, step)"),
        )
        .filter(col("since").isNotNull())
        .groupBy("month_year_closed", "since")
        .agg(
            F.sum("step").alias("closed_incidents"),
            F.sum(when(col("sla_met"), col("step")).otherwise(0)).alias(
                "met_incidents"
            ),
        )
    )
    month_window = Window.partitionBy("month_year_closed").orderBy("since")
    periods = (
        deltas.filter(col("month_year_closed").isNotNull())
        .withColumns(
            {
                "closed_incidents": F.sum("closed_incidents").over(month_window),
                "met_incidents": F.sum("met_incidents").over(month_window),
                "until": lead("since").over(month_window),
            }
        )
        .filter(col("closed_incidents") > 0)
    )
    upload_times = deltas.select(col("since").alias("as_of")).distinct()
    return _range_join_as_of(periods, upload_times).select(
        "as_of",
        "month_year_closed",
        "closed_incidents",
        "met_incidents",
        percentage("met_incidents", "closed_incidents").alias("met_pct"),
    )


def reverted_closures(report_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Find incidents previously reported or stored as closed but last reported as backlog."""
    scored = reports.score_incidents(report_rows).select(
        "incident_code", "backlog_indicator", *UPLOAD_KEY
    )
    stored_closed = stored.filter(is_closed()).select(
        "incident_code", "backlog_indicator"
    )
    order = {
        name: direction for name, direction in LATEST_STATE.items() if name != "row_no"
    }
    # Keep at most two rows per code: the latest closed row and the latest backlog row.
    latest = first_per_key(
        union_all(scored, stored_closed), ["incident_code", "backlog_indicator"], order
    )
    recency_window = Window.partitionBy("incident_code").orderBy(*sort_keys(order))
    return (
        latest.withColumn("overruled", lead(struct("modified_at")).over(recency_window))
        .filter(is_backlog() & col("overruled").isNotNull())
        .select(
            "incident_code",
            *UPLOAD_KEY,
            col("overruled.modified_at").alias("last_closed_upload"),
        )
    )


def raised_restatements(daily: DataFrame, stored: DataFrame) -> DataFrame:
    """Return every daily count that an upload overwrote with a different value."""
    versions = union_all(daily, stored.select(*RAISED_KEY, "total_raised"))
    history_window = Window.partitionBy(*RAISED_KEY).orderBy(*sort_keys(APPLY_ORDER))
    return versions.select(
        *RAISED_KEY,
        *UPLOAD_KEY,
        lag("file_path").over(history_window).alias("previous_file_path"),
        lag("total_raised").over(history_window).alias("previous_total"),
        col("total_raised").alias("new_total"),
    ).filter(col("previous_total") != col("new_total"))


def _range_join_as_of(periods: DataFrame, as_of_times: DataFrame) -> DataFrame:
    """Join each ``[since, until)`` period to the ``as_of`` timestamps it contains.

    The range join is binned by calendar month, so each period is only compared with timestamps in
    the months it spans.
    """
    period_end = coalesce("until", as_of_times.agg(F.max("as_of")).scalar())
    binned_periods = periods.withColumn("end", period_end).withColumn(
        "slot", explode(sequence(to_month_index("since"), to_month_index("end")))
    )
    as_of, until = col("as_of"), col("until")
    return binned_periods.join(
        as_of_times.withColumn("slot", to_month_index("as_of")), "slot"
    ).filter((as_of >= col("since")) & (until.isNull() | (as_of < until)))
