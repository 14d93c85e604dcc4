"""Data quality checks for uploads and stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from ticketmill.functions import first_matching_key, named
from ticketmill.functions.departments import split_department
from ticketmill.functions.measures import default_zero, sums, sums_or_zero
from ticketmill.functions.sla import is_known_priority
from ticketmill.functions.times import parse_timestamp
from ticketmill.operators import grids
from ticketmill.operators.calendar import calendar_spanning
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import prepare_lookup
from ticketmill.operators.precedence import (
    ASCENDING,
    DESCENDING,
    LATEST_ROW,
    first_per_key,
)
from ticketmill.policy import BACKLOG, CLOSED, RAISED
from ticketmill.schemas import GROUP, UPLOAD_KEY
from ticketmill.session import materialize


def check_sheet_quality(rows: DataFrame) -> DataFrame:
    """Count data quality issues per upload and sheet. A row can fail multiple checks."""
    code = col("incident_code")
    created = col("created")
    resolved = col("resolved")
    measures = {
        "row_count": count("*"),
        "missing_codes": count_if(code.isNull()),
        "missing_groups": count_if(col(GROUP).isNull()),
        "repeated_codes": count(code) - count_distinct(code),
        "bad_creation_times": count_if(created.isNull()),
        "bad_resolution_times": count("resolution_tstamp") - count(resolved),
        "unknown_priorities": count_if(~is_known_priority("priority")),
        "negative_durations": count_if(resolved < created),
    }
    parsed_rows = rows.withColumns(
        {
            "created": parse_timestamp("creation_tstamp"),
            "resolved": parse_timestamp("resolution_tstamp"),
        }
    )
    return parsed_rows.groupBy("sheet_kind", *UPLOAD_KEY).agg(*named(measures))


def detect_header_drift(grid: DataFrame) -> DataFrame:
    """Find headers that differ from the most common header at that position across uploads.

    Columns are read by position, so swapped columns would otherwise go undetected.
    """
    position_key = ["sheet_name", "column_no"]
    headers = (
        grid.filter(grids.sheet_kind().isNotNull() & grids.may_be_header())
        .groupBy(*UPLOAD_KEY, "sheet_name")
        .agg(min_by("cells", "row_no").alias("cells"))
        .withColumn("column_no", explode(sequence(lit(1), grids.sheet_width())))
        .withColumn("heading", try_element_at("cells", "column_no"))
    )
    header_counts = headers.groupBy(*position_key, "heading").agg(
        count("heading").alias("votes")
    )
    expected_headers = first_per_key(
        header_counts, position_key, {"votes": DESCENDING, "heading": ASCENDING}
    ).select(*position_key, col("heading").alias("usual_heading"))
    # Safe to broadcast: one expected header for each of the 61 columns across the three sheets.
    return (
        headers.join(broadcast(expected_headers), position_key)
        .filter(~col("heading").eqNullSafe(col("usual_heading")))
        .select(*UPLOAD_KEY, *position_key, "heading", "usual_heading")
    )


def reconcile_raised_counts(raised: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the months and customer groups where rollup and incident table counts differ."""
    combined = union_all(
        raised.select("month_year", GROUP, col("total_raised").alias("rollup_total")),
        incidents.selectExpr(
            "month_year_opened AS month_year", GROUP, "1 AS incident_total"
        ),
    )
    rollup_total = default_zero("rollup_total")
    incident_total = default_zero("incident_total")
    found_in = first_matching_key(
        {
            "rollup": col("incident_total").isNull(),
            "incidents": col("rollup_total").isNull(),
            "both": lit(True),
        }
    )
    return (
        combined.groupBy("month_year", GROUP)
        .agg(*sums("rollup_total", "incident_total"))
        .withColumns(
            {
                "rollup_total": rollup_total,
                "incident_total": incident_total,
                "difference": rollup_total - incident_total,
                "found_in": found_in,
            }
        )
        .filter(col("difference") != 0)
    )


def find_untracked_incidents(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Find new tickets that appear only in raised sheets, or only in closed or backlog sheets."""
    occurrences = union_all(
        rows.filter(col("incident_code").isNotNull()).select(
            "incident_code", "sheet_kind", "modified_at"
        ),
        stored.select("incident_code"),
    )
    finding = first_matching_key(
        {
            "raised_only": col("raised_rows") == col("row_count"),
            "never_raised": col("raised_rows") == 0,
        }
    )
    measures = {
        "is_stored": bool_or(col("sheet_kind").isNull()),
        "raised_rows": count_if(col("sheet_kind") == RAISED),
        "row_count": count("sheet_kind"),
        "first_seen": F.min("modified_at"),
        "last_seen": F.max("modified_at"),
    }
    return (
        occurrences.groupBy("incident_code")
        .agg(*named(measures))
        .filter(~col("is_stored") & finding.isNotNull())
        .select(
            "incident_code",
            finding.alias("finding"),
            "row_count",
            "first_seen",
            "last_seen",
        )
    )


def find_dropped_backlog(rows: DataFrame) -> DataFrame:
    """Find tickets that left the backlog reports without closing, and so stay open indefinitely."""
    backlog = rows.filter(col("sheet_kind") == BACKLOG)
    latest_report_time = backlog.agg(F.max("modified_at")).scalar()
    tracked_codes = (
        rows.filter(col("sheet_kind") == CLOSED)
        .unionByName(backlog.filter(col("modified_at") == latest_report_time))
        .select("incident_code")
        .distinct()
    )
    valid_backlog = backlog.filter(col("incident_code").isNotNull())
    deduplicated = first_per_key(
        valid_backlog, ["incident_code", *UPLOAD_KEY], LATEST_ROW
    )
    recency = struct(latest_report_time - col("modified_at"), "file_path")
    return (
        deduplicated.join(tracked_codes, "incident_code", "anti")
        .withColumn("recency", recency)
        .groupBy("incident_code")
        .agg(
            min_by(struct(GROUP, "support_group"), "recency").alias("last"),
            F.max("modified_at").alias("last_seen"),
            count("*").alias("uploads"),
        )
        .select("incident_code", "last.*", "last_seen", "uploads")
    )


def unmapped_departments(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Report unmapped department codes with the reason, counts and most common raw value."""
    code = split_department("client_dept")["department_code"]
    reason = first_matching_key(
        {
            "no_code": col("department_code").isNull(),
            "not_in_map": col("listed").isNull(),
            "no_name": lit(True),
        }
    )
    unmapped = (
        rows.filter((col("sheet_kind") != RAISED) & col("client_dept").isNotNull())
        .withColumn("department_code", code)
        .join(
            prepare_lookup(departments.withColumn("listed", lit(True))),
            "department_code",
            "left",
        )
        .filter(col("department_name").isNull())
        .withColumn("reason", reason)
    )
    key = ["department_code", "reason"]
    # Count by raw value and by incident in one pass; each grouping set nulls the other's column.
    counts = unmapped.groupingSets(
        [[*key, "client_dept"], [*key, "incident_code"]],
        *key,
        "client_dept",
        "incident_code"
    ).agg(count("*").alias("tally"))
    value_count = when(col("client_dept").isNotNull(), col("tally"))
    most_common = F.min(
        when(value_count.isNotNull(), struct(-value_count, "client_dept"))
    )
    return counts.groupBy(*key).agg(
        F.sum(value_count).alias("row_count"),
        count("incident_code").alias("incidents"),
        most_common["client_dept"].alias("common_text"),
    )


def find_calendar_gaps(
    calendar: DataFrame, incidents: DataFrame, raised: DataFrame
) -> DataFrame:
    """Find missing calendar dates and the counts they add to the charts' undated bucket."""
    combined = union_all(
        incidents.selectExpr("clean_date", "1 AS incidents"),
        raised.select("clean_date", "total_raised"),
    )
    daily = materialize(
        combined.groupBy("clean_date").agg(*sums_or_zero("incidents", "total_raised"))
    )
    return (
        calendar_spanning(daily)
        .join(calendar, "cal_date", "anti")
        .join(daily.withColumnRenamed("clean_date", "cal_date"), "cal_date", "left")
        .fillna(0)
    )
