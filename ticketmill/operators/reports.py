"""Transform report rows into the incident fact table, the raised rollup and rejected rows.

*Report rows* are a sheet's named string columns plus ``sheet_kind`` and the lineage columns
(``file_path``, ``modified_at``, ``row_no``), which together identify a row. Workbooks, grids and
tables are all normalised to this schema.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from ticketmill.functions import first_matching_key, named
from ticketmill.functions.departments import split_department
from ticketmill.functions.sla import (
    is_known_priority,
    priority_counts,
    sla_met,
    sla_threshold,
)
from ticketmill.functions.times import (
    truncate_to_day,
    hours_between,
    truncate_to_month,
    parse_timestamp,
)
from ticketmill.operators.departments import lookup_department
from ticketmill.operators.frames import union_all, with_non_null_column
from ticketmill.policy import RAISED
from ticketmill.schemas import GROUP, INCIDENTS, ORIGIN, RAISED_ROLLUP, UPLOAD_KEY

# Report row columns required by the raised rollup and the incident fact table.
RAISED_INPUT_COLUMNS = (
    "sheet_kind",
    *UPLOAD_KEY,
    "incident_code",
    GROUP,
    "creation_tstamp",
    "priority",
)
INCIDENT_INPUT_COLUMNS = (
    *RAISED_INPUT_COLUMNS,
    "row_no",
    "resolution_tstamp",
    "inc_type",
    "client_dept",
)


def tag_source(sheet: DataFrame, kind: str) -> DataFrame:
    """Add a ``sheet_kind`` column identifying the source sheet."""
    return sheet.withColumn("sheet_kind", lit(kind))


def union_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union one DataFrame per sheet kind into report rows."""
    rows = union_all(*[tag_source(sheet, kind) for kind, sheet in sheets.items()])
    return (
        rows
        if RAISED in sheets
        else rows.withColumn("urgency", lit(None).cast("string"))
    )


def score_incidents(rows: DataFrame) -> DataFrame:
    """Return valid closed and backlog rows with their dates, duration and SLA outcome.

    A valid row has an incident code, a parseable creation time and a known priority. Duration and
    outcome are null without a valid resolution time, regardless of the incident's age.
    """
    candidates = rows.filter(
        ~_is_raised() & col("incident_code").isNotNull() & is_known_priority("priority")
    )
    return (
        with_non_null_column(
            candidates, "creation_tstamp", parse_timestamp("creation_tstamp")
        )
        .withColumn("resolution_tstamp", parse_timestamp("resolution_tstamp"))
        .withColumnRenamed("sheet_kind", "backlog_indicator")
        .withColumns(
            {
                "clean_date": truncate_to_day("creation_tstamp"),
                "month_year_opened": truncate_to_month("creation_tstamp"),
                "month_year_closed": truncate_to_month("resolution_tstamp"),
                "time_to_resolution": hours_between(
                    "creation_tstamp", "resolution_tstamp"
                ),
                "sla_threshold": sla_threshold("priority"),
            }
        )
        .withColumn("sla_met", sla_met("time_to_resolution", "sla_threshold"))
    )


def incident_fact(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Map valid closed and backlog rows to the incident table schema plus lineage columns."""
    incidents = score_incidents(rows).withColumns(split_department("client_dept"))
    return lookup_department(incidents, departments).select(
        *INCIDENTS.names, *ORIGIN.names
    )


def filter_valid_raised(rows: DataFrame) -> DataFrame:
    """Keep raised rows with a customer group and a valid creation date, added as ``clean_date``."""
    candidates = rows.filter(_is_raised() & col(GROUP).isNotNull())
    return with_non_null_column(
        candidates, "clean_date", truncate_to_day(parse_timestamp("creation_tstamp"))
    )


def aggregate_raised_daily(rows: DataFrame) -> DataFrame:
    """Count raised incidents per upload, day and customer group.

    Grouping by upload avoids double-counting a re-uploaded month. ``total_raised`` counts rows with
    an incident code, so it may differ from the sum of the four priority counts.
    """
    return (
        filter_valid_raised(rows)
        .groupBy(*UPLOAD_KEY, "clean_date", GROUP)
        .agg(count("incident_code").alias("total_raised"), *named(priority_counts()))
        .withColumn("month_year", truncate_to_month("clean_date"))
        .select(*UPLOAD_KEY, *RAISED_ROLLUP.names)
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return rows that fail validation, with all columns plus ``reason`` and ``bad_value``."""
    reason = first_matching_key(
        {
            "missing_code": ~_is_raised() & col("incident_code").isNull(),
            "bad_creation_time": parse_timestamp("creation_tstamp").isNull(),
            "unknown_priority": ~_is_raised() & ~is_known_priority("priority"),
            "missing_group": _is_raised() & col(GROUP).isNull(),
        }
    )
    bad_value = when(col("reason") == "bad_creation_time", col("creation_tstamp")).when(
        col("reason") == "unknown_priority", col("priority")
    )
    rejected = rows.withColumn("reason", reason).filter(col("reason").isNotNull())
    return rejected.withColumn("bad_value", bad_value)


def _is_raised() -> Column:
    return col("sheet_kind") == RAISED
