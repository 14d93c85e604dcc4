"""Infer each upload's reporting month, which cannot be derived from its upload timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from ticketmill.operators.precedence import DESCENDING, first_per_key
from ticketmill.schemas import UPLOAD_KEY


def infer_report_months(incidents: DataFrame) -> DataFrame:
    """Return each upload's ``report_month``: the most common opening month of its scored rows.

    Ties resolve to the later month.
    """
    month = col("month_year_opened").alias("report_month")
    counts = incidents.groupBy(*UPLOAD_KEY, month).count()
    sort_order = {"count": DESCENDING, "report_month": DESCENDING}
    return first_per_key(counts, UPLOAD_KEY, sort_order).drop("count")


def find_stale_uploads(months: DataFrame) -> DataFrame:
    """Find uploads from :func:`infer_report_months` that arrived after a later month's report."""
    # The single-partition window and the broadcast are small: one row per calendar month.
    month_window = Window.partitionBy(lit(0)).orderBy("report_month")
    superseded_at = F.min("first_sent").over(
        month_window.rowsBetween(1, Window.unboundedFollowing)
    )
    first_uploads = months.groupBy("report_month").agg(
        F.min("modified_at").alias("first_sent")
    )
    cutoffs = broadcast(first_uploads.withColumn("overtaken_at", superseded_at))
    stale_uploads = months.join(cutoffs, "report_month").filter(
        "modified_at > overtaken_at"
    )
    return stale_uploads.select(*UPLOAD_KEY)
