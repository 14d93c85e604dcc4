"""Roll back uploads from both summary tables, as if they had never been loaded."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ticketmill.operators import reports
from ticketmill.operators.frames import union_all
from ticketmill.operators.joins import prepare_lookup
from ticketmill.operators.report_months import infer_report_months, find_stale_uploads
from ticketmill.operators.upsert import upsert, semi_join_on_key
from ticketmill.schemas import INCIDENTS, UPLOAD_KEY
from ticketmill.session import ScratchDirectory
from ticketmill.sources.keyed_table import KeyedTable
from ticketmill.sources.warehouse import Warehouse


class RollbackResult(NamedTuple):
    """The withdrawn ``uploads`` and the ``incidents`` whose current record came from them.

    Each incident has its ``withdrawn_path`` and an ``action``: ``restored``, along with the
    replacement record, or ``removed`` if there was no replacement.
    """

    uploads: DataFrame
    incidents: DataFrame


def roll_back_uploads(
    warehouse: Warehouse,
    rows: DataFrame,
    departments: DataFrame,
    baseline_incidents: DataFrame,
    baseline_raised: DataFrame,
    uploads: DataFrame | None = None,
) -> RollbackResult:
    """Roll back ``uploads``, which defaults to stale reports re-uploaded after newer ones.

    ``rows`` holds every report row loaded so far, and the baseline tables are the warehouse's
    initial state. Only keys whose current record came from a withdrawn upload are recomputed. Each
    table is updated in a single write, so rerunning the same call completes an interrupted job.
    """
    scratch = ScratchDirectory(warehouse.spark)
    upload_key = list(UPLOAD_KEY)
    if uploads is None:
        uploads = find_stale_uploads(
            scratch.save(infer_report_months(reports.score_incidents(rows)))
        )
    uploads = scratch.save(uploads.select(*upload_key).distinct())
    withdrawn = prepare_lookup(uploads)
    remaining = rows.join(withdrawn, upload_key, "anti")

    def roll_back_table(
        table: KeyedTable, baseline: DataFrame, recomputed: DataFrame
    ) -> DataFrame:
        key = list(table.spec.key)
        affected = table.read().join(withdrawn, upload_key, "semi")
        affected = scratch.save(
            affected.select(*key, col("file_path").alias("withdrawn_path"))
        )
        candidates = semi_join_on_key(baseline, affected, key), semi_join_on_key(
            recomputed, affected, key
        )
        replacements = scratch.save(upsert(*candidates, key, table.spec.precedence))
        if not affected.isEmpty():
            table.rewrite(
                lambda df: union_all(
                    df.join(withdrawn, upload_key, "anti"), replacements
                )
            )
        return affected.join(
            replacements.withColumn("action", lit("restored")), key, "left"
        )

    warehouse.withdrawn_uploads.put(uploads)
    roll_back_table(
        warehouse.raised, baseline_raised, reports.aggregate_raised_daily(remaining)
    )
    recomputed = reports.incident_fact(remaining, departments)
    incidents = roll_back_table(
        warehouse.incidents, baseline_incidents, recomputed
    ).fillna("removed", "action")
    code_column, *detail_columns = INCIDENTS.names
    columns = code_column, "action", "withdrawn_path", *detail_columns, "file_path"
    return RollbackResult(uploads, incidents.select(*columns))
