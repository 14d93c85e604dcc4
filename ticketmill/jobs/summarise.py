"""Dry run: preview what each workbook would load, without modifying the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from ticketmill.functions import named
from ticketmill.functions.measures import default_zero
from ticketmill.jobs.load import decode_uploads
from ticketmill.operators import grids, reports
from ticketmill.operators.frames import union_all
from ticketmill.operators.uploads import inspect_workbooks
from ticketmill.session import ScratchDirectory, materialize
from ticketmill.sources.department_map import read_departments
from ticketmill.sources.filesystem import HadoopPath
from ticketmill.sources.uploads import list_uploads, with_contents


@dataclass(frozen=True)
class WorkbookSummaries:
    """Summaries of a set of workbooks. ``file_path`` identifies the source file in each DataFrame.

    Attributes:
        files: every file with its ``problem``, which is null for valid files.
        incidents: the incident summary of each valid file, including duplicates.
        raised: the daily raised summary of each valid file.
        rejected: the rows of valid files that were excluded from the summaries.
    """

    files: DataFrame
    incidents: DataFrame
    raised: DataFrame
    rejected: DataFrame

    def write(self, output_dir: str) -> None:
        """Write the overview, both summaries and the rejected rows to a new folder as Parquet."""
        self.overview().write.parquet(f"{output_dir}/overview")
        self.incidents.write.parquet(f"{output_dir}/incidents")
        self.raised.write.parquet(f"{output_dir}/raised")
        self.rejected.write.parquet(f"{output_dir}/rejected")

    def overview(self) -> DataFrame:
        """Return one row of counts per file. The counts are null for invalid files."""
        metric_dfs = [
            self.incidents.selectExpr(
                "file_path",
                "1 AS fact_rows",
                "int(sla_met) AS met_rows",
                "int(NOT sla_met) AS breached_rows",
                "int(department_name IS NOT NULL) AS mapped_rows",
            ),
            self.rejected.selectExpr(
                "file_path", "int(sheet_kind != 'raised') AS rejected_rows"
            ),
            self.raised.selectExpr("file_path", "1 AS rollup_rows", "total_raised"),
        ]
        is_valid = F.max("problem").isNull()
        counts = {
            name: when(is_valid, default_zero(F.sum(name)))
            for df in metric_dfs
            for name in df.columns[1:]
        }
        return (
            union_all(self.files, *metric_dfs)
            .groupBy("file_path")
            .agg(F.max("problem").alias("problem"), *named(counts))
        )


def summarise_workbooks(files: DataFrame, departments: DataFrame) -> WorkbookSummaries:
    """Validate each file in strict mode (no extra sheets) and summarise the valid ones."""
    decoded = materialize(decode_uploads(files))
    uploads = materialize(inspect_workbooks(decoded, strict=True))
    rows = grids.report_rows(decoded, uploads)
    return WorkbookSummaries(
        files=uploads.select("file_path", "problem"),
        incidents=reports.incident_fact(rows, departments),
        raised=reports.aggregate_raised_daily(rows),
        rejected=reports.rejected_rows(rows),
    )


def summarise_paths(
    spark: SparkSession, paths: Sequence[str], department_map: str
) -> WorkbookSummaries:
    """Summarise the workbooks at ``paths``. Missing files get the problem ``not_found``."""
    exists = {path: HadoopPath(spark, path).exists() for path in paths}
    files = with_contents(
        list_uploads([path for path in exists if exists[path]], ScratchDirectory(spark))
    )
    summaries = summarise_workbooks(files, read_departments(spark, department_map))
    missing_files = spark.createDataFrame(
        [(path, "not_found") for path in exists if not exists[path]],
        summaries.files.schema,
    )
    return replace(summaries, files=summaries.files.unionByName(missing_files))
