"""CSV export of the incidents table with ISO dates, partitioned by opening month.

Each export is written as a new version under the export folder and supersedes the previous one
once committed. Readers never see a partial export or stale partitions from an earlier one.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from ticketmill.functions.times import format_iso
from ticketmill.schemas import DATE, INCIDENTS, TEXT, TIMESTAMP, schema
from ticketmill.sources.filesystem import escape_glob
from ticketmill.sources.versions import VersionedFolder

_TEMPORAL_COLUMNS = [
    column.name for column in INCIDENTS if column.dataType in (DATE, TIMESTAMP)
]
_PARTITION_COLUMN = "opened_month"
EXPORT_SCHEMA = schema(
    **{c.name: TEXT if c.name in _TEMPORAL_COLUMNS else c.dataType for c in INCIDENTS}
)

# RFC 4180 quoting. Nulls are written as empty fields, and empty strings as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap each file at a size suitable for a single task.
_ROWS_PER_FILE = 1_000_000


def export_incidents(incidents: DataFrame, folder: str) -> str:
    """Export incidents as a new CSV version under ``folder`` and return the version's path."""
    export_df = (
        incidents.select(*INCIDENTS.names)
        .hint("rebalance", "month_year_opened")
        .withColumn(_PARTITION_COLUMN, date_format("month_year_opened", "yyyy-MM"))
        .withColumns({name: format_iso(name) for name in _TEMPORAL_COLUMNS})
    )
    with VersionedFolder(incidents.sparkSession, folder).new_version(
        "export"
    ) as version:
        writer = export_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.partitionBy(_PARTITION_COLUMN).csv(version.path)
    return version.path


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest committed export under ``folder``, with dates and timestamps as strings."""
    versions = VersionedFolder(spark, folder).versions()
    if not versions:
        raise FileNotFoundError(f"{folder} holds no complete export.")
    # Spark reads a field equal to nullValue as null even when it is quoted. The default is the
    # empty string, so use a sentinel that cannot occur in the data.
    reader = spark.read.schema(
        schema(EXPORT_SCHEMA, **{_PARTITION_COLUMN: TEXT})
    ).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(escape_glob(versions[-1].path)).drop(_PARTITION_COLUMN)
