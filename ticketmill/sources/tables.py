"""Batch and streaming readers for the input tables in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ticketmill.operators.reports import union_sheets
from ticketmill.policy import SHEET_NAMES
from ticketmill.schemas import TABLES
from ticketmill.sources.filesystem import HadoopPath, escape_glob

FILE_STREAM_OPTIONS = {
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Split a large backlog of files into micro-batches that commit independently.
    "maxBytesPerTrigger": str(2**40),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    null_exprs = [
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
    ]
    return spark.range(0).limit(0).selectExpr(*null_exprs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`ticketmill.schemas.TABLES`."""
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(escape_glob(get_table_path(data_dir, name)))
    # Spark moves partition columns to the end, so restore the schema's column order.
    return df if df.columns == schema.names else df.select(*schema.names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    path = get_table_path(data_dir, name)
    pattern = escape_glob(path)
    if HadoopPath(spark, path).is_file():
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent_dir, _, file_name = pattern.rpartition("/")
        pattern = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(TABLES[name])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(pattern)
    )


def read_report_rows(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Read and union the given sheet kinds (default: all three), tagged with ``sheet_kind``."""
    kinds = kinds or SHEET_NAMES
    return union_sheets(
        {kind: read_table(spark, data_dir, f"{kind}_sheet") for kind in kinds}
    )


def stream_report_rows(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    """Return the streaming equivalent of :func:`read_report_rows`."""
    kinds = kinds or SHEET_NAMES
    return union_sheets(
        {kind: stream_table(spark, data_dir, f"{kind}_sheet") for kind in kinds}
    )
