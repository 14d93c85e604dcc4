"""Reader for the lookup table that maps department codes to names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from ticketmill.operators.departments import get_latest_departments
from ticketmill.schemas import ORG_MAP
from ticketmill.session import ScratchDirectory
from ticketmill.sources.filesystem import escape_glob
from ticketmill.sources.uploads import list_uploads, with_contents
from ticketmill.sources.workbooks import decode_workbooks

# Maps ORG_MAP column names to their worksheet headers.
COLUMN_HEADERS = {
    "departamento_codigo": "Departamento Código",
    "ruta_departamentos_desc_2": "Ruta Departamentos - Desc.2",
}


def read_departments(
    spark: SparkSession, path: str, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """Read one ``department_name`` per ``department_code`` from a workbook or a Parquet table.

    A workbook is decoded once and saved to ``scratch``, which defaults to a new directory that
    is kept until the application exits.
    """
    if path.lower().endswith(".xlsx"):
        return get_latest_departments(
            _read_first_sheet(path, scratch or ScratchDirectory(spark))
        )
    return get_latest_departments(spark.read.schema(ORG_MAP).parquet(escape_glob(path)))


def _read_first_sheet(path: str, scratch: ScratchDirectory) -> DataFrame:
    """Read the first sheet's data rows, using its header row to locate each column."""
    decoded_df = decode_workbooks(with_contents(list_uploads(path, scratch)))
    sheet_df = scratch.save(
        decoded_df.filter((col("sheet_no") == 1) & col("cells").isNotNull())
    )
    header_row = sheet_df.orderBy("row_no").first()
    if header_row is None:
        raise ValueError(f"The department map {path} is empty or not a workbook.")
    if missing := [
        header for header in COLUMN_HEADERS.values() if header not in header_row.cells
    ]:
        raise ValueError(f"The department map {path} lacks the columns {missing}.")
    return sheet_df.filter(col("row_no") > header_row.row_no).select(
        "row_no",
        *[
            get("cells", header_row.cells.index(header)).alias(name)
            for name, header in COLUMN_HEADERS.items()
        ],
    )
