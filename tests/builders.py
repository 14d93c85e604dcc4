"""Builders for small test inputs. All names, codes and text are synthetic."""

import io
import os
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.policy import SHEET_NAMES
from ticketmill.schemas import SHEET_COLUMNS, TABLES, TEXT, schema, sheet_schema

JANUARY = date(2022, 1, 1)
MONDAY = datetime(2022, 1, 3)
REPORT_ROW_SCHEMA = schema(sheet_schema("raised"), sheet_kind=TEXT)
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 a number format that resembles a date.
_STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
    <numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
    <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
    <cellStyleXfs><xf numFmtId="22"/></cellStyleXfs><cellXfs>
    <xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>
    </cellXfs></styleSheet>"""


def code(number: int) -> str:
    return f"INC{number:012}"


def ticket(incident_code: str | None, kind: str = "closed", **cells) -> dict:
    """Build a report row with valid defaults, overridden by ``cells``."""
    return {
        "incident_code": incident_code,
        "customer_company_group": "A",
        "creation_tstamp": "03/01/2022 08:00",
        "resolution_tstamp": "03/01/2022 10:00" if kind == "closed" else None,
        "priority": "Alta",
        "client_dept": "Systems (OPS)",
        "sheet_kind": kind,
        "file_path": "january.xlsx",
        "modified_at": datetime(2022, 2, 1),
        "row_no": 1,
    } | cells


def stored(incident_code: str, created: datetime = MONDAY, **cells) -> dict:
    """Build a closed incident table row with no resolution data, overridden by ``cells``."""
    return {
        "incident_code": incident_code,
        "clean_date": created.date(),
        "month_year_opened": created.date().replace(day=1),
        "month_year_closed": JANUARY,
        "customer_company_group": "A",
        "creation_tstamp": created,
        "priority": "Alta",
        "sla_threshold": 8,
        "backlog_indicator": "closed",
    } | cells


def rollup(day: date, group: str, total: int, critical: int = 0) -> dict:
    """Build a daily rollup row."""
    counts = (total, critical, 0, 0, 0)
    return dict(
        zip(TABLES["stored_raised"].names, (day.replace(day=1), day, group, *counts))
    )


def make_upload_metadata(month: int) -> dict:
    """Build metadata for a file uploaded on the first day of ``month`` in 2022."""
    return {"file_path": f"{month}.xlsx", "modified_at": datetime(2022, month, 1)}


def make_opening_periods(*entries: tuple) -> list[dict]:
    """Build ``site_hours`` rows from ``(site, weekday, opening minute, closing minute)`` tuples."""
    return [
        dict(zip(TABLES["site_hours"].names, (n, *row)))
        for n, row in enumerate(entries)
    ]


def holidays(*entries: tuple) -> list[dict]:
    """Build ``site_holidays`` rows from ``(site, day)`` tuples."""
    return [
        dict(zip(TABLES["site_holidays"].names, (n, *row)))
        for n, row in enumerate(entries)
    ]


def make_arrow_table(rows: Sequence[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_dataframe(
    spark: SparkSession,
    rows: Sequence[dict],
    table_schema: StructType = REPORT_ROW_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, table_schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_upload(path: Path, content: bytes, modified_at: datetime) -> Path:
    """Write a file and set its modification time to ``modified_at``, interpreted as UTC."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = modified_at.replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))
    return path


def make_file_row(
    path: str, content: bytes, modified_at: datetime = datetime(2022, 2, 1)
) -> dict:
    return {
        "file_path": path,
        "modified_at": modified_at,
        "file_size": len(content),
        "file_bytes": content,
    }


def make_report_sheets(
    tickets: Sequence[dict], banner_rows: int = 1
) -> dict[str, list[list]]:
    """Build the three sheets of a monthly report as rows of cells, keyed by sheet name."""

    def build_data_rows(kind: str) -> list[list]:
        sheet_tickets = [cells for cells in tickets if cells["sheet_kind"] == kind]
        return [
            [cells.get(name) for name in SHEET_COLUMNS[kind]] for cells in sheet_tickets
        ]

    return {
        sheet_name: [["Monthly report", None, "2022"] for _ in range(banner_rows)]
        + [[name.title() for name in SHEET_COLUMNS[kind]]]
        + build_data_rows(kind)
        for kind, sheet_name in SHEET_NAMES.items()
    }


def make_report(tickets: Sequence[dict], banner_rows: int = 1) -> bytes:
    return make_workbook(make_report_sheets(tickets, banner_rows))


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared: bool = True
) -> bytes:
    """Build an xlsx file from string, numeric and datetime cell values."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, datetime):
            serial = (value - datetime(1899, 12, 30)) / timedelta(days=1)
            return f'<c r="{address}" s="{1 + value.minute % 2}"><v>{serial}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'
        if shared:
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(65 + n)}{row_no}", v)
            for n, v in enumerate(values)
            if v is not None
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheet_xml = {
        name: "".join(render_row(*r) for r in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return make_workbook_from_xml(sheet_xml, list(shared_strings))


def make_workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = (), properties: str = ""
) -> bytes:
    """Build an xlsx file from raw XML for each sheet's rows and each shared string."""

    def render_relationships(targets: Sequence[tuple[str, str]]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for n, (kind, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'

    # Number the parts in reverse sheet order to simulate a workbook whose sheets were reordered.
    sheet_paths = [
        f"xl/worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))
    ]
    sheet_elements = "".join(
        f'<sheet name={quoteattr(sheet_name)} sheetId="{n + 1}" r:id="rId{n}"/>'
        for n, sheet_name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f"{properties}<sheets>{sheet_elements}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            [("worksheet", f"/{sheet_path}") for sheet_path in sheet_paths]
            + [("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">'
        f"{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    for sheet_path, rows in zip(sheet_paths, sheets.values()):
        parts[sheet_path] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def department_map(path: Path, *entries: tuple) -> str:
    """Write a department map from ``(code, name)`` entries, using a nonstandard column order."""
    headers = [
        "Ruta Departamentos - Desc.2",
        "Departamento Desc.",
        "Departamento Código",
    ]
    rows = [[name, "unused", dept_code] for dept_code, name in entries]
    path.write_bytes(make_workbook({"Map": [headers, *rows], "Old map": [["ignored"]]}))
    return str(path)
