"""Builders for small test inputs. All names, numbers and corrupt files are synthetic."""

import csv
import io
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.apprentices.layout import RAW_SCHEMA
from rollbook.sources.files import FILE_SCHEMA, TableFileSet, files_from_table
from rollbook.sources.tasks import arrow_schema

DEFAULT_TIMESTAMP = datetime(2021, 10, 4, 9, 30)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style indexes in the generated workbooks.
BUILT_IN_DATE = 1
CUSTOM_DATE = 2
CUSTOM_NUMBER = 3
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
    <numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy"/>
    <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def create_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(schema)), schema
    )


def write_parquet(path: Path, rows: list[dict], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(schema)), path)


def build_delivered_row(**values) -> dict:
    return {"source_file": "a.csv", "delivered_at": DEFAULT_TIMESTAMP, **values}


def create_delivered_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, [build_delivered_row(**row) for row in rows], RAW_SCHEMA)


def build_file_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"object_key": key, "modified_at": DEFAULT_TIMESTAMP, "file_bytes": content}
        for key, content in files.items()
    ]


def build_packed_files(
    spark: SparkSession, files: dict[str, bytes], **options
) -> TableFileSet:
    return files_from_table(
        create_df(spark, build_file_rows(files), FILE_SCHEMA), **options
    )


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write files under a folder and return the folder's URI."""
    folder.mkdir(parents=True, exist_ok=True)
    for key, content in files.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    return f"file://{folder}"


def build_csv_bytes(
    records: list[list], line_terminator: str = "\r\n", quoting: int = csv.QUOTE_MINIMAL
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        records
    )
    return buffer.getvalue().encode()


def build_inline_string_rows(records: list[list]) -> str:
    """Build worksheet row XML with inline strings. ``None`` produces an empty cell."""

    def build_cell(value: str | None) -> str:
        if value is None:
            return "<c/>"
        return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t></is></c>'

    return "".join(
        f"<row>{''.join(map(build_cell, record))}</row>" for record in records
    )


def build_workbook(
    rows_xml: str, shared_strings: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook with ``rows_xml`` in its first tab, which is stored after a cover sheet in the archive."""

    def build_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, start=1)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    def build_sheet(row_elements: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{row_elements}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>
            <sheets><sheet name="Data" sheetId="2" r:id="r2"/><sheet name="Cover" sheetId="1" r:id="r1"/></sheets>
            </workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet(build_inline_string_rows([["Cover"]])),
        "xl/worksheets/sheet2.xml": build_sheet(rows_xml),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()
