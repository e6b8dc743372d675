"""Read and convert Excel workbooks in parallel.

The file format limits a sheet's size and a zipped sheet is not splittable, so each workbook is one unit of
work. Its rows are emitted only after it has been read in full.
"""

import csv
import io
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollbook.functions.paths import build_csv_key
from rollbook.functions.text import MISSING_MARKER
from rollbook.sources.files import FileSet, files_from_listing
from rollbook.sources.readers import ReadResult, read_files
from rollbook.sources.storage import Folder, open_folder
from rollbook.sources.tasks import flat_map_rows
from rollbook.sources.xlsx import CorruptWorkbookError, Sheet, read_first_sheet

_CELL_SCHEMA = "row_no int, column_no int, header string, cell_value string"
_OUTCOME_SCHEMA = """
    object_key string, status string, output_key string,
    row_count bigint, column_count int, filled_cells bigint, output_bytes bigint, error string
"""


def is_workbook(key: Column) -> Column:
    """Return whether an object key ends in ``.xlsx`` or ``.xls`` (case-sensitive)."""
    return key.endswith(".xlsx") | key.endswith(".xls")


def select_workbooks(files: FileSet) -> FileSet:
    """Return the workbooks at the top level of a directory."""
    return files.top_level().where(is_workbook(col("object_key")))


def read_cells(workbooks: FileSet) -> ReadResult:
    """Return one row per non-empty cell below the header row of each ``.xlsx``, regardless of its columns.

    ``row_no`` is the offset from the header row and ``column_no`` is 1 for column A.
    """
    return read_files(
        workbooks.where(col("object_key").endswith(".xlsx")), _parse_cells, _CELL_SCHEMA
    )


def write_as_csv(workbooks: FileSet, store_uri: str, prefix: str) -> DataFrame:
    """Write each workbook's first sheet to ``prefix`` + stem + ``.csv`` under ``store_uri``, and return its status.

    ``status`` is converted, empty (no values), failed or unsupported (the binary ``.xls`` format).
    Only converted workbooks produce a file, so an ``.xls`` never overwrites the CSV of an ``.xlsx`` with the same stem.
    The files are written each time the result is evaluated, so materialize it once and read that copy.
    """
    input_df = workbooks.contents().withColumn(
        "output_key", build_csv_key(col("object_key"), prefix)
    )
    convert = partial(_convert_workbook, open_folder(workbooks.spark, store_uri))
    return flat_map_rows(input_df, convert, _OUTCOME_SCHEMA)


def converted_files(outcomes_df: DataFrame, store_uri: str) -> FileSet:
    """Return only the CSV files written by a conversion, without listing the output directory."""
    converted_df = outcomes_df.where("status = 'converted'")
    return files_from_listing(
        converted_df.selectExpr(
            "output_key AS object_key", "output_bytes AS size_bytes"
        ),
        store_uri,
    )


def _parse_cells(content: bytes) -> dict[str, list]:
    sheet = read_first_sheet(content)
    header_row = min(sheet, default=0)
    header = sheet.pop(header_row, {})
    column_numbers = [column_no for row in sheet.values() for column_no in row]
    return {
        "row_no": [row_no - header_row for row_no, row in sheet.items() for _ in row],
        "column_no": column_numbers,
        "header": [header.get(column_no) for column_no in column_numbers],
        "cell_value": [value for row in sheet.values() for value in row.values()],
    }


def _convert_workbook(
    store: Folder, object_key: str, file_bytes: bytes, output_key: str
) -> list[dict]:
    def build_outcome(status: str, **details) -> list[dict]:
        return [{"object_key": object_key, "status": status, **details}]

    if not object_key.endswith(".xlsx"):
        return build_outcome(
            "unsupported", error="the binary .xls format is not supported"
        )
    try:
        sheet = read_first_sheet(file_bytes)
    except CorruptWorkbookError as exc:
        return build_outcome("failed", error=str(exc))
    if not sheet:
        return build_outcome("empty", error="the first sheet holds no value")

    header_row = min(sheet)
    last_row = max(sheet)
    column_count = max(map(max, sheet.values()))
    with store.create(output_key) as stream:
        bytes_written = stream.write(
            _csv_bytes(sheet, header_row, last_row, column_count)
        )
    filled_cells = sum(map(len, sheet.values())) - len(sheet[header_row])
    stats = {
        "row_count": last_row - header_row,
        "column_count": column_count,
        "filled_cells": filled_cells,
    }
    return build_outcome(
        "converted", output_key=output_key, output_bytes=bytes_written, **stats
    )


def _csv_bytes(
    sheet: Sheet, header_row: int, last_row: int, column_count: int
) -> bytes:
    column_numbers = range(1, column_count + 1)
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow(
        [sheet[header_row].get(column_no, "") for column_no in column_numbers]
    )
    for row_no in range(header_row + 1, last_row + 1):
        row = sheet.get(row_no, {})
        writer.writerow(
            [row.get(column_no, MISSING_MARKER) for column_no in column_numbers]
        )
    return buffer.getvalue().encode()
