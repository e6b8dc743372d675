"""Unoptimized standard-library reference implementations of the file jobs, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from rollbook.plans.apprentices.layout import RECORD_LAYOUT, REGION_LABELS

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_DATE_PATTERN = r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)"


def text(value: str | None) -> str | None:
    value = (value or "").strip(" \t")
    return None if value in ("", "NA") else value


def integer(value: str | None) -> int | None:
    value = text(value) or ""
    return (
        int(float(value))
        if re.fullmatch(NUMBER_PATTERN, value) and abs(float(value)) < 2**31
        else None
    )


def _parse_date(value: str | None, *patterns: str) -> date | None:
    for pattern in patterns:
        if match := re.match(pattern, text(value) or "", re.ASCII):
            parts = {name: int(digits) for name, digits in match.groupdict().items()}
            try:
                return datetime(
                    *(parts.get(name, 0) for name in ("y", "m", "d", "hh", "mm", "ss"))
                ).date()
            except ValueError:
                return None
    return None


def slashed_date(value: str | None) -> date | None:
    return _parse_date(
        value, r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})", _ISO_DATE_PATTERN
    )


def spaced_date(value: str | None) -> date | None:
    return _parse_date(
        value,
        r"(?P<m>\d\d?) +(?P<d>\d\d?) +(?P<y>\d{4}) +(?P<hh>\d\d?):(?P<mm>\d\d?):(?P<ss>\d\d?)",
        _ISO_DATE_PATTERN,
    )


def snapshot_date(value: str | None) -> date | None:
    return _parse_date(
        value,
        r"(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)\Z",
        r"(?P<y>\d{4})[-/.](?P<m>\d\d?)[-/.](?P<d>\d\d?)\Z",
    )


def csv_table(content: bytes) -> list[list[str]] | None:
    """Parse CSV bytes into a trimmed header followed by data records. Return ``None`` if the file is unreadable."""
    try:
        records = [
            record
            for record in csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
            if record
        ]
    except UnicodeDecodeError:
        return None
    return (
        [[name.strip(" \t") for name in records[0]], *records[1:]] if records else None
    )


def tab_table(content: bytes) -> list[list[str]] | None:
    try:
        lines = (
            content[2:]
            .decode({b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be"}[content[:2]])
            .split("\r\n")
        )
    except (KeyError, UnicodeDecodeError):
        return None
    header, *records = (line.split("\t") for line in lines if line)
    return [[name.strip(" ") for name in header], *records]


def get_field(header: list, record: list, name: str) -> str | None:
    return dict(zip(header, record)).get(name) if header.count(name) == 1 else None


def parse_extract_records(object_key: str, table: list[list] | None) -> list[dict]:
    parsers = {"string": text, "int": integer, "date": slashed_date}
    header, *records = table or [[]]
    return [
        {
            column.name: (
                spaced_date
                if column.name == "start_date"
                else parsers[column.data_type]
            )(get_field(header, record, column.extract_header))
            for column in RECORD_LAYOUT
        }
        | {"source_file": object_key.rsplit("/", 1)[-1]}
        for record in records
    ]


def parse_snapshot_records(table: list[list] | None) -> list[dict]:
    parsers = {"string": text, "int": integer, "date": snapshot_date}
    header, *records = table or [[]]
    return [
        {
            column.name: parsers[column.data_type](
                get_field(header, record, column.snapshot_header)
            )
            for column in RECORD_LAYOUT
        }
        | {"source_file": text(get_field(header, record, "source_file"))}
        for record in records
    ]


def sheet_table(content: bytes) -> list[list] | None:
    """Parse the first sheet into equal-width rows, from the header to the last non-empty row.

    Return ``None`` if the workbook is corrupt.
    """
    try:
        package = zipfile.ZipFile(io.BytesIO(content))

        def read_elements(part: str, tag: str) -> list:
            return (
                minidom.parseString(package.read(part)).getElementsByTagName(tag)
                if part in package.namelist()
                else []
            )

        first_sheet_rel_id = read_elements("xl/workbook.xml", "sheet")[0].getAttribute(
            "r:id"
        )
        relationships = {
            rel.getAttribute("Id"): rel
            for rel in read_elements("xl/_rels/workbook.xml.rels", "Relationship")
        }
        rows = read_elements(
            "xl/"
            + relationships[first_sheet_rel_id]
            .getAttribute("Target")
            .removeprefix("/xl/"),
            "row",
        )
    except (zipfile.BadZipFile, ExpatError):
        return None

    def get_inner_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    shared_strings = [
        get_inner_text(item, "t")
        for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in read_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    from_1904 = (
        read_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )

    cells = {}
    for row_index, row in enumerate(rows, start=1):
        for cell_index, cell in enumerate(row.childNodes):
            cell_type = cell.getAttribute("t")
            value = get_inner_text(cell, "v") or get_inner_text(cell, "t")
            if cell_type == "s":
                value = shared_strings[int(value)]
            elif cell_type == "b":
                value = ["FALSE", "TRUE"][int(value)]
            elif (
                value
                and not cell_type
                and format_ids[int(cell.getAttribute("s") or 0)] in ("14", "22", "164")
            ):
                epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
                value = str(
                    epoch + timedelta(seconds=round(float(value) * 86400))
                ).replace(" 00:00:00", "")
            if cell_type != "e" and text(value):
                column = (
                    ord(cell.getAttribute("r")[0]) - ord("A")
                    if cell.getAttribute("r")
                    else cell_index
                )
                cells[int(row.getAttribute("r") or row_index), column] = text(value)
    if not cells:
        return []
    row_numbers, columns = zip(*cells)
    row_range = range(min(row_numbers), max(row_numbers) + 1)
    return [
        [cells.get((row, column)) for column in range(max(columns) + 1)]
        for row in row_range
    ]


def get_fiscal_year(record: dict) -> int | None:
    return record["fiscal_year"] and record["fiscal_year"].year


def compute_regional_growth(records: list[dict]) -> list[tuple]:
    totals = defaultdict(Counter)
    for record in records:
        region = REGION_LABELS.get(record["region"], record["region"])
        totals[region][get_fiscal_year(record)] += (
            record["total_apprentice_number"] or 0
        )
    report = []
    for region, yearly_totals in totals.items():
        prev_total = None
        for year in sorted(yearly_totals, key=lambda year: year or 10_000):
            report.append(
                (
                    region,
                    year,
                    yearly_totals[year],
                    prev_total,
                    (
                        (yearly_totals[year] - prev_total) / prev_total * 100
                        if prev_total
                        else None
                    ),
                )
            )
            prev_total = yearly_totals[year]
    return report


def infer_column_type(values: list[str]) -> str:
    def is_valid_datetime(value: str, pattern: str) -> bool:
        return bool(_parse_date(value, pattern + r"\Z"))

    type_predicates = {
        "empty": lambda value: False,
        "boolean": lambda value: value
        in "T F TRUE FALSE True False true false".split(),
        "number": lambda value: re.fullmatch(NUMBER_PATTERN, value)
        and not re.match("0[0-9]", value),
        "date": lambda value: is_valid_datetime(value, _ISO_DATE_PATTERN),
        "timestamp": lambda value: is_valid_datetime(value, _ISO_DATE_PATTERN)
        or is_valid_datetime(
            value, _ISO_DATE_PATTERN + r"[ T](?P<hh>\d\d):(?P<mm>\d\d):(?P<ss>\d\d)"
        ),
    }
    return next(
        (
            name
            for name, predicate in type_predicates.items()
            if all(map(predicate, values))
        ),
        "text",
    )


def snake_case(header: str) -> str:
    name = (
        re.sub("[^A-Za-z0-9]+", "_", re.sub("([a-z0-9])([A-Z])", r"\1_\2", header))
        .strip("_")
        .lower()
    )
    return name if name[:1].isalpha() else f"x{name}"
