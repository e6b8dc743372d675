"""The cell values of an ``.xlsx`` workbook's first sheet. This runs inside tasks, one workbook at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from rollbook.functions.text import NULL_MARKERS, PADDING

# The size of a worksheet and the built-in date and time formats, as the file format defines them.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}

_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)

# Row number -> column number -> value, both from 1. Missing cells and rows without a value are left out.
Sheet = dict[int, dict[int, str]]


class CorruptWorkbookError(ValueError):
    """The first sheet cannot be read to its end."""


class _WorkbookContext(NamedTuple):
    shared_strings: list[str]
    date_styles: set[str]
    dates_from_1904: bool


def read_first_sheet(content: bytes) -> Sheet:
    """The values of the first sheet in tab order, as text without padding.

    Numbers are as stored, formulas give their saved result, and date-formatted numbers become
    ``YYYY-MM-DD``, with the time unless it is midnight. Empty, ``NA`` and error cells are missing.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            book_path = _read_relationships(package, "")["officeDocument"]
            book = _parse_xml_part(package, book_path)
            parts = _read_relationships(package, book_path)
            first_tab = {
                _strip_namespace(name): value
                for name, value in book.findall("{*}sheets/{*}sheet")[0].items()
            }
            context = _WorkbookContext(
                [
                    _extract_rich_text(item)
                    for item in _stream(package, parts.get("sharedStrings"), "si")
                ],
                (
                    _find_date_style_ids(_parse_xml_part(package, parts["styles"]))
                    if "styles" in parts
                    else set()
                ),
                any(
                    options.get("date1904") in ("1", "true")
                    for options in book.iterfind("{*}workbookPr")
                ),
            )
            return _parse_sheet_rows(
                _stream(package, parts[first_tab["id"]], "row"), context
            )
    except _CORRUPTION_ERRORS as fault:
        raise CorruptWorkbookError(f"{type(fault).__name__}: {fault}") from fault


def _parse_sheet_rows(rows: Iterator[Element], context: _WorkbookContext) -> Sheet:
    sheet: Sheet = {}
    row_no = 0
    for row in rows:
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        for cell in row:
            address = cell.get("r")
            column_no = _parse_column_number(address) if address else column_no + 1
            value = _cell_text(cell, context).strip(PADDING)
            if value not in NULL_MARKERS:
                if not (0 < row_no <= MAX_ROWS and 0 < column_no <= MAX_COLUMNS):
                    raise ValueError(
                        f"row {row_no}, column {column_no} lies outside a sheet"
                    )
                sheet.setdefault(row_no, {})[column_no] = value
    return sheet


def _cell_text(cell: Element, context: _WorkbookContext) -> str:
    namespace = cell.tag[:-1]
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(map(_extract_rich_text, cell.findall(f"{namespace}is")))
    stored = cell.findtext(f"{namespace}v")
    if not stored or kind == "e":
        return ""
    if kind == "s":
        return context.shared_strings[int(stored)]
    if kind == "b":
        return "TRUE" if stored in ("1", "true") else "FALSE"
    if kind == "d":
        return _format_datetime(datetime.fromisoformat(stored).replace(tzinfo=None))
    if kind == "n":
        return (
            _format_serial_date(stored, context.dates_from_1904)
            if cell.get("s", "0") in context.date_styles
            else stored
        )
    return _unescape(stored)


def _format_serial_date(stored: str, from_1904: bool) -> str:
    days = float(stored)
    # The 1900 system counts a 29 February 1900 that never was, so later days are one too high.
    day_zero = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return _format_datetime(day_zero + timedelta(days=days))
    except OverflowError:
        return stored


def _format_datetime(moment: datetime) -> str:
    return (
        (moment + timedelta(seconds=0.5))
        .isoformat(" ", "seconds")
        .removesuffix(" 00:00:00")
    )


def _extract_rich_text(item: Element) -> str:
    """The text of a string item or of its runs, without phonetic hints."""
    namespace = item.tag[:-2]
    runs = [item, *item.findall(f"{namespace}r")]
    return _unescape("".join(run.findtext(f"{namespace}t", "") for run in runs))


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_style_ids(styles: Element) -> set[str]:
    codes = {
        int(entry.attrib["numFmtId"]): entry.get("formatCode", "")
        for entry in styles.iterfind("{*}numFmts/*")
    }

    def shows_date(format_id: int) -> bool:
        if format_id in codes:
            return any(
                letter in "dmyhs"
                for letter in _FORMAT_LITERALS.sub("", codes[format_id]).lower()
            )
        return format_id in _BUILT_IN_DATE_FORMATS

    cell_styles = enumerate(styles.iterfind("{*}cellXfs/*"))
    return {
        str(index)
        for index, style in cell_styles
        if shows_date(int(style.get("numFmtId", 0)))
    }


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _read_relationships(package: zipfile.ZipFile, path: str) -> dict[str, str]:
    """The paths of the parts that a part points to, by relationship id and by kind."""
    folder, name = posixpath.split(path)
    parts = {}
    for link in _parse_xml_part(
        package, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        parts[link.attrib["Id"]] = parts[posixpath.basename(link.attrib["Type"])] = (
            target
        )
    return parts


def _parse_xml_part(package: zipfile.ZipFile, path: str) -> Element:
    return ElementTree.fromstring(package.read(path))


def _stream(package: zipfile.ZipFile, path: str | None, name: str) -> Iterator[Element]:
    """The elements called ``name`` in a part, without holding the part's whole tree."""
    if path is None:
        return
    with package.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag.endswith(name) and _strip_namespace(element.tag) == name:
                yield element
                element.clear()


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
