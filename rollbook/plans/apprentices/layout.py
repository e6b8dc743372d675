"""Schema of an apprenticeship record in regional office extracts and published snapshots."""

from typing import NamedTuple

from rollbook.functions.dates import (
    parse_month_day_year,
    parse_spaced_datetime,
    parse_year_month_day,
)
from rollbook.functions.numbers import to_integer
from rollbook.functions.text import clean_text
from rollbook.operators.conform import ColumnSpec, Converter


class RecordColumn(NamedTuple):
    name: str
    extract_header: str
    snapshot_header: str
    data_type: str = "string"
    convert: Converter = clean_text


# Headers must match the offices' source files and what consumers of published snapshots expect.
RECORD_LAYOUT = (
    RecordColumn("apprentice_number", "APPRENTICE_NUMBER", "Apprentice Number"),
    RecordColumn("program_number", "Program Number", "Program Number"),
    RecordColumn("occupation", "Occupation", "Occupation"),
    RecordColumn("industry", "Industry", "Industry"),
    RecordColumn("naics_code", "NAICS_CD", "NAICS Code"),
    RecordColumn("exit_date", "Exit Date", "Exit Date", "date", parse_month_day_year),
    RecordColumn(
        "start_date", "Start Date", "Start Date", "date", parse_spaced_datetime
    ),
    RecordColumn("state", "HUD_STATE (program location)", "State"),
    RecordColumn("region", "Region", "Region"),
    RecordColumn("sex", "Sex", "Sex"),
    RecordColumn("race", "Race", "Race"),
    RecordColumn("age", "Age Cohort", "Age"),
    RecordColumn(
        "apprentice_status_code", "Apprentice Status Code", "Apprentice Status Code"
    ),
    RecordColumn("new_apprentice", "NEW_APPR", "New Apprentice", "int", to_integer),
    RecordColumn(
        "fiscal_year", "Fiscal Year", "Fiscal Year", "date", parse_month_day_year
    ),
    RecordColumn(
        "total_apprentice_number",
        "Total_apprentice_num",
        "Total apprentice number",
        "int",
        to_integer,
    ),
)

RECORD_COLUMNS = tuple(column.name for column in RECORD_LAYOUT)
TEXT_COLUMNS = tuple(
    column.name for column in RECORD_LAYOUT if column.data_type == "string"
)
PARSED_COLUMNS = tuple(
    column.name for column in RECORD_LAYOUT if column.data_type != "string"
)

# Raw table: the record columns as strings, plus the source file and delivery timestamp.
RAW_TABLE = "apprentice_extracts"
DELIVERY_COLUMNS = ("source_file", "delivered_at")
RAW_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in RECORD_COLUMNS),
        "source_file string",
        "delivered_at timestamp_ntz",
    ]
)
RAW_SPECS = {
    column.name: ColumnSpec(column.name, column.name, column.data_type, column.convert)
    for column in RECORD_LAYOUT
}

EXTRACT_SPECS = tuple(
    ColumnSpec(column.name, column.extract_header, column.data_type, column.convert)
    for column in RECORD_LAYOUT
)
EXTRACT_HEADERS = tuple(column.extract_header for column in RECORD_LAYOUT)

SNAPSHOT_SPECS = (
    *(
        ColumnSpec(
            name,
            header,
            data_type,
            parse_year_month_day if data_type == "date" else convert,
        )
        for name, _, header, data_type, convert in RECORD_LAYOUT
    ),
    ColumnSpec("source_file", "source_file", "string", clean_text),
)
# Used to read back a newly consolidated snapshot. Source file names are preserved as is, including whitespace.
PUBLISHED_SPECS = (*SNAPSHOT_SPECS[:-1], ColumnSpec("source_file", "source_file"))

# Regional office labels by code. There is no office 7.
REGION_LABELS = {
    "1": "Region 1 - Boston",
    "2": "Region 2 - Philadelphia",
    "3": "Region 3 - Atlanta",
    "4": "Region 4 - Dallas",
    "5": "Region 5 - Chicago",
    "6": "Region 6 - San Francisco",
    "8": "National Programs",
}

# Apprenticeship status codes.
CANCELLED = "CA"
REGISTERED = "RE"
COMPLETED = "CO"
STATUS_LABELS = {
    CANCELLED: "Cancelled",
    REGISTERED: "Registered",
    COMPLETED: "Completed",
}

RECORD_LABELS = {"region": REGION_LABELS, "apprentice_status_code": STATUS_LABELS}
