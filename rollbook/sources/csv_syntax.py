"""The CSV dialect of extracts and snapshots, as regular expressions that behave the same in Java and Python.

Records end with LF or CRLF, and empty lines are skipped. A double quote opens a quoted field only at the
start of a field; inside it, commas, line breaks and escaped (doubled) quotes are data. Quotes elsewhere are
literal, and backslashes are always literal. An unclosed quoted field extends to the end of the file.
Repetition is possessive, so matching takes linear time and needs no backtracking stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    startswith,
    substr,
    try_validate_utf8,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

QUOTED_TEXT = r'(?:[^"]+|"")*+'
OPENING_QUOTE = r'(?<![^,\n])"'
QUOTED_FIELD = rf'{OPENING_QUOTE}{QUOTED_TEXT}"?'

RECORD = rf'(?:[^"\r\n]+|{QUOTED_FIELD}|"|\r(?!\n))++'


def decode_text(content: Column) -> Column:
    """Decode file bytes as UTF-8, stripping any leading byte-order mark. Return null for invalid UTF-8."""
    bom = BYTE_ORDER_MARK.encode()
    without_bom = when(
        startswith(content, lit(bom)), substr(content, lit(len(bom) + 1))
    ).otherwise(content)
    return try_validate_utf8(without_bom.cast("string"))


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, including the header."""
    return regexp_extract_all(text, lit(RECORD), 0)
