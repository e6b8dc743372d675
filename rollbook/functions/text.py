"""String cleaning and normalisation expressions."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

PADDING = " \t"

# Strings that represent missing values in the extracts.
MISSING_MARKER = "NA"
NULL_MARKERS = ("", MISSING_MARKER)


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs, preserving other whitespace."""
    # Tabs are rare, and trimming only spaces is several times cheaper than trimming a character set.
    return when(text.contains("\t"), btrim(text, lit(PADDING))).otherwise(trim(text))


def clean_text(text: Column) -> Column:
    """Trim padding and convert empty strings and ``NA`` to null."""
    return nullif(nullif(strip_padding(text), lit("")), lit(MISSING_MARKER))


def has_value(text: Column) -> Column:
    """Check that the trimmed text is not null, empty or ``NA``.

    In a filter, this generates much less code than a null check on ``clean_text``.
    """
    return text.isNotNull() & ~strip_padding(text).isin(*NULL_MARKERS)


def to_text(value: Column) -> Column:
    """Cast a value to string. Codes keep their leading zeros and integers never use scientific notation."""
    return value.cast("string")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so the result does not depend on the locale or Unicode version."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space. Nulls are treated as empty, so two nulls produce a single space."""
    return concat_ws("", first_name, lit(" "), last_name)


def snake_case(header: Column) -> Column:
    """Convert a header to a safe snake_case column name.

    For example, ``Fiscal.Year`` becomes ``fiscal_year`` and ``2nd Contact`` becomes ``x2nd_contact``.
    """
    separated = regexp_replace(header, r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+", "_")
    name = ascii_lower(btrim(separated, lit("_")))
    return regexp_replace(name, r"^(?![a-z])", "x")


def plain_spelling(text: Column) -> Column:
    """Normalise text for comparison: apply Unicode NFC, lowercase ASCII letters, and collapse and trim whitespace.

    Spark has no Unicode normalisation, so this uses a Python UDF. Apply it to distinct values, not to every row.
    """
    nfc_text = arrow_udf(_normalize_nfc, "string")(text)
    return trim(regexp_replace(ascii_lower(nfc_text), r"[ \t\r\n\xA0]+", " "))


def _normalize_nfc(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
        texts.type,
    )
