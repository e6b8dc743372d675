"""Expressions that parse and build object keys. No percent-encoding or decoding is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    substring_index,
)


def file_name(key: Column) -> Column:
    """Return the part of the key after the last slash."""
    return substring_index(key, "/", -1)


def parent_folder(key: Column) -> Column:
    """Return the key up to and including the last slash, or an empty string for top-level keys."""
    return left(key, length(key) - length(file_name(key)))


def file_stem(key: Column) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(key), r"\.[A-Za-z0-9]+\z", "")


def build_csv_key(key: Column, prefix: str) -> Column:
    """Build the CSV output key for a file: ``<prefix><stem>.csv``."""
    return concat(lit(prefix), file_stem(key), lit(".csv"))
