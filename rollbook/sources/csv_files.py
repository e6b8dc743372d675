"""Read CSV files with per-file headers, using only column expressions.

Spark's CSV source applies one column order to all files in a scan, cannot reject an entire file, and does not
number records. This module stores each file's header in a column, so a single plan can read
any number of schemas without a shuffle.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from rollbook.functions.text import strip_padding
from rollbook.operators.columns import quoted
from rollbook.operators.conform import ColumnSpec, conform
from rollbook.sources.csv_syntax import QUOTED_FIELD, QUOTED_TEXT, RECORD, split_records
from rollbook.sources.files import FileSet
from rollbook.sources.side_notes import SIDE_OUTPUT_COLUMN
from rollbook.sources.tables import has_rows


def is_csv(key: Column) -> Column:
    """Check whether a key ends in ``.csv``, ignoring case."""
    return key.rlike(r"(?i)\.csv\z")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted values, using the cheapest of three strategies that parses it correctly."""
    prefixed = concat(lit(","), record)
    has_simple_quoting = prefixed.rlike(r'^(?:,(?:"[^"]*"|[^",]*))*+\z')
    unquoted_fields = regexp_extract_all(prefixed, lit(',"?((?<=")[^"]*|[^,]*)'), 1)
    raw_fields = regexp_extract_all(prefixed, lit(f",((?:{QUOTED_FIELD})?[^,]*)"), 1)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(has_simple_quoting, unquoted_fields)
        .otherwise(transform(raw_fields, _unquote))
    )


def count_fields(record: Column) -> Column:
    """Count the fields in a record without splitting it."""
    stripped = when(
        record.contains('"'), regexp_replace(record, QUOTED_FIELD, "")
    ).otherwise(record)
    return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, f'^"({QUOTED_TEXT})', 1)
    after_closing_quote = substr(field, length(quoted_text) + 3)
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), after_closing_quote)
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv(files: FileSet) -> DataFrame:
    """Parse files into one row per chunk: ``object_key``, ``piece_no``, ``header``, ``records`` and ``error``.

    ``header`` holds the trimmed column names and ``records`` the raw data records. A file that is not
    UTF-8 or has no records at all is unreadable: ``error`` gives the reason, and both arrays are null.
    """
    # Extract the header separately so that header-only reports never split the rest of the file.
    record_columns = {
        "first": regexp_extract("text", RECORD, 0),
        "found": split_records(col("text")),
    }
    return (
        files.csv_pieces()
        .withColumns(record_columns)
        .select("object_key", "piece_no", *_chunk_columns())
    )


@cache
def _chunk_columns() -> tuple[Column, ...]:
    records, header = col("found"), col("first")
    return (
        when(header != "", transform(split_fields(header), strip_padding)).alias(
            "header"
        ),
        when(size(records) > 0, F.slice(records, 2, size(records) - 1)).alias(
            "records"
        ),
        when(header.isNull(), "the file is not UTF-8")
        .when(header == "", "the file has no record")
        .alias("error"),
    )


@cache
def record_fields() -> Column:
    """Split the ``record`` column into a ``fields`` array."""
    return split_fields(col("record")).alias("fields")


def count_header_occurrences(name: Column) -> Column:
    """Count the occurrences of a name in the ``header`` array column."""
    return size("header") - size(array_remove("header", name))


def select_by_header(
    chunks: DataFrame, headers: Sequence[str], keep: Sequence[str] = ("object_key",)
) -> DataFrame:
    """Return one row per data record, with a string column for each of ``headers`` followed by the ``keep`` columns.

    A column is null for files where its header is missing or duplicated, and for records with too few
    fields. Extra fields are ignored. ``keep`` may name columns of ``chunks`` or the raw ``record``.
    """
    with_positions = chunks.withColumn("places", _header_positions(tuple(headers)))
    field_exprs = (
        f"get(fields, places[{index}]) AS {quoted(header)}"
        for index, header in enumerate(headers)
    )
    return (
        with_positions.select("*", explode_records())
        .select("*", record_fields())
        .selectExpr(*field_exprs, *keep)
    )


@cache
def _header_positions(headers: tuple[str, ...]) -> Column:
    def find_position(name: Column) -> Column:
        return when(
            count_header_occurrences(name) == 1,
            array_position("header", name).cast("int") - 1,
        )

    return transform(lit(list(headers)), find_position)


def explode_records() -> Column:
    """Explode the ``records`` array into one ``record`` per row."""
    # Exploding the column directly would make Spark infer a non-empty filter, which parses each file again.
    return explode(coalesce("records", array())).alias("record")


def conform_chunks(
    chunks: DataFrame,
    specs: Sequence[ColumnSpec],
    keep: Sequence[str] = ("object_key",),
) -> DataFrame:
    """Conform parsed records to the schema defined by ``specs``. Unreadable files produce no rows."""
    headers = list(
        dict.fromkeys(spec.source for spec in specs if spec.source is not None)
    )
    return conform(select_by_header(chunks, headers, keep), specs, keep)


def conform_with_side_output(
    chunks: DataFrame, specs: Sequence[ColumnSpec], payload: Column
) -> DataFrame:
    """Like ``conform_chunks``, but emit one extra row per chunk with ``payload`` as its side output."""
    tagged = chunks.withColumns(
        {"note": payload, "records": array_prepend(coalesce("records", array()), None)}
    )
    df = conform_chunks(tagged, specs, keep=["object_key", "note", "record"])
    return df.withColumn(SIDE_OUTPUT_COLUMN, when(isnull("record"), col("note"))).drop(
        "note", "record"
    )


def header_fields(chunks: DataFrame) -> DataFrame:
    """Return each file's ``object_key`` and ``header`` array. The header is null for unreadable files."""
    return chunks.where("piece_no = 0").select("object_key", "header")


def has_records(files: FileSet) -> bool:
    """Check whether any file has a data record, stopping at the first match."""
    return has_rows(parse_csv(files.in_place()).where(size("records") > 0))


def require_readable(chunks: DataFrame, error_prefix: str) -> DataFrame:
    """Fail the job when an unreadable file's records are evaluated, with a message starting with ``error_prefix``."""
    message = concat(
        lit(f"{error_prefix} cannot be read: "), "object_key", lit(": "), "error"
    )
    records = when(col("error").isNull(), col("records")).otherwise(
        raise_error(message)
    )
    return chunks.withColumn("records", records)
