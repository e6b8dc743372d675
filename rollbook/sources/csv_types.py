"""CSV schema inference based on all values in each column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_and,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    length,
    lit,
    ltrim,
    posexplode,
    size,
    substring,
    transform,
    when,
)

from rollbook.errors import RollbookError
from rollbook.functions.dates import ISO_DATE
from rollbook.functions.labels import decode
from rollbook.functions.numbers import DECIMAL_NUMBER
from rollbook.functions.text import clean_text
from rollbook.operators.columns import deduplicate_names
from rollbook.operators.conform import ColumnSpec
from rollbook.sources.csv_files import (
    conform_chunks,
    parse_csv,
    record_fields,
    require_readable,
)
from rollbook.sources.files import FileSet

# Strings recognized as booleans.
BOOLEAN_LITERALS = ("T", "F", "TRUE", "FALSE", "True", "False", "true", "false")

# Bit flags for the types a value can be parsed as. A column gets the first type compatible with all its values.
_TYPE_BITS = {"boolean": 1, "number": 2, "date": 4, "timestamp": 8}
_SPARK_TYPES = {"boolean": "boolean", "date": "date", "timestamp": "timestamp_ntz"}
_DOUBLE_DIGITS = 15
_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38

MAX_COLUMNS = 16_384


def infer_column_types(files: FileSet) -> DataFrame:
    """Return the ``inferred_type`` and non-null count (``filled_values``) for each column of each readable file.

    The type is empty, boolean, number, date, timestamp or text. Codes with a leading zero are not treated as numbers.
    """
    by_column = _classify_cells(parse_csv(files)).groupBy(
        "object_key", "column_no", "header"
    )
    return by_column.agg(
        _common_type().alias("inferred_type"), count("fits").alias("filled_values")
    )


def read_with_inferred_types(files: FileSet) -> DataFrame:
    """Read files into one DataFrame with a column per header name, inferring types across all files.

    No values are lost: a duplicate header name becomes ``name_2``, an unnamed third column becomes ``column_3``,
    and integers get a type that preserves their precision. An unreadable file fails the job.
    """
    chunks = require_readable(
        parse_csv(files), f"A file in {files.location}"
    ).withColumn("header", _disambiguate_headers())
    inferred = (
        _classify_cells(chunks)
        .groupBy("header")
        .agg(F.min("column_no").alias("column_no"), _infer_spark_type())
    )
    columns = inferred.orderBy("column_no", "header").take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise RollbookError(
            f"The files in {files.location} have more than {MAX_COLUMNS} different columns."
        )
    names = deduplicate_names(
        [
            column.header.partition(":")[2] or f"column_{column.column_no}"
            for column in columns
        ]
    )
    specs = [
        ColumnSpec(name, column.header, column.data_type, clean_text)
        for name, column in zip(names, columns)
    ]
    return conform_chunks(chunks, specs, keep=())


def _disambiguate_headers() -> Column:
    """Prefix each name in ``header`` with its zero-based occurrence index and a colon."""

    def add_occurrence_prefix(name: Column, index: Column) -> Column:
        return concat_ws(
            ":", index - size(array_remove(F.slice("header", 1, index), name)), name
        )

    return transform("header", add_occurrence_prefix)


def _infer_spark_type() -> Column:
    """Build an aggregate expression that infers a column's Spark ``data_type``."""
    is_integer = col("text").rlike(r"^[+-]?\d+\z")
    max_digits = coalesce(
        F.max(when(is_integer, length(ltrim("text", lit("+-"))))), lit(0)
    )
    numeric_type = (
        when(bool_and(is_integer) & (max_digits <= _BIGINT_DIGITS), "bigint")
        .when(
            bool_and(is_integer) & (max_digits <= _DECIMAL_DIGITS),
            f"decimal({_DECIMAL_DIGITS},0)",
        )
        .when(max_digits <= _DOUBLE_DIGITS, "double")
    )
    spark_type = when(_common_type() == "number", numeric_type).otherwise(
        decode(_common_type(), _SPARK_TYPES)
    )
    return coalesce(spark_type, lit("string")).alias("data_type")


def _classify_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per cell with its type mask. Header-only files get one null record to preserve their columns."""
    records = chunks.select(
        "object_key", "header", explode_outer("records").alias("record")
    )
    parsed = records.select("object_key", "header", record_fields())
    cells = parsed.select(
        "object_key",
        "fields",
        posexplode(coalesce("header", array())).alias("place", "name"),
    )
    raw = cells.selectExpr(
        "object_key",
        "place + 1 AS column_no",
        "name AS header",
        "get(fields, place) AS text",
    )
    cleaned = raw.withColumn("text", clean_text(col("text")))
    return cleaned.select(
        "object_key",
        "column_no",
        "header",
        "text",
        _compatible_type_mask(col("text")).alias("fits"),
    )


def _compatible_type_mask(value: Column) -> Column:
    has_valid_date = substring(value, 1, 10).try_cast("date").isNotNull()
    return (
        when(value.isNull(), None)
        .when(value.isin(*BOOLEAN_LITERALS), _TYPE_BITS["boolean"])
        # Numbers and dates start with a sign, decimal point or digit, so most text can skip the regex checks.
        .when(~value.between("+", ":"), 0)
        .when(value.rlike(rf"^(?!0\d){DECIMAL_NUMBER}\z"), _TYPE_BITS["number"])
        .when(~has_valid_date, 0)
        .when(
            value.rlike(rf"^{ISO_DATE}\z"), _TYPE_BITS["date"] | _TYPE_BITS["timestamp"]
        )
        .when(
            value.rlike(rf"^{ISO_DATE}[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"),
            _TYPE_BITS["timestamp"],
        )
        .otherwise(0)
    )


def _common_type() -> Column:
    common_mask = bit_and("fits")
    type_expr = when(common_mask.isNull(), "empty")
    for type_name, bit in _TYPE_BITS.items():
        type_expr = type_expr.when(common_mask.bitwiseAND(bit) != 0, type_name)
    return type_expr.otherwise("text")
