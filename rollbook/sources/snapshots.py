"""Read and write snapshots: immutable directories of CSV files.

Object stores cannot rename a directory atomically, so marker files record the start and end of a write. A directory
with only the start marker is incomplete and is never read. One with neither marker was written by another tool.
A manifest records the headers and the size of each part file, so that later corruption can be detected.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import (
    assert_true,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    is_valid_utf8,
    lit,
)
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.errors import CorruptInputError, MissingInputError, OutputExistsError
from rollbook.functions.dates import TIMESTAMP_FORMAT
from rollbook.functions.paths import file_name
from rollbook.operators.columns import with_pushdown_barrier, quoted
from rollbook.operators.conform import ColumnSpec, conform
from rollbook.session import borrowed_settings
from rollbook.sources import markers
from rollbook.sources.csv_files import conform_chunks, parse_csv, require_readable
from rollbook.sources.files import FileSet, files_from_listing, list_folder
from rollbook.sources.side_notes import (
    CONCURRENT_WRITER_SETTINGS,
    NOTES,
    PART,
    ROWS,
    SIDE_OUTPUT_COLUMN,
    output_partition_column,
    partition_uri,
)

STARTED_MARKER = "_PUBLISH_STARTED"
FINISHED_MARKER = "_PUBLISH_FINISHED"
CONTENTS_FILE = "_CONTENTS.json"

# Multiline CSV files are not splittable in Spark, so cap each file at a size that one task can handle.
ROWS_PER_FILE = 1_000_000

# Spark silently replaces invalid UTF-8, so part files are read byte for byte and decoded afterwards.
_PASSTHROUGH_ENCODING = "ISO-8859-1"

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {
    "multiLine": True,
    "mode": "FAILFAST",
    "encoding": _PASSTHROUGH_ENCODING,
    # Validate each file's header against the schema.
    "enforceSchema": False,
    # With the default value, the reader drops NUL characters in quoted fields.
    "charToEscapeQuoteEscaping": '"',
}


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run time as ``YYYYMMDD_HHMMSS`` in UTC. Naive datetimes are assumed to be UTC."""
    return (
        run_time.astimezone(timezone.utc) if run_time.tzinfo else run_time
    ).strftime(TIMESTAMP_FORMAT)


def write_snapshot(df: DataFrame, specs: Sequence[ColumnSpec], uri: str) -> int:
    """Write the columns in ``specs`` under their source headers, and return the row count.

    Dates are written as ``YYYY-MM-DD`` and nulls as empty fields. Raise ``OutputExistsError`` if ``uri`` exists.
    """
    spark = df.sparkSession
    observation = Observation()
    _require_not_exists(spark, uri)
    markers.create(spark, f"{uri}/{STARTED_MARKER}")
    _csv_writer(
        df.selectExpr(*_string_cast_exprs(specs)).observe(
            observation, count("*").alias("rows")
        )
    ).csv(uri, mode="append")
    _commit_snapshot(spark, uri, specs)
    return observation.get["rows"]


def write_snapshot_with_side_output(
    df: DataFrame, specs: Sequence[ColumnSpec], uri: str, staging_uri: str
) -> DataFrame:
    """Write a snapshot and its side output in a single pass, and return the side output.

    Both are staged in ``staging_uri``, a new directory on the same file system. The data rows then move to ``uri``.
    """
    spark = df.sparkSession
    _require_not_exists(spark, uri)
    first_column = specs[0].name
    tagged_df = df.withColumns(
        {
            first_column: coalesce(
                SIDE_OUTPUT_COLUMN, col(quoted(first_column)).cast("string")
            ),
            PART: output_partition_column(),
        }
    )
    with borrowed_settings(spark, CONCURRENT_WRITER_SETTINGS):
        _csv_writer(tagged_df.selectExpr(*_string_cast_exprs(specs), PART)).partitionBy(
            PART
        ).csv(staging_uri)
    markers.create(spark, f"{partition_uri(staging_uri, ROWS)}/{STARTED_MARKER}")
    markers.move(spark, partition_uri(staging_uri, ROWS), uri)
    _commit_snapshot(spark, uri, specs)
    return spark.read.options(**_DIALECT).csv(
        partition_uri(staging_uri, NOTES), f"{SIDE_OUTPUT_COLUMN} string"
    )


def read_snapshot(
    spark: SparkSession, source: str | FileSet, specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Read one CSV file, or all top-level ``.csv`` files in a directory, into the typed columns of ``specs``.

    A snapshot that is missing, incomplete or inconsistent with its manifest fails immediately. An unreadable part
    file fails the job when a task reads it. Each error names the snapshot and the part file.
    """
    if isinstance(source, FileSet):
        return _read_by_header(source, specs)
    if markers.is_file(spark, source):
        listing_df = spark.createDataFrame(
            markers.file_sizes(spark, source).items(),
            "object_key string, size_bytes long",
        )
        return _read_parts(
            files_from_listing(
                listing_df, markers.qualify_uri(spark, source).rpartition("/")[0]
            ),
            source,
            specs,
        )
    if all(
        markers.exists(spark, f"{source}/{name}")
        for name in (FINISHED_MARKER, CONTENTS_FILE)
    ):
        return _read_by_position(spark, source, specs)
    return _read_by_header(list_folder(spark, source), specs)


def folder_state_aggregates() -> list[Column]:
    """Return the ``has_parts`` and ``is_unfinished`` aggregates over the ``object_key`` of a snapshot's files."""
    name = file_name(col("object_key"))
    is_unfinished = bool_or(name == STARTED_MARKER) & ~bool_or(name == FINISHED_MARKER)
    return [
        bool_or(name.endswith(".csv")).alias("has_parts"),
        is_unfinished.alias("is_unfinished"),
    ]


def select_part_files(files: FileSet) -> FileSet:
    """Return a snapshot's top-level CSV part files."""
    return files.top_level().where(col("object_key").endswith(".csv"))


def _require_not_exists(spark: SparkSession, uri: str) -> None:
    if markers.exists(spark, uri):
        raise OutputExistsError(f"The snapshot {uri} exists already.")


def _string_cast_exprs(specs: Sequence[ColumnSpec]) -> list[str]:
    return [
        f"CAST({quoted(spec.name)} AS string) AS {quoted(spec.source)}"
        for spec in specs
    ]


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, compression="none", **_DIALECT
    )


def _commit_snapshot(
    spark: SparkSession, uri: str, specs: Sequence[ColumnSpec]
) -> None:
    manifest = {
        "headers": [spec.source for spec in specs],
        "parts": _part_sizes(spark, uri),
    }
    markers.create(spark, f"{uri}/{CONTENTS_FILE}", json.dumps(manifest))
    markers.create(spark, f"{uri}/{FINISHED_MARKER}")


def _part_sizes(spark: SparkSession, uri: str) -> dict[str, int]:
    return {
        name: size
        for name, size in markers.file_sizes(spark, uri).items()
        if name.endswith(".csv")
    }


def _require_same_parts(
    location: str, expected_sizes: Mapping[str, int], actual_sizes: Mapping[str, int]
) -> None:
    for name, _ in sorted(expected_sizes.items() ^ actual_sizes.items()):
        actual, expected = (
            f"{sizes[name]} bytes" if name in sizes else "absent"
            for sizes in (actual_sizes, expected_sizes)
        )
        raise CorruptInputError(
            f"The snapshot {location} is damaged: {name} is {actual} but was {expected} when published."
        )


def _read_by_position(
    spark: SparkSession, uri: str, specs: Sequence[ColumnSpec]
) -> DataFrame:
    """Read with Spark's native CSV reader. All part files share the manifest's headers, so columns bind by position."""
    manifest = json.loads(markers.read(spark, f"{uri}/{CONTENTS_FILE}"))
    _require_same_parts(uri, manifest["parts"], _part_sizes(spark, uri))
    raw_names = {
        header: header.encode().decode(_PASSTHROUGH_ENCODING)
        for header in manifest["headers"]
    }
    schema = StructType(
        [StructField(name, StringType()) for name in raw_names.values()]
    )
    raw_df = spark.read.options(
        pathGlobFilter="*.csv", **_DIALECT, **_STRICT_READ_OPTIONS
    ).csv(uri, schema)

    def build_decode_expr(column: str) -> str:
        return f"if(octet_length({column}) = length({column}), {column}, string(encode({column}, '{_PASSTHROUGH_ENCODING}')))"

    # Validation and type conversion share the decoded columns. Fusing them generates too much code for the JIT compiler.
    decode_exprs = (
        f"{build_decode_expr(quoted(name))} AS {quoted(header)}"
        for header, name in raw_names.items()
    )
    decoded_df = with_pushdown_barrier(
        raw_df.selectExpr(*decode_exprs, "_metadata.file_name AS _file_name")
    )
    record = concat_ws(",", *map(quoted, manifest["headers"]))
    error_message = concat(
        lit(f"The snapshot {uri} cannot be read: "), "_file_name", lit(" is not UTF-8")
    )
    return conform(
        decoded_df.where(assert_true(is_valid_utf8(record), error_message).isNull()),
        specs,
    )


def _read_by_header(files: FileSet, specs: Sequence[ColumnSpec]) -> DataFrame:
    is_manifest = col("object_key") == files.prefix + CONTENTS_FILE
    state = (
        files.top_level()
        .table.agg(
            *folder_state_aggregates(), bool_or(is_manifest).alias("has_contents")
        )
        .first()
    )
    if state.is_unfinished:
        raise MissingInputError(f"The snapshot {files.location} was never finished.")
    if state.has_contents:
        expected_sizes = json.loads(
            files.where(is_manifest).contents().first().file_bytes
        )["parts"]
        actual_sizes_df = (
            select_part_files(files)
            .listing()
            .select(file_name(col("object_key")), "size_bytes")
        )
        _require_same_parts(
            files.location,
            expected_sizes,
            dict(actual_sizes_df.take(len(expected_sizes) + 1)),
        )
    if not state.has_parts:
        raise MissingInputError(f"There is no snapshot at {files.location}.")
    return _read_parts(select_part_files(files), files.location, specs)


def _read_parts(
    part_files: FileSet, location: str, specs: Sequence[ColumnSpec]
) -> DataFrame:
    return conform_chunks(
        require_readable(parse_csv(part_files), f"The snapshot {location}"),
        specs,
        keep=(),
    )
