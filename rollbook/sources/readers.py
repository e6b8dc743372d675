"""Load files of any format with a caller-supplied reader function."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from rollbook.functions.text import PADDING
from rollbook.sources.files import FileSet
from rollbook.sources.tasks import Rows, arrow_schema, as_arrow, flat_map_rows
from rollbook.workspace import new_scratch_dir

Reader = Callable[[bytes], Rows]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReadResult:
    """The ``rows`` of the accepted files, with their ``object_key``, and each ``rejected`` file's ``error``."""

    rows: DataFrame
    rejected: DataFrame


def read_files(files: FileSet, reader: Reader, schema: str) -> ReadResult:
    """Eagerly run ``reader`` once on each file's bytes. The reader must return rows that match ``schema``.

    A reader rejects a file by raising: all of that file's rows are dropped and the job continues. Rows and
    rejections are materialized together in the shared scratch directory, and the rejection count and location are
    logged. Rows that do not match ``schema`` indicate a bug in the reader and fail the job.
    """
    read_file = partial(_apply_reader, reader, arrow_schema(schema))
    parsed_df = flat_map_rows(
        files.contents(), read_file, f"object_key string, {schema}, _error string"
    )
    uri = new_scratch_dir(files.spark, "read-files")
    observation = Observation()
    parsed_df.observe(observation, count("_error").alias("rejected")).write.parquet(uri)
    if rejected_count := observation.get["rejected"]:
        log.warning(
            "The reader rejected %d files. Their reasons are in the column _error of %s",
            rejected_count,
            uri,
        )
    materialized_df = files.spark.read.schema(parsed_df.schema).parquet(uri)
    return ReadResult(
        rows=materialized_df.where("_error IS NULL").drop("_error"),
        rejected=materialized_df.where("_error IS NOT NULL").selectExpr(
            "object_key", "_error AS error"
        ),
    )


def _apply_reader(
    reader: Reader, schema: pa.Schema, object_key: str, file_bytes: bytes
) -> pa.Table:
    error = None
    try:
        rows = reader(file_bytes)
    except MemoryError:
        raise
    except Exception as exc:
        rows, error = [{}], f"{type(exc).__name__}: {exc}"
    table = as_arrow(rows, schema)
    for name, value in (("object_key", object_key), ("_error", error)):
        table = table.append_column(
            name, pa.repeat(pa.scalar(value, pa.string()), table.num_rows)
        )
    return table


def read_utf16_tabs(headers: Sequence[str], content: bytes) -> dict[str, list]:
    """Parse a spreadsheet's "Unicode text" export: UTF-16 with a byte-order mark, tab-delimited, CRLF, no quoting.

    Return a string column for each of ``headers``. A missing or duplicated header yields a column of nulls.
    """
    if content[:2] not in (b"\xff\xfe", b"\xfe\xff"):
        raise ValueError("the file has no UTF-16 byte-order mark")
    records = [
        line.split("\t") for line in content.decode("utf-16").split("\r\n") if line
    ]
    if not records:
        raise ValueError("the file has no record")
    file_headers = [name.strip(PADDING) for name in records.pop(0)]
    columns = {header: [None] * len(records) for header in headers}
    for index, name in enumerate(file_headers):
        if name in columns and file_headers.count(name) == 1:
            columns[name] = [
                fields[index] if index < len(fields) else None for fields in records
            ]
    return columns
