"""Split large CSV files into chunks that tasks can read independently.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside a quoted field. Here, a first pass scans each block of lines under both
assumptions, a window over the per-block summaries resolves the actual quote state, and a second pass fetches
the ranges between the resulting record boundaries. This is the two-pass method of Ge et al., "Speculative
Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

import re
from collections.abc import Iterator
from functools import partial

from pyarrow import NativeFile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    last,
    lead,
    lit,
    octet_length,
    when,
)

from rollbook.sources.csv_syntax import (
    BYTE_ORDER_MARK,
    OPENING_QUOTE,
    QUOTED_TEXT,
    RECORD,
    decode_text,
    split_records,
)
from rollbook.sources.storage import Folder
from rollbook.sources.tasks import flat_map_rows

_BOM_BYTES = BYTE_ORDER_MARK.encode()
_RECORD = re.compile(RECORD.encode())
_UP_TO_CLOSING_QUOTE = re.compile(f'{QUOTED_TEXT}"'.encode())
_CLOSED_QUOTES = rf'{OPENING_QUOTE}{QUOTED_TEXT}"|(?<=[^,\n])"'
_UP_TO_RECORD_END = re.compile(rf'(?:[^"\n]+|{_CLOSED_QUOTES})*+\n'.encode())
_UP_TO_UNCLOSED_QUOTE = re.compile(rf'(?:[^"]+|{_CLOSED_QUOTES})*+'.encode())
_LOOK_AHEAD_BYTES = 64 << 10

# Blocks are sized for storage requests. The JVM gets smaller chunks because parsing copies each one many times.
PIECES_PER_BLOCK = 16

_CHUNK_SCHEMA = "object_key string, piece_no bigint, file_bytes binary"
_BLOCK_SCHEMA = """
    object_key string, block_no bigint, is_utf8 boolean,
    border_if_outside bigint, border_if_inside bigint, open_if_outside int, open_if_inside int
"""


def split_into_chunks(texts: DataFrame, piece_bytes: int) -> DataFrame:
    """Split already loaded files (``object_key`` and ``text``) into chunks if they exceed ``piece_bytes``."""
    size = octet_length("text")
    records_per_chunk = greatest(
        (array_size("records") / size * piece_bytes).cast("int"), lit(1)
    )
    chunk = concat_ws(
        "\r\n", get("records", 0), expr("slice(records, 2 + piece_no * step, step)")
    )
    return (
        texts.withColumn(
            "records", when(size > piece_bytes, split_records(col("text")))
        )
        .withColumn("step", records_per_chunk)
        .withColumn(
            "piece_no",
            expr(
                "explode(sequence(0, greatest((array_size(records) - 2) DIV step, 0)))"
            ),
        )
        .select(
            "object_key",
            "piece_no",
            when(isnull("records"), col("text")).otherwise(chunk).alias("text"),
        )
    )


def whole_file_ranges(listing: DataFrame) -> DataFrame:
    """Return a single byte range covering each file."""
    return listing.selectExpr(
        "object_key",
        "0L AS block_no",
        "true AS is_utf8",
        "0L AS start",
        "bigint(NULL) AS end",
    )


def block_ranges(
    listing: DataFrame, folder: Folder, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Return one record-aligned byte range per block. Files with any invalid UTF-8 keep only their first range."""
    block_numbers = (
        f"explode(sequence(0, (size_bytes - 1) DIV {block_bytes})) AS block_no"
    )
    blocks = listing.selectExpr("object_key", block_numbers).repartition(
        num_partitions, "object_key", "block_no"
    )
    return _resolve_block_boundaries(
        flat_map_rows(blocks, partial(_scan_block, folder, block_bytes), _BLOCK_SCHEMA)
    )


def fetch_chunks(
    ranges: DataFrame, folder: Folder, piece_bytes: int, num_partitions: int
) -> DataFrame:
    """Read ranges as chunks (``object_key``, ``piece_no``, ``text``), each with the header and complete records."""
    fetch = partial(_fetch_range, folder, piece_bytes)
    chunks = flat_map_rows(
        ranges.repartition(num_partitions, "object_key", "block_no"),
        fetch,
        _CHUNK_SCHEMA,
    )
    return chunks.select(
        "object_key", "piece_no", decode_text(col("file_bytes")).alias("text")
    )


def _resolve_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Compute the byte range of the records that start in each block. The windows hold only one small row per block."""
    window = Window.partitionBy("object_key").orderBy("block_no")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    # A block either preserves the quote state, flips it, or resets it to a value independent of the initial state.
    # A block's initial state therefore follows from the last reset and the number of flips since then.
    flips_state = col("open_if_outside") > col("open_if_inside")
    resets_state = col("open_if_outside") == col("open_if_inside")
    with_flips = blocks.withColumns(
        {
            "flips_before": count_if(flips_state).over(preceding),
            "is_utf8": F.min("is_utf8").over(Window.partitionBy("object_key")),
        }
    )
    last_reset = last(
        when(resets_state, col("open_if_outside") - col("flips_before")),
        ignorenulls=True,
    )
    starts_in_quotes = (
        coalesce(last_reset.over(preceding), lit(0)) + col("flips_before")
    ) % 2 == 1
    boundary = when(starts_in_quotes, col("border_if_inside")).otherwise(
        col("border_if_outside")
    )
    boundaries = with_flips.withColumn("start", boundary).where(
        "start IS NOT NULL AND (is_utf8 OR block_no = 0)"
    )
    return boundaries.select(
        "object_key",
        "block_no",
        "is_utf8",
        "start",
        lead("start").over(window).alias("end"),
    )


def _scan_block(
    folder: Folder, block_bytes: int, object_key: str, block_no: int
) -> list[dict]:
    """Scan lines starting in a block for the first record boundary and final quote state, under both initial states."""
    with folder.open(object_key) as file:
        start = _find_line_start(file, block_no * block_bytes)
        end = _find_line_start(file, (block_no + 1) * block_bytes)
        lines = file.read_at(end - start, start)

    closing_quote = _UP_TO_CLOSING_QUOTE.match(lines)
    record_end = closing_quote and _UP_TO_RECORD_END.match(lines, closing_quote.end())
    return [
        {
            "object_key": object_key,
            "block_no": block_no,
            "is_utf8": _is_utf8(lines),
            "border_if_outside": start,
            "border_if_inside": start + record_end.end() if record_end else None,
            "open_if_outside": int(_ends_in_quotes(lines, 0)),
            "open_if_inside": int(
                not closing_quote or _ends_in_quotes(lines, closing_quote.end())
            ),
        }
    ]


def _fetch_range(
    folder: Folder,
    piece_bytes: int,
    object_key: str,
    block_no: int,
    is_utf8: bool,
    start: int,
    end: int | None,
) -> list[dict]:
    """Read a range as chunks numbered by byte offset. Chunk 0 is the whole file if small, otherwise just the header."""

    def make_chunk(chunk_no: int, content: bytes | None) -> dict:
        return {"object_key": object_key, "piece_no": chunk_no, "file_bytes": content}

    with folder.open(object_key) as file:
        content = file.read_at((file.size() if end is None else end) - start, start)
        if not (is_utf8 and _is_utf8(content)):
            return [make_chunk(0, None)]
        if start == 0 and end is None and len(content) <= piece_bytes:
            return [make_chunk(0, content)]
        header = _read_header_bytes(file)

    spans = _record_spans(content, max(len(header) - start, 0), piece_bytes)
    chunks = [
        make_chunk(start + lower, header + b"\r\n" + content[lower:upper])
        for lower, upper in spans
    ]
    return [make_chunk(0, header), *chunks] if block_no == 0 else chunks


def _record_spans(
    content: bytes, start: int, target_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive record-aligned spans of about ``target_bytes``. ``start`` must be a record boundary."""
    while start < len(content):
        end = content.find(b"\n", start + target_bytes) + 1 or len(content)
        unclosed_quote_offset = _UP_TO_UNCLOSED_QUOTE.match(content, start, end).end()
        if unclosed_quote_offset < end:
            record_end = _UP_TO_RECORD_END.match(content, unclosed_quote_offset)
            end = record_end.end() if record_end else len(content)
        yield start, end
        start = end


def _find_line_start(file: NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return len(_BOM_BYTES) if file.read_at(len(_BOM_BYTES), 0) == _BOM_BYTES else 0
    for position in range(offset - 1, file.size(), _LOOK_AHEAD_BYTES):
        newline_index = file.read_at(_LOOK_AHEAD_BYTES, position).find(b"\n")
        if newline_index >= 0:
            return position + newline_index + 1
    return file.size()


def _read_header_bytes(file: NativeFile) -> bytes:
    """Read the file up to the end of its first record."""
    read_size = _LOOK_AHEAD_BYTES
    while True:
        buffer = file.read_at(read_size, 0)
        without_bom = buffer.removeprefix(_BOM_BYTES)
        header_match = _RECORD.search(without_bom)
        if len(buffer) < read_size or (
            header_match and header_match.end() < len(without_bom)
        ):
            return (
                buffer[: len(buffer) - len(without_bom) + header_match.end()]
                if header_match
                else buffer
            )
        read_size *= 2


def _ends_in_quotes(lines: bytes, start: int) -> bool:
    return _UP_TO_UNCLOSED_QUOTE.match(lines, start).end() < len(lines)


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True
