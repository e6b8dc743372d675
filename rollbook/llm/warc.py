"""Write web pages to Zstandard-compressed WARC archives, and read those archives into a DataFrame."""

import base64
import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, octet_length, sha2, substring, unhex

from rollbook.llm.texts import quoted_col, sanitize_text
from rollbook.llm.warc_format import (
    FrameReader,
    WarcError,
    build_dictionary_frame,
    parse_record,
    serialise_record,
)
from rollbook.operators.joins import lookup_join
from rollbook.sources.storage import Folder, open_folder
from rollbook.sources.tasks import arrow_schema
from rollbook.workspace import spill

# WARC extension fields that link a record to its source row, and a revisit record to the row with its payload.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_ARCHIVE_SCHEMA = "object_key string, records long"
_RECORD_SCHEMA = (
    "object_key string, offset long, record_type string, fields map<string, string>, payload binary, "
    "payload_bytes long, problem string"
)
_DICTIONARY_BYTES = 64 << 10
_DICTIONARY_SAMPLE_ROWS = 1000
_DICTIONARY_SAMPLE_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one record per page to ``folder`` and return a manifest of ``object_key`` and ``records`` per archive.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the largest key gets the response
    record, and the others get revisit records. Archives roll over after ``archive_bytes``. Read from the manifest
    instead of listing the folder, because a failed task may have left files with duplicate records.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and spaces and control characters in
    URLs are percent-encoded. Null keys sort lowest, and all rows tied for the largest key become responses. Empty
    input produces no archives. Other columns are ignored.
    """
    target = open_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text(html).cast("binary")
    hashed_pages = pages.select(
        quoted_col(key).alias("page"),
        quoted_col(url).cast("string").alias("url"),
        payload.alias("payload"),
        octet_length(payload).alias("size"),
        unhex(F.sha1(payload)).alias("sha1"),
        # WARC payload digests use SHA-1, which is vulnerable to collision attacks, so deduplicate on SHA-256.
        unhex(sha2(payload, 256)).alias("content"),
    )
    dictionary = _train_dictionary(hashed_pages, date)
    schema = arrow_schema(_ARCHIVE_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        for first_record in records:
            manifest_row = _write_archive(
                target,
                dictionary,
                itertools.chain([first_record], records),
                archive_bytes,
            )
            yield pa.RecordBatch.from_pylist([manifest_row], schema)

    payload_groups = hashed_pages.where(col("size") >= least_revisit_bytes).groupBy(
        "content"
    )
    duplicates = (
        payload_groups.agg(F.max("page").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    # The lookup holds only duplicated payloads, so the pages are shuffled only if it is too large to broadcast.
    pages_with_original = lookup_join(
        hashed_pages, spill(duplicates, "repeated-payloads"), ["content"], "left"
    )
    return spill(
        pages_with_original.mapInArrow(write_partition, _ARCHIVE_SCHEMA), "archives"
    )


def read_archives(
    archives: DataFrame, folder: str, largest_record: int = 256 << 20
) -> DataFrame:
    """Read the ``.warc.zst`` files in ``folder`` that are listed in the ``object_key`` column of ``archives``.

    Each row has ``object_key``, the frame ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name,
    the ``payload`` without HTTP headers, and ``payload_bytes``. Revisit records have a null payload but report the
    original's size. Each archive is streamed by a single task, which buffers a few megabytes of records at a time.

    A record with an invalid header, length or digest produces a row with only ``object_key``, ``offset`` and
    ``problem``, and reading continues. A frame that is corrupt, truncated or larger than ``largest_record`` also
    produces an error row, and the rest of that archive is skipped. Empty files produce no records, null keys are
    skipped, duplicate keys are read once, and a missing file raises an error.
    """
    source = open_folder(archives.sparkSession, folder)
    schema = arrow_schema(_RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key in itertools.chain.from_iterable(
            batch["object_key"].to_pylist() for batch in batches
        ):
            with source.open(key) as stream:
                for rows in _iter_record_batches(key, stream, largest_record):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    keys = archives.select("object_key").dropna().distinct()
    return keys.repartition(max(1, keys.count())).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def _build_page_record(
    date: str,
    page: object,
    url: str | None,
    payload: bytes,
    size: int,
    sha1: bytes,
    content: bytes,
    original: object,
) -> bytes:
    def make_record_id(page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {content.hex()}').urn}>"

    is_revisit = original is not None and page != original
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
        fields[ORIGINAL_PAGE_FIELD] = original
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return serialise_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _train_dictionary(pages: DataFrame, date: str) -> bytes | None:
    """Train a compression dictionary on a sample of truncated records, or return None if the sample is too small.

    The dictionary only affects file sizes.
    """
    truncated_columns = {
        "payload": substring("payload", 1, _DICTIONARY_SAMPLE_BYTES),
        "url": left("url", lit(200)),
    }
    sample = pages.withColumns(truncated_columns).take(_DICTIONARY_SAMPLE_ROWS)
    records = [
        _build_page_record(date, **row.asDict(), original=None) for row in sample
    ]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _write_archive(
    folder: Folder,
    dictionary: bytes | None,
    records: Iterator[bytes],
    archive_bytes: int,
) -> dict:
    """Write records to a new archive until it reaches ``archive_bytes`` or the iterator is exhausted."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    key, count = f"{uuid.uuid4().hex}.warc.zst", 0
    with folder.create(key) as stream:
        bytes_written = (
            stream.write(build_dictionary_frame(dictionary)) if dictionary else 0
        )
        for record in records:
            bytes_written += stream.write(compressor.compress(record))
            count += 1
            if bytes_written >= archive_bytes:
                break
    return {"object_key": key, "records": count}


def _iter_record_batches(
    key: str, stream: BinaryIO, largest_record: int
) -> Iterator[list[dict]]:
    reader = FrameReader(stream, largest_record)
    rows, buffered_bytes = [], 0
    try:
        for content in reader:
            rows.append(
                {
                    "object_key": key,
                    "offset": reader.offset,
                    **_parse_record_columns(content),
                }
            )
            buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    except WarcError as error:
        rows.append({"object_key": key, "offset": reader.offset, "problem": str(error)})
    yield rows


def _parse_record_columns(content: bytes) -> dict:
    try:
        record = parse_record(content)
    except WarcError as error:
        return {"problem": str(error)}
    return {"record_type": record.fields["warc-type"], **record._asdict()}
