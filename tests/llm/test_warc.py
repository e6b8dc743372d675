"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import struct

import pytest
import zstandard

from rollbook.llm import queries
from rollbook.llm.warc import read_archives, write_archives
from rollbook.llm.warc_format import WarcError, parse_record
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support.builders import write_files, create_df, write_parquet
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
SAMPLE_WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nwarc-date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI:\r\n  http://example.org/\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def pages_to_dicts(rows):
    return [dict(zip(["page_id", "url", "html"], row)) for row in rows]


def compute_expected_warc_records(rows):
    for id_, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            {
                other_id
                for other_id, _, other_html in rows
                if (other_html or "") == (html or "")
            }
            - {None},
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield id_, len(payload), digest, *(
            ("response", None) if id_ == canonical_id else ("revisit", canonical_id)
        )


def test_duplicate_payloads_become_revisit_records_referencing_max_page_id(
    spark, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        "same",
        SAMPLE_WARC_RECORD.decode(),
        "\r\n\r\n",
        generate_text(1, 400_000),
    ]
    urls = [None, "", "http://example.org/\r\nWARC-Type: x y\xe9"]
    rows = [(id_, urls[id_ % 3], html) for id_, html in enumerate(htmls)]
    rows += [rows[7], rows[9], (None, None, "same"), (None, None, "no id")]
    write_parquet(tmp_path / "pages.parquet", pages_to_dicts(rows), PAGE_SCHEMA)
    assert_same_rows(
        queries.warc_round_trip(spark, str(tmp_path)),
        compute_expected_warc_records(rows),
    )


def test_payloads_round_trip_with_one_dictionary_compressed_frame_per_record(
    spark, tmp_path
):
    rows = [
        (
            id_,
            f"http://example.org/{id_}",
            f"<html>{generate_text(id_, 150, 'fr')}</html>",
        )
        for id_ in range(300)
    ]
    rows += [
        (300, "http://example.org/a", "tiny"),
        (301, "http://example.org/b", "tiny"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages_to_dicts(rows), PAGE_SCHEMA)
    )
    archives_df = write_archives(
        pages_df, str(tmp_path), least_revisit_bytes=5, archive_bytes=30_000
    )
    records = read_archives(archives_df.union(archives_df), str(tmp_path)).collect()

    assert archives_df.count() > 3
    actual_rows = [
        (
            int(row.fields["page-id"]),
            row.fields["warc-target-uri"],
            row.payload.decode(),
        )
        for row in records
    ]
    assert_same_rows(actual_rows, rows)
    last_record = max(records, key=lambda record: record.offset)
    content = (tmp_path / last_record.object_key).read_bytes()
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    frame = content[last_record.offset :]
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
    )
    assert (
        zstandard.ZstdDecompressor(dictionary)
        .decompress(frame)
        .endswith(last_record.payload + b"\r\n\r\n")
    )


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/9", "version"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: 6", "Content-Length"),
        (b"Length: 5", b"Length: -5", "content-length"),
        (b"Length: 5", b"Length: 5\r\nContent-Length: 5", "content-length"),
        (b"warc-date", b"other", "warc-date"),
        (b"WARC-Target", b"Other", "warc-target-uri"),
        (b"WARC-Type:", b"WARC-Type", "not a field"),
        (b"resource", b"\xff", "UTF-8"),
        (b"hello", b"jello", "digest"),
    ],
)
def test_rejects_malformed_records(old, new, complaint):
    assert parse_record(SAMPLE_WARC_RECORD).payload == b"hello"
    with pytest.raises(WarcError, match=complaint):
        parse_record(SAMPLE_WARC_RECORD.replace(old, new))


def test_reports_corruption_and_keeps_readable_records(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(SAMPLE_WARC_RECORD)
    dict_compressed_frame = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(SAMPLE_WARC_RECORD)
    ).compress(SAMPLE_WARC_RECORD)
    cases = {
        "empty": (b"", []),
        "skips": (
            frame + struct.pack("<II", 0x184D2A50, 2) + b"ab" + frame,
            [True, True],
        ),
        "plain dictionary": (
            struct.pack("<II", 0x184D2A5D, len(SAMPLE_WARC_RECORD))
            + SAMPLE_WARC_RECORD
            + dict_compressed_frame,
            [True],
        ),
        "lost dictionary": (dict_compressed_frame, [False]),
        "two in a frame": (
            zstandard.compress(SAMPLE_WARC_RECORD * 2) + frame,
            [False, True],
        ),
        "cut": (frame + frame[:-3], [True, False]),
        "wrong checksum": (frame[:-1] + bytes([frame[-1] ^ 1]) + frame, [False]),
        "too large": (zstandard.compress(bytes(5000)), [False]),
        "other format": (SAMPLE_WARC_RECORD, [False]),
    }
    folder_uri = write_files(
        tmp_path, {key: content for key, (content, _) in cases.items()}
    )
    keys_df = spark.createDataFrame(
        [(key,) for key in [*cases, None]], "object_key string"
    )
    records = sorted(
        read_archives(keys_df, folder_uri, largest_record=1000).collect(),
        key=lambda record: record.offset,
    )
    for key, (_, expected_validity) in cases.items():
        assert [
            record.problem is None for record in records if record.object_key == key
        ] == expected_validity, key


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = write_archives(create_df(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert archives_df.isEmpty() and read_archives(archives_df, str(tmp_path)).isEmpty()


def test_round_trip_on_exported_pages(spark, exported, read_rows):
    expected = compute_expected_warc_records(
        read_rows("pages", "page_id", "url", "html")
    )
    assert_same_rows(queries.warc_round_trip(spark, exported), expected)
