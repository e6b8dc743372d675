"""Tests for file listing and reading. The malformed and unusually named files are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    hour,
    octet_length,
    spark_partition_id,
    transform,
)

from rollbook.errors import MissingInputError
from rollbook.plans.ingest import jobs, reports
from rollbook.plans.ingest.store import EXTRACT_FOLDER, select_extracts, build_manifest
from rollbook.sources import large_csv, storage
from rollbook.sources.csv_files import count_fields, parse_csv, split_fields
from rollbook.sources.csv_types import infer_column_types, read_with_inferred_types
from rollbook.sources.files import list_folder
from rollbook.sources.readers import read_files
from tests.support import plain
from tests.support.builders import write_files, build_packed_files
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import generate_edge_case_tables

EDGE_CASE_FILES = {
    row["object_key"]: row["file_bytes"]
    for row in generate_edge_case_tables()["stored_files"]
}


def collect_parsed_tables(files):
    """Return each file's header and records, reassembled from its chunks."""
    chunks_df = parse_csv(files).select(
        "object_key",
        "header",
        transform("records", split_fields),
        transform("records", count_fields),
        "piece_no",
    )
    tables = {}
    for key, header, records, field_counts, _ in sorted(
        chunks_df.collect(), key=lambda chunk: chunk.piece_no
    ):
        if tables.setdefault(key, header and [header]):
            assert field_counts == list(map(len, records))
            tables[key] += records
    return tables


@pytest.mark.parametrize(
    "piece_bytes, pieces_per_block", [(1, 1), (4, 1), (11, 1), (2, 8)]
)
def test_whole_and_chunked_parsing_match_python_csv_module(
    spark, tmp_path, monkeypatch, piece_bytes, pieces_per_block
):
    monkeypatch.setattr(large_csv, "PIECES_PER_BLOCK", pieces_per_block)
    # Fuzz with CSV special characters, including stray and unclosed quotes.
    rng = random.Random(piece_bytes)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", "\xe9", "\\", " "]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(41))) for _ in range(500)]
    files = {
        f"{index}.csv": text.encode("utf-8-sig" if index % 3 else "utf-8")
        for index, text in enumerate(texts)
    }
    expected = {key: plain.csv_table(content) for key, content in files.items()}
    assert (
        collect_parsed_tables(
            replace(build_packed_files(spark, files), few_partitions=False)
        )
        == expected
    )
    assert (
        collect_parsed_tables(build_packed_files(spark, files, piece_bytes=piece_bytes))
        == expected
    )
    assert (
        collect_parsed_tables(
            list_folder(spark, write_files(tmp_path, files), piece_bytes)
        )
        == expected
    )


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return list_folder(
        spark,
        write_files(tmp_path_factory.mktemp("store 100%"), EDGE_CASE_FILES),
        piece_bytes=700,
    )


@pytest.mark.parametrize(
    "report",
    [
        jobs.read_extracts,
        reports.audit,
        reports.parse_problems,
        reports.schema_drift,
        infer_column_types,
    ],
)
def test_chunked_folder_read_matches_whole_packed_files(spark, odd_folder, report):
    chunked, whole = (
        select_extracts(files.under(EXTRACT_FOLDER))
        for files in (odd_folder, build_packed_files(spark, EDGE_CASE_FILES))
    )
    assert_same_rows(report(chunked), report(whole))


def test_listing_includes_empty_hidden_and_nested_files(spark, odd_folder):
    assert_same_rows(
        build_manifest(odd_folder),
        build_manifest(build_packed_files(spark, EDGE_CASE_FILES)),
    )


def test_large_file_is_split_across_partitions(spark, tmp_path):
    content = b"n,note\n" + b"".join(
        b'%d,"two\nlines"\n' % number for number in range(50_000)
    )
    files = {"big.csv": content}
    for source in (
        list_folder(spark, write_files(tmp_path, files), 4096),
        build_packed_files(spark, files, piece_bytes=4096),
    ):
        chunks_df = source.csv_pieces().select(
            spark_partition_id().alias("task"), "text"
        )
        num_partitions, max_chunk_bytes = chunks_df.agg(
            count_distinct("task"), F.max(octet_length("text"))
        ).first()
        assert num_partitions > 1 and max_chunk_bytes < 4096 * 1.1


@pytest.mark.parametrize("records", [500, 5000], ids=["one block", "many blocks"])
def test_large_file_with_trailing_invalid_utf8_is_skipped_entirely(
    spark, tmp_path, records
):
    folder = list_folder(
        spark,
        write_files(tmp_path, {"big.csv": b"Region\n" + b"1\n" * records + b"\xff\n"}),
        piece_bytes=64,
    )
    assert jobs.read_extracts(folder).isEmpty()
    assert_same_rows(
        reports.audit(folder).select("status", "row_count", "error"),
        [("failed", 0, "the file is not UTF-8")],
    )


def test_long_fields_and_records_do_not_overflow_stack(spark):
    record = [('a"' * 200_000), *(["b,"] * 20_000)]
    content = (
        b"h\n"
        + ",".join('"' + value.replace('"', '""') + '"' for value in record).encode()
    )
    assert collect_parsed_tables(build_packed_files(spark, {"long.csv": content})) == {
        "long.csv": [["h"], record]
    }


def test_types_are_inferred_over_all_files(spark):
    files = {
        "a.csv": b"flag,n,code,at\nT,1,7,2020-01-01\n",
        "b.csv": b"at,code,n,flag\n2020-01-01 10:00:00,07,2.5,false\n",
    }
    df = read_with_inferred_types(build_packed_files(spark, files))
    assert dict(df.dtypes) == {
        "flag": "boolean",
        "n": "double",
        "code": "string",
        "at": "timestamp_ntz",
    }
    assert_same_rows(
        df.select("code", "flag", "n", hour("at")),
        [("7", True, 1.0, 0), ("07", False, 2.5, 10)],
    )


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent"):
        list_folder(spark, str(tmp_path / "absent"))


def test_schema_inference_preserves_duplicate_and_unnamed_columns_and_precision(spark):
    files = {
        "a.csv": b"a,a,,id,a_2,wide,mixed\nx,y,z,9007199254740993,w,%d,9007199254740993\n,,,,,,0.5\n"
        % 10**30
    }
    df = read_with_inferred_types(build_packed_files(spark, files))
    assert df.columns == ["a", "a_3", "column_3", "id", "a_2", "wide", "mixed"]
    assert [dtype for _, dtype in df.dtypes[3:]] == [
        "bigint",
        "string",
        "decimal(38,0)",
        "string",
    ]
    assert_same_rows(
        df,
        [
            ("x", "y", "z", 9007199254740993, "w", 10**30, "9007199254740993"),
            (*[None] * 6, "0.5"),
        ],
    )


def test_schema_inference_fails_on_unreadable_file(spark):
    with pytest.raises(Exception, match="second.csv"):
        read_with_inferred_types(
            build_packed_files(spark, {"first.csv": b"a\n1\n", "second.csv": b"\xff"})
        ).collect()


def test_flat_folder_listing_is_paginated_and_partitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollbook.sources.files.LISTING_PAGE_ROWS", 7)
    files = {f"{number}.csv": b"x" * number for number in range(50)}
    listing_df = list_folder(spark, write_files(tmp_path, files)).listing()
    assert_same_rows(
        listing_df.select("object_key", "size_bytes"),
        [(key, len(files[key])) for key in files],
    )
    assert listing_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_s3_options_map_s3a_settings_with_bucket_overrides():
    # The access key and endpoints are dummy values.
    settings = {
        "fs.s3a.endpoint": "all.test",
        "fs.s3a.bucket.mine.endpoint": "mine.test",
        "fs.s3a.access.key": "k",
    }
    assert storage.s3_options(settings, "mine") == {
        "endpoint_override": "mine.test",
        "access_key": "k",
    }
    assert storage.s3_options(settings, "other")["endpoint_override"] == "all.test"


def test_custom_reader_is_called_once_per_file(spark):
    calls = spark.sparkContext.accumulator(0)

    def read_number(content):
        calls.add(1)
        return {"n": [int(content)]}

    result = read_files(
        build_packed_files(
            spark, {"good": b"1", **{f"bad{n}": b"?" for n in range(25)}}
        ),
        read_number,
        "n int",
    )
    assert (result.rows.count(), result.rejected.count(), calls.value) == (1, 25, 26)


def test_custom_reader_rejects_only_invalid_files(spark):
    def read_numbers(content):
        return {"n": [int(token) for token in content.split()]}

    result = read_files(
        build_packed_files(spark, {"good": b"1 2", "bad": b"3 four", "none": b""}),
        read_numbers,
        "n int",
    )
    assert_same_rows(result.rows, [("good", 1), ("good", 2)])
    [(key, error)] = result.rejected.collect()
    assert key == "bad" and "four" in error


def test_custom_reader_schema_mismatch_fails_job(spark):
    with pytest.raises(PythonException):
        read_files(
            build_packed_files(spark, {"a": b""}),
            lambda content: {"n": ["text"]},
            "n int",
        ).rows.collect()


@pytest.mark.parametrize(
    "uri", ["/data/a b%20", "file:/data/a b%20/", "file:///data/a b%20"]
)
def test_paths_are_not_url_decoded(spark, uri):
    assert storage.open_folder(spark, uri).root == "/data/a b%20"
