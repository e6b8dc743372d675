"""Tests for consolidating, publishing and reading snapshots, and for the refresh pipeline that chains these steps."""

import logging
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql.functions import col, raise_error

from rollbook.errors import MissingInputError, OutputExistsError
from rollbook.plans.apprentices.dashboard import publish_dashboard
from rollbook.plans.apprentices.growth import growth_from_snapshot
from rollbook.plans.apprentices.layout import (
    EXTRACT_HEADERS,
    RECORD_COLUMNS,
    SNAPSHOT_SPECS,
)
from rollbook.plans.apprentices.records import cast_records
from rollbook.plans.ingest.jobs import append_extracts, consolidate
from rollbook.plans.ingest.refresh import refresh_growth
from rollbook.plans.ingest.snapshots import (
    list_snapshots,
    compare_snapshots,
    publish,
    read_published,
    snapshot_key,
)
from rollbook.sources.files import list_folder, files_from_table
from rollbook.sources.snapshots import FINISHED_MARKER
from rollbook.sources.stored_table import StoredTable
from tests.support.builders import (
    build_csv_bytes,
    create_delivered_df,
    write_files,
    build_packed_files,
    build_inline_string_rows,
    build_workbook,
)
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_before_writing

RUN_TIME = datetime(2025, 7, 1, 11, 5, 3, tzinfo=timezone(timedelta(hours=2)))

EDGE_CASE_CHARACTERS = (
    "\",\n\r\\'#a \t\x00\x0b\x85\xa0\N{LINE SEPARATOR}\N{BYTE ORDER MARK}\U0001f600"
)


def test_publish_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(characters)
        for length in (1, 2, 3)
        for characters in product(EDGE_CASE_CHARACTERS, repeat=length)
    ]
    texts += [
        "".join(characters)
        for length in (4, 5, 6)
        for characters in product('",\n\x00', repeat=length)
    ]
    rows = (
        {"apprentice_number": text, "occupation": text, "exit_date": "1/2/0003"}
        for text in texts
    )
    df = cast_records(create_delivered_df(spark, *rows, {})).withColumn(
        "source_file", col("occupation")
    )
    snapshot = publish(df, str(tmp_path))
    assert snapshot.row_count == len(texts) + 1
    assert_same_rows(read_published(spark, snapshot.uri), df)
    assert_same_rows(read_published(spark, list_folder(spark, snapshot.uri)), df)


@pytest.mark.parametrize(
    "rows",
    [[], [{}, {}, {"occupation": ""}, *[{"occupation": "Bäcker", "region": "1"}] * 2]],
)
def test_publish_round_trips_blank_records_duplicates_and_empty_input(
    spark, tmp_path, rows
):
    df = cast_records(create_delivered_df(spark, *rows)).withColumn(
        "source_file", col("occupation")
    )
    assert_same_rows(read_published(spark, publish(df, str(tmp_path)).uri), df)


def test_consolidate_publishes_with_utc_timestamp_and_logs_summary(
    spark, tmp_path, caplog
):
    files = {
        "_a.CSV": b"Fiscal Year,Extra,Region\n9/30/2020,x, 1 \n1/2/2021\n",
        "sub/bad.csv": b"\xff",
        "notes.txt": b"a\n1\n",
    }
    with caplog.at_level(logging.INFO, "rollbook"):
        result = consolidate(
            spark,
            write_files(tmp_path / "in", files),
            str(tmp_path / "store"),
            RUN_TIME,
        )

    assert (
        result.snapshot.key
        == "processed_apprentice_data/union_apprentice_data_20250701_090503"
    )
    expected = [(date(2020, 9, 30), "1", "_a.CSV"), (date(2021, 1, 2), None, "_a.CSV")]
    assert_same_rows(
        result.records.select("fiscal_year", "region", "source_file"), expected
    )
    assert_same_rows(
        result.audit.select("status", "missing_columns", "problem_records"),
        [("loaded", 14, 1), ("failed", None, None)],
    )
    error_summary = "1 failed, 1 with missing columns, 1 with malformed records"
    for expected_text in (
        error_summary,
        result.audit_uri,
        "2 rows and 17 columns",
        "2020-09-30",
    ):
        assert expected_text in caplog.text
    lines = {
        line
        for part_file in (tmp_path / "store" / result.snapshot.key).glob("*.csv")
        for line in part_file.read_text().splitlines()
    }
    assert ",,,,,,,,1,,,,,,2020-09-30,,_a.CSV" in lines
    assert any(line.startswith("Apprentice Number,Program Number,") for line in lines)

    with pytest.raises(OutputExistsError):
        consolidate(spark, str(tmp_path / "in"), str(tmp_path / "store"), RUN_TIME)


def test_extract_and_snapshot_headers_match_external_contracts():
    assert "|".join(EXTRACT_HEADERS) == (
        "APPRENTICE_NUMBER|Program Number|Occupation|Industry|NAICS_CD|Exit Date|Start Date|"
        "HUD_STATE (program location)|Region|Sex|Race|Age Cohort|Apprentice Status Code|NEW_APPR|Fiscal Year|"
        "Total_apprentice_num"
    )
    assert "|".join(spec.source for spec in SNAPSHOT_SPECS) == (
        "Apprentice Number|Program Number|Occupation|Industry|NAICS Code|Exit Date|Start Date|State|Region|Sex|Race|"
        "Age|Apprentice Status Code|New Apprentice|Fiscal Year|Total apprentice number|source_file"
    )


def test_persisted_audit_reports_all_errors_for_each_file(spark, tmp_path):
    header = [name for name in EXTRACT_HEADERS if name not in ("Sex", "Race")]
    files = {f'bad "{number}".csv': b"\xff" for number in range(30)}
    files[" a.csv"] = build_csv_bytes([header, *[["x"] * 14, ["short"]] * 7])
    result = consolidate(
        spark, build_packed_files(spark, files, piece_bytes=100), str(tmp_path)
    )

    audit_by_key = {
        row.object_key: row for row in spark.read.parquet(result.audit_uri).collect()
    }
    loaded_audit = audit_by_key.pop(" a.csv")
    assert result.audit_uri.startswith(f"{tmp_path}/load_reports/")
    assert {key: row.error for key, row in audit_by_key.items()} == dict.fromkeys(
        list(files)[:30], "the file is not UTF-8"
    )
    assert (
        loaded_audit.row_count,
        loaded_audit.problem_records,
        loaded_audit.missing_headers,
    ) == (14, 7, ["Sex", "Race"])
    assert loaded_audit.first_problems == [(2, 1), (4, 1), (6, 1), (8, 1), (10, 1)]
    assert_same_rows(result.records.groupBy("source_file").count(), [(" a.csv", 14)])


def test_loads_read_each_extract_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    columns = [
        "id || '.csv' AS object_key",
        "localtimestamp() AS modified_at",
        "binary('Region\\n1') AS file_bytes",
    ]
    files_df = spark.range(0, 12, 1, 12).selectExpr(*columns)
    extracts = files_from_table(files_df.mapInArrow(count_reads, files_df.schema))
    append_extracts(extracts, StoredTable(spark, str(tmp_path / "table")))
    assert read_count.value == 12
    result = consolidate(spark, extracts, str(tmp_path / "store"))
    assert result.records.count() == result.audit.count() == 12
    assert (
        read_count.value <= 12 + 1 + 12
    ), "one file is looked at first, to see that there is something to publish"


def test_consolidate_raises_when_folder_has_no_extracts(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no CSV extract"):
        consolidate(
            spark,
            write_files(tmp_path / "in", {"notes.txt": b"a"}),
            str(tmp_path / "store"),
        )


def test_nothing_is_published_if_no_extract_loads(spark, tmp_path):
    result = consolidate(
        spark,
        write_files(tmp_path / "in", {"a.csv": b"", "b.csv": b"Region\n"}),
        str(tmp_path / "store"),
    )
    assert result.snapshot is None and not (tmp_path / "store").exists()
    assert result.records.isEmpty() and result.records.columns == [
        *RECORD_COLUMNS,
        "source_file",
    ]


@pytest.mark.parametrize(
    "files",
    [
        {},
        {"the_key/notes.txt": b"a"},
        {"the_key/a.csv": b"Region\n1\n", "the_key/b.csv": b"\xff"},
    ],
)
def test_missing_or_unreadable_snapshot_raises_with_snapshot_key(
    spark, tmp_path, files
):
    with pytest.raises(Exception, match="the_key"):
        growth_from_snapshot(spark, f"{write_files(tmp_path, files)}/the_key").collect()


FILE_CORRUPTIONS = {
    "emptied": lambda path: path.write_bytes(b""),
    "missing": lambda path: path.unlink(),
    "cut": lambda path: path.write_bytes(
        b"".join(path.read_bytes().splitlines(keepends=True)[:-1])
    ),
    "not UTF-8": lambda path: path.write_bytes(
        path.read_bytes().replace(b"Mining", b"Min\xffng")
    ),
}


@pytest.mark.parametrize("damage", FILE_CORRUPTIONS)
def test_all_readers_reject_corrupt_snapshot_and_report_part_file(
    spark, tmp_path, damage
):
    # The corruption is synthetic. Non-local filesystems keep no checksum files, so the test removes the .crc file.
    df = (
        cast_records(
            create_delivered_df(spark, *[{"region": "1", "industry": "Mining"}] * 6)
        )
        .coalesce(1)
        .repartition(2)
    )
    snapshot = publish(df, str(tmp_path), RUN_TIME)
    part_file = min((tmp_path / snapshot.key).glob("*.csv"))
    part_file.with_name(f".{part_file.name}.crc").unlink()
    FILE_CORRUPTIONS[damage](part_file)
    for read in (
        lambda: read_published(spark, snapshot.uri),
        lambda: read_published(spark, list_folder(spark, snapshot.uri)),
        lambda: growth_from_snapshot(spark, snapshot.uri),
        lambda: publish_dashboard(spark, snapshot.uri, str(tmp_path / "dashboard")),
        lambda: compare_snapshots(spark, snapshot.uri, snapshot.uri),
    ):
        with pytest.raises(Exception, match=f"{snapshot.key}.*{part_file.name}"):
            read().collect()


def test_character_split_across_unselected_fields_fails_utf8_validation(
    spark, tmp_path
):
    # The corruption is synthetic: each field gets one byte of a two-byte character.
    snapshot = publish(
        cast_records(create_delivered_df(spark, {"sex": "1", "race": "2"})).coalesce(1),
        str(tmp_path),
    )
    [part_file] = (tmp_path / snapshot.key).glob("*.csv")
    part_file.with_name(f".{part_file.name}.crc").unlink()
    part_file.write_bytes(part_file.read_bytes().replace(b",1,2,", b",\xc3,\xa4,"))
    with pytest.raises(Exception, match=f"{part_file.name} is not UTF-8"):
        read_published(spark, snapshot.uri, ["region"]).collect()


def test_reads_single_file_snapshot(spark, tmp_path):
    files = {
        "one.csv": b"Region,Fiscal Year,Total apprentice number\n7,2020-09-30,3\n",
        "other.csv": b"Region\n1\n",
    }
    assert_same_rows(
        growth_from_snapshot(spark, f"{write_files(tmp_path, files)}/one.csv"),
        [("7", 2020, 3, None, None)],
    )


def test_unexpected_file_in_published_snapshot_raises(spark, tmp_path):
    snapshot = publish(
        cast_records(create_delivered_df(spark, {})), str(tmp_path), RUN_TIME
    )
    reordered = [
        [spec.source for spec in reversed(SNAPSHOT_SPECS)],
        ["1"] * len(SNAPSHOT_SPECS),
    ]
    write_files(tmp_path / snapshot.key, {"added.csv": build_csv_bytes(reordered)})
    with pytest.raises(Exception, match=snapshot.key):
        growth_from_snapshot(spark, snapshot.uri).collect()


def test_failed_write_raises_and_leaves_no_readable_snapshot(spark, tmp_path):
    df = cast_records(create_delivered_df(spark, {})).withColumn(
        "age", raise_error("the disk is full").cast("string")
    )
    with pytest.raises(Exception, match="the disk is full"):
        publish(df, str(tmp_path), RUN_TIME)
    with pytest.raises(MissingInputError, match="never finished"):
        read_published(spark, f"{tmp_path}/{snapshot_key(RUN_TIME)}")


@pytest.mark.parametrize(
    "stop_at, snapshots",
    [("workbooks.json", 1), (FINISHED_MARKER, 1), ("extracts.json", 2)],
)
def test_interrupted_refresh_resumes_with_same_result(
    spark, tmp_path, stop_at, snapshots
):
    header = ["Region", "Fiscal Year", "Total_apprentice_num"]
    workbooks = {
        "a.xlsx": build_workbook(
            build_inline_string_rows(
                [header, ["1", "9/30/2019", "2"], ["1", "9/30/2019", "2"]]
            )
        ),
        "b.xlsx": build_workbook(
            build_inline_string_rows([header[::-1], ["6", "9/30/2020", "1"]])
        ),
        "c.xlsx": b"not a workbook",
    }
    store_dir = write_files(
        tmp_path / "store",
        {"raw_excel_data/left by an earlier run.csv": b"Region\n2\n"},
    )
    refresh_args = (
        spark,
        write_files(tmp_path / "books", workbooks),
        store_dir,
        "nightly",
    )
    with stopped_before_writing(stop_at):
        refresh_growth(*refresh_args)
    resumed = refresh_growth(*refresh_args)
    rerun = refresh_growth(*refresh_args)

    assert_same_rows(
        resumed.growth,
        [
            ("Region 1 - Boston", 2019, 4, None, None),
            ("Region 1 - Boston", 2020, 6, 4, 50.0),
        ],
    )
    assert_same_rows(
        resumed.workbooks.where("error IS NOT NULL").select("object_key"), [("c.xlsx",)]
    )
    assert rerun.snapshot_uri == resumed.snapshot_uri
    assert (
        list_snapshots(list_folder(spark, str(tmp_path / "store"))).count() == snapshots
    )


def test_refresh_with_header_only_workbook_returns_empty_report(spark, tmp_path):
    workbook_dir = write_files(
        tmp_path / "books",
        {"a.xlsx": build_workbook(build_inline_string_rows([["Region"]]))},
    )
    result = refresh_growth(spark, workbook_dir, str(tmp_path / "store"), "nightly")
    assert result.snapshot_uri is None and result.growth.isEmpty()
