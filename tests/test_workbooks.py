"""Tests for workbook parsing and conversion. The corrupt workbooks are synthetic."""

import pytest

from rollbook.plans.ingest.jobs import convert_workbooks
from rollbook.sources.xlsx import CorruptWorkbookError, read_first_sheet
from tests.support.builders import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    CUSTOM_NUMBER,
    write_files,
    build_inline_string_rows,
    build_workbook,
)
from tests.support.compare import assert_same_rows

SHARED_STRINGS_XML = "<si><t> plain\t</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t>NA</t></si>"


@pytest.mark.parametrize(
    "cell, value",
    [
        ('<c t="s"><v>0</v></c>', "plain"),
        ('<c t="s"><v>1</v></c>', "rich"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is></c>', "a\rb_x000D_"),
        ('<c t="str"><f>UPPER("re")</f><v>RE</v></c>', "RE"),
        ("<c><f>1+1</f><v>2.50</v></c>", "2.50"),
        ("<c><f>1+1</f></c>", None),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ('<c t="e"><v>#N/A</v></c>', None),
        ('<c t="d"><v>2020-09-30T00:00:00Z</v></c>', "2020-09-30"),
        (f'<c s="{BUILT_IN_DATE}"><v>44104</v></c>', "2020-09-30"),
        (f'<c s="{BUILT_IN_DATE}"><v>44103.9999999</v></c>', "2020-09-30"),
        (f'<c s="{BUILT_IN_DATE}"><v>1</v></c>', "1900-01-01"),
        (f'<c s="{BUILT_IN_DATE}"><v>61</v></c>', "1900-03-01"),
        (f'<c s="{BUILT_IN_DATE}"><v>1e12</v></c>', "1e12"),
        (f'<c s="{BUILT_IN_DATE}"/>', None),
        (f'<c s="{CUSTOM_DATE}"><v>44104.3333333</v></c>', "2020-09-30 08:00:00"),
        (f'<c s="{CUSTOM_NUMBER}"><v>44104</v></c>', "44104"),
    ],
)
def test_cell_values(cell, value):
    assert read_first_sheet(
        build_workbook(f"<row>{cell}</row>", SHARED_STRINGS_XML)
    ) == ({1: {1: value}} if value else {})


def test_supports_1904_date_system():
    rows_xml = f'<row><c s="{BUILT_IN_DATE}"><v>42642</v></c></row>'
    assert read_first_sheet(build_workbook(rows_xml, from_1904=True)) == {
        1: {1: "2020-09-30"}
    }


def test_infers_missing_cell_reference_from_previous_position():
    rows_xml = '<row r="3"><c r="AA3"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert read_first_sheet(build_workbook(rows_xml)) == {
        3: {27: "1", 28: "2"},
        4: {1: "3"},
    }


@pytest.mark.parametrize(
    "content",
    [
        b"",
        build_workbook(build_inline_string_rows([["a"]]))[:-40],
        build_workbook(build_inline_string_rows([["a"], ["b"]]) + "<row>"),
        build_workbook('<row><c t="s"><v>9</v></c></row>'),
        build_workbook('<row r="9999999"><c><v>1</v></c></row>'),
    ],
    ids=["no bytes", "cut off", "bad markup", "unknown string", "impossible row"],
)
def test_rejects_corrupt_workbook(content):
    with pytest.raises(CorruptWorkbookError):
        read_first_sheet(content)


def test_conversion_overwrites_target_csv_only_on_success(spark, tmp_path, caplog):
    rows_xml = build_inline_string_rows(
        [
            [],
            ["Name", None, "Note"],
            ["a", "b", 'say "x",\ny'],
            [],
            [None, None, None, "far"],
            [],
        ]
    )
    workbooks = {
        "_FY 20+21.xlsx": build_workbook(rows_xml),
        "_FY 20+21.xls": b"old",
        "cut.xlsx": build_workbook(rows_xml + "<row>"),
    }
    store_dir = write_files(
        tmp_path / "store",
        {"raw_excel_data/_FY 20+21.csv": b"earlier", "raw_excel_data/cut.csv": b"kept"},
    )

    results_df = convert_workbooks(
        spark, write_files(tmp_path / "books", workbooks), store_dir
    )

    assert_same_rows(
        results_df.select("object_key", "status"),
        zip(workbooks, ["converted", "unsupported", "failed"]),
    )
    [report_path] = (tmp_path / "store/load_reports").iterdir()
    assert "1 failed" in caplog.text and str(report_path) in caplog.text
    assert_same_rows(spark.read.parquet(str(report_path)), results_df)
    assert "ParseError" in results_df.where("object_key = 'cut.xlsx'").first().error
    assert {
        path.name: path.read_bytes()
        for path in (tmp_path / "store/raw_excel_data").iterdir()
    } == {
        "_FY 20+21.csv": b'Name,,Note,\r\na,b,"say ""x"",\ny",NA\r\nNA,NA,NA,NA\r\nNA,NA,NA,far\r\n',
        "cut.csv": b"kept",
    }


def test_conversion_is_noop_for_empty_input(spark, tmp_path):
    assert convert_workbooks(
        spark, write_files(tmp_path / "books", {}), str(tmp_path / "store")
    ).isEmpty()
    assert not (tmp_path / "store").exists()


def test_conversion_raises_on_write_failure(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "books",
        {"a.xlsx": build_workbook(build_inline_string_rows([["a"]]))},
    )
    with pytest.raises(Exception, match="raw_excel_data"):
        convert_workbooks(
            spark,
            input_dir,
            write_files(
                tmp_path / "store", {"raw_excel_data": b"a file in the folder's place"}
            ),
        )
