import pytest

from rollbook.cli import main
from tests.support.builders import write_files, build_inline_string_rows, build_workbook
from tests.support.compare import assert_matches_sql

SNAPSHOT_PATH = "processed_apprentice_data/union_apprentice_data_20250101_000000"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Convert and publish a synthetic workbook through the CLI, and return the working folder."""
    folder = tmp_path_factory.mktemp("cli")
    sheet_rows = [
        ["Region", "Occupation", "Fiscal Year"],
        ["3", "Mason", "9/30/2020"],
        ["3", "Cook", "9/30/2021"],
    ]
    workbooks_uri = write_files(
        folder / "books",
        {"FY20.xlsx": build_workbook(build_inline_string_rows(sheet_rows))},
    )
    assert main(["convert", workbooks_uri, f"{folder}/store"]) == 0
    assert (
        main(
            [
                "consolidate",
                f"{folder}/store/raw_excel_data",
                f"{folder}/store",
                "--run-time",
                "2025-01-01",
            ]
        )
        == 0
    )
    return folder


@pytest.mark.parametrize(
    "command, shown",
    [
        ("growth {snapshot}", "Region 3 - Atlanta"),
        ("growth {folder}/store --newest --headings", "YoY_Growth_Percent"),
        ("view {snapshot} detail", "Total apprentice number"),
        ("view {snapshot} top-occupations --year 2021", "Cook"),
        ("dashboard {snapshot} {folder}/dashboard", "year_choices"),
        ("choices {snapshot}", "All"),
        ("diff {snapshot} {snapshot}", "old_copies"),
        ("snapshots {folder}/store", "20250101_000000"),
        ("manifest {folder}/store", "extract"),
        ("check {folder}/store/raw_excel_data --report drift", "missing"),
        ("load-new {folder}/store/raw_excel_data {folder}/records", "loaded"),
        ("refresh {folder}/books {folder}/other-store nightly", "Region 3 - Atlanta"),
    ],
)
def test_commands_print_expected_output(folder, capsys, command, shown):
    assert (
        main(
            command.format(
                folder=folder, snapshot=f"{folder}/store/{SNAPSHOT_PATH}"
            ).split()
        )
        == 0
    )
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "sales-report {tables} --merge-into {folder}/kept",
        "query sales_order_detail {tables}",
    ],
)
def test_save_to_writes_result_as_parquet(spark, odd_dir, tmp_path, command):
    assert (
        main(
            [
                *command.format(tables=odd_dir, folder=tmp_path).split(),
                "--save-to",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "sales_order_detail", odd_dir
    )


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["growth", f"{tmp_path}/absent"]) == 1
    assert "absent" in caplog.text
